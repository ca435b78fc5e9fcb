"""Persist predictions together with their evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from rollbook.sources.stored import StoredTable

log = logging.getLogger(__name__)


def publish_predictions(
    predictions: DataFrame, target: str, metrics: dict
) -> DataFrame:
    """Overwrite the table in ``target`` with ``predictions``, save and log ``metrics``, and return the stored rows."""
    table = StoredTable(predictions.sparkSession, target)
    table.replace(predictions, scores=metrics)
    log.info("stored predictions in %s: %s", target, metrics)
    return table.read()
