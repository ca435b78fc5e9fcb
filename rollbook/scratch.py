"""Intermediate tables in the cluster's shared checkpoint directory.

Staging a table truncates its lineage, protects it from executor loss, lets several consumers reuse it without
recomputation, and gives the optimiser accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def scratch_root(spark: SparkSession) -> str:
    """Return the library's subdirectory of the shared checkpoint directory.

    The checkpoint directory may be unset only in local mode, which falls back to a temporary directory that is
    deleted when Python exits.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root and context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return (root or f"file:{_local_root().name}").rstrip("/") + "/rollbook"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path accessible to every executor."""
    folder = f"{scratch_root(spark)}/{prefix}-{uuid4().hex}"
    _scoped_folders.get([]).append(folder)
    return folder


def stage(df: DataFrame, **options: str) -> DataFrame:
    """Eagerly materialise ``df`` as Parquet with the given write ``options`` and return a scan of the result."""
    folder = scratch_folder(df.sparkSession, "stage")
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders this thread creates inside the block and delete them on exit.

    DataFrames built in the block may depend on those folders, so results must be written before it exits.
    """
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            files.remove_folder(spark, folder)


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rollbook-", ignore_cleanup_errors=True)
