"""Pipeline that turns raw documents into training sequences: filter, deduplicate, sanitise, mix and pack.

Each stage takes the Spark session, the previous stage's output and the source table directory. Its result is
materialised to the cluster's shared storage, and the next stage reads it from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.mixing import mix_sources
from rollbook.llm.quality_rules import keep_good_documents, learn_quality_rules
from rollbook.llm.queries import packing_plan
from rollbook.llm.sanitising import sanitise
from rollbook.llm.tables import read_table
from rollbook.scratch import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the fixed rules and those learned from the labels table. Null and empty texts are dropped."""
    return keep_good_documents(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that reveal them, then recompute ``n_chars``. No rows are dropped."""
    return sanitise(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each row zero to three times. Null counts as a separate source."""
    return mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeats, into 2048-token sequences. Returns one row per chunk."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
