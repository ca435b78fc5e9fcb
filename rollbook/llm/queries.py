"""Queries that run each operator with its production parameters over the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from rollbook.llm.identifiers import DETECTORS
from rollbook.llm.jaccard_join import jaccard_join
from rollbook.llm.lattice import Vocabulary
from rollbook.llm.lattice_scoring import score_documents
from rollbook.llm.mixing import mix_report
from rollbook.llm.neighbours import nearest_neighbours
from rollbook.llm.packing import number_sequences, pack_related
from rollbook.llm.quality_rules import judge_quality, learn_quality_rules
from rollbook.llm.sanitising import find_personal_data
from rollbook.llm.sharding import assign_shards
from rollbook.llm.tables import read_table, normalised_text
from rollbook.llm.token_archive import read_token_archive, write_token_archive
from rollbook.llm.tokenizer import Tokenizer, vocabulary_file
from rollbook.scratch import scratch_folder

SHARDS = 24
QUERY_EVERY, NEIGHBOURS = 20, 20
FOLDS, HELD_OUT_FOLD = 5, 1
TOKEN_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKING_END_ID, ARCHIVE_END_ID = 1, 2


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, whether it passes the filter, and any learned rule that rejects it."""
    docs = read_table(spark, folder, "documents")
    results = judge_quality(
        docs, learn_quality_rules(docs, read_table(spark, folder, "labels"))
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of document sizes, checksums and positions in 24 shards whose row counts differ by at most one.

    ``size`` is the text's byte length plus eight for the id. ``grown_shard`` is null because, with bounded loads, a
    document's id alone does not determine its assignment when shards are added.
    """
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(normalised_text()).cast("long") + 8).alias("size"),
        crc32(normalised_text().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(manifest, SHARDS).selectExpr(
        *manifest.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's likelihood over all subword segmentations, holding 20% of documents out of training."""
    vocabulary = Vocabulary.from_sentencepiece(vocabulary_file(PIECE_VOCABULARY))
    held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )
    return score_documents(read_table(spark, folder, "documents"), vocabulary, held_out)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(read_table(spark, folder, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, with a checksum in place of its token ids."""
    pieces = pack_related(
        docs, Tokenizer(vocabulary_file(TOKEN_VOCABULARY), PACKING_END_ID)
    )
    return number_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "text_hash",
        "copy",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's identifier counts by kind, a hash of the identifier spans, and all redacted spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        sha2(format_spans(filter_spans(*DETECTORS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, with source weights cycling 5, 2, 1."""
    return mix_report(read_table(spark, folder, "documents"))


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a scratch archive, read it back, and return a summary per document."""
    archive = scratch_folder(spark, "token-archive")
    tokenizer = Tokenizer(vocabulary_file(TOKEN_VOCABULARY), ARCHIVE_END_ID)
    write_token_archive(read_table(spark, folder, "documents"), archive, tokenizer)
    return read_token_archive(spark, archive).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
