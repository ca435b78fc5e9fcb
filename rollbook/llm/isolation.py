"""Prune texts that provably have no near duplicate (most of them), without shuffling the texts.

Let P be the shingles that occur in at least two distinct texts. If x is within Jaccard distance e of another text, at
most a fraction e of its shingles lie outside P. A sample of x is enough to exceed that bound, so only shingles in part
of the hash range are probed. An unlucky sample or a hash collision can leave a text unpruned, which costs time but
never loses a similar pair.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64, zeroifnull

from rollbook.llm import ragged
from rollbook.llm.tasks import Columns, group_by_bucket, entries, map_groups, map_texts
from rollbook.llm.words import shingle_sets
from rollbook.operators.skew import task_count

SHINGLES_PER_BUCKET = 1_000_000

# Sentinels: the document key for a shingle in multiple documents, and the shingle for a pre-aggregated shared count.
_MULTIPLE_DOCS = _KNOWN_SHARED = 0


def is_probed(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Return a mask of the shingles to probe, sampling twice the fraction needed for pruning and at least 10%."""
    return 100 * (shingles & 0xFF) < 256 * max(2 * (100 - percent), 10)


def drop_isolated_texts(
    distinct_texts: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    """Drop rows of ``distinct_texts`` (``digest``, ``size``, ``probed``) proven dissimilar to all other ``texts``."""
    total_probed = distinct_texts.agg(F.sum("probed")).first()[0] or 0
    buckets = max(task_count(texts.sparkSession), total_probed // SHINGLES_PER_BUCKET)
    doc_key = xxhash64("digest")
    counts_schema = "bucket long, holders array<long>, counts array<int>"

    emit_shingles = partial(
        _emit_probed_shingles, percent=percent, width=width, buckets=buckets
    )
    by_shingle = map_texts(
        texts.select(doc_key.alias("holder"), "text"),
        emit_shingles,
        f"{counts_schema}, shingles array<int>",
    )
    by_doc = map_groups(
        by_shingle,
        ["bucket"],
        partial(_count_shared_shingles, buckets=buckets),
        counts_schema,
        col("bucket"),
    )
    shared_counts = map_groups(
        by_doc,
        ["bucket"],
        _merge_shared_counts,
        "holder long, shared long",
        col("bucket"),
    )
    unshared_count = col("probed") - zeroifnull("shared")
    return (
        distinct_texts.join(shared_counts, doc_key == col("holder"), "left")
        .filter(100 * unshared_count <= (100 - percent) * col("size"))
        .select(*distinct_texts.columns)
    )


def _emit_probed_shingles(
    chunk: pa.RecordBatch, percent: int, width: int, buckets: int
) -> Columns:
    """Emit each probed shingle once per chunk, so that frequent shingles do not skew their buckets.

    Shingles shared within the chunk are pre-aggregated and shuffled as one count per document.
    """
    doc_keys, first_indices = np.unique(chunk["holder"].to_numpy(), return_index=True)
    shingles, offsets = shingle_sets(chunk["text"].take(first_indices), width)
    probe_mask = is_probed(shingles, percent)
    shingles = shingles[probe_mask]
    doc_keys = doc_keys[ragged.offsets_to_segment_ids(offsets)[probe_mask]]

    is_shared = _occurs_in_multiple_docs(shingles, doc_keys)
    shared_shingles, (shared_doc_keys, counts) = np.unique(
        shingles[is_shared]
    ), np.unique(doc_keys[is_shared], return_counts=True)
    emitted = np.concatenate([shingles[~is_shared], shared_shingles])
    return group_by_bucket(
        np.concatenate([emitted >> 8, shared_doc_keys]) % buckets,
        holders=np.concatenate(
            [
                doc_keys[~is_shared],
                np.full(len(shared_shingles), _MULTIPLE_DOCS),
                shared_doc_keys,
            ]
        ),
        counts=np.concatenate([np.ones(len(emitted)), counts]).astype(np.int32),
        shingles=np.concatenate(
            [emitted >> 32, np.full(len(shared_doc_keys), _KNOWN_SHARED)]
        ).astype(np.int32),
    )


def _count_shared_shingles(bucket: pa.RecordBatch, buckets: int) -> Columns:
    shingles, doc_keys, counts = (
        entries(bucket, name) for name in ("shingles", "holders", "counts")
    )
    is_shared = _occurs_in_multiple_docs(shingles, doc_keys) | (
        shingles == _KNOWN_SHARED
    )
    doc_keys, counts = _sum_by_document(doc_keys[is_shared], counts[is_shared])
    return group_by_bucket(
        doc_keys % buckets, holders=doc_keys, counts=counts.astype(np.int32)
    )


def _merge_shared_counts(bucket: pa.RecordBatch) -> Columns:
    return dict(
        zip(
            ("holder", "shared"),
            _sum_by_document(entries(bucket, "holders"), entries(bucket, "counts")),
        )
    )


def _sum_by_document(
    doc_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by document key. Duplicates accumulate, so sums are capped at the int32 max, above any text's size."""
    unique_keys, inverse = np.unique(doc_keys, return_inverse=True)
    return unique_keys, np.minimum(np.bincount(inverse, counts), 2**31 - 1).astype(
        np.int64
    )


def _occurs_in_multiple_docs(shingles: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
    unique_shingles, inverse = np.unique(shingles, return_inverse=True)
    reference_keys = np.empty(len(unique_shingles), np.int64)
    is_shared = np.zeros(len(unique_shingles), bool)
    reference_keys[inverse] = doc_keys
    is_shared[inverse[doc_keys != reference_keys[inverse]]] = True
    return is_shared[inverse]
