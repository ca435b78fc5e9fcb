"""An exact similarity join of documents under Jaccard distance, as a metric-space join (Jacox and Samet, 2008).

1. Deduplicate identical texts into one set of word shingles, weighted by the number of copies.
2. Use the set of shingles that occur in at least two distinct texts as the first pivot. A text outside the join radius
   of this pivot is also outside that of every other text. This prunes most texts (:mod:`rollbook.llm.isolation`).
3. Recursively partition the remaining texts into Voronoi regions with boundary windows (:mod:`rollbook.llm.voronoi`).
4. Run an exact join in each region (:mod:`rollbook.llm.region_join`) and merge the links into connected components.

The only approximation is that shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from rollbook.llm import ragged
from rollbook.llm.isolation import is_probed, drop_isolated_texts
from rollbook.llm.region_join import join_regions
from rollbook.llm.tables import (
    text_digest,
    document_id,
    join_lookup,
    unpack_rows,
    normalised_text,
)
from rollbook.llm.tasks import Columns, list_array, map_texts
from rollbook.llm.voronoi import voronoi_regions
from rollbook.llm.words import shingle_sets
from rollbook.operators.graphs import connected_components
from rollbook.scratch import stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked when the Jaccard similarity of their ``width``-word shingles is at least ``percent``."""

    percent: int = 75
    width: int = 5
    region_capacity: int = 200_000
    """Approximate number of shingles joined at once. Affects partitioning only, never the result."""

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1 or self.region_capacity < 1:
            raise ValueError(
                "percent must be from 1 to 100, and width and region_capacity positive"
            )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component; ``n_links`` counts the other rows linked directly.
    A-Z is lower-cased. A text shorter than the shingle width forms a single shingle. Texts without words and rows with
    a null id are never linked. Duplicate rows are linked like any identical texts; a shared id alone is not a link.
    """
    profiles, clusters = _find_similar_components(docs, similarity)
    has_id = isnotnull("doc_id")
    return join_lookup(profiles, clusters, ["digest"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_id, coalesce("component.doc_id", "doc_id")).alias("component_id"),
        zeroifnull(when(has_id, col("n_links"))).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row, with the smallest id, per :func:`jaccard_join` component."""
    profiles, clusters = _find_similar_components(docs, similarity)
    clustered = join_lookup(profiles.filter("doc_id IS NOT NULL"), clusters, ["digest"])
    is_canonical = (col("component") == struct("doc_id", "digest")).alias("stays")
    duplicate_keys = stage(
        clustered.groupBy("doc_id", "digest", is_canonical)
        .count()
        .filter("count > 1 OR NOT stays")
    )

    rows = docs.select(
        struct("*").alias("row"), document_id(), text_digest(normalised_text())
    )
    unique_rows = join_lookup(
        rows, duplicate_keys, ["doc_id", "digest"], "left_anti", row_keys=profiles
    )
    canonical_copies = join_lookup(
        rows,
        duplicate_keys.filter("stays"),
        ["doc_id", "digest"],
        "left_semi",
        row_keys=profiles,
    )
    return unpack_rows(
        unique_rows.unionByName(canonical_copies.dropDuplicates(["doc_id", "digest"]))
    )


def _find_similar_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest`` and ``size``, and each linked digest's ``component`` and ``n_links``."""
    texts = docs.select(document_id(), normalised_text()).withColumn(
        "digest", text_digest(col("text"))
    )
    profile_texts = partial(_profile_texts, similarity=similarity)
    profiles = stage(
        map_texts(
            texts, profile_texts, "doc_id long, digest binary, size long, probed long"
        )
    )
    distinct_texts = stage(
        profiles.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "size", "probed")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    candidates = stage(
        drop_isolated_texts(distinct_texts, texts, similarity.percent, similarity.width)
    )
    sets = _build_shingle_sets(
        join_lookup(texts, candidates, ["doc_id", "digest"], row_keys=profiles),
        similarity.width,
    )
    region_members = voronoi_regions(
        sets, similarity.percent, similarity.region_capacity
    )
    links = stage(
        join_regions(
            sets, region_members, similarity.percent, similarity.region_capacity
        )
    )

    components = connected_components(links.selectExpr("label AS a", "connected AS b"))
    partial_results = (
        distinct_texts.filter("copies > 1")
        .selectExpr(
            "digest", "struct(doc_id, digest) AS component", "copies - 1 AS n_links"
        )
        .union(links.select("label.digest", "label", "n_links"))
        .union(components.select("node.digest", "component", lit(0)))
    )
    clusters = partial_results.groupBy("digest").agg(
        F.min("component").alias("component"), F.sum("n_links").alias("n_links")
    )
    return profiles, stage(clusters)


def _profile_texts(chunk: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingles, offsets = shingle_sets(chunk["text"], similarity.width)
    probed_counts = ragged.segment_sums(
        is_probed(shingles, similarity.percent), offsets
    )
    return {
        "doc_id": chunk["doc_id"],
        "digest": chunk["digest"],
        "size": np.diff(offsets),
        "probed": probed_counts,
    }


def _build_shingle_sets(candidates: DataFrame, width: int) -> DataFrame:
    """Stage a shingle set for each distinct candidate, with a compact ``node`` id and a ``label`` that sorts by id."""

    def with_shingles(chunk: pa.RecordBatch) -> Columns:
        passthrough_columns = {
            name: chunk[name] for name in ("label", "copies", "size")
        }
        return {
            **passthrough_columns,
            "shingles": list_array(*shingle_sets(chunk["text"], width)),
        }

    distinct_texts = candidates.dropDuplicates(["digest"])
    sets = map_texts(
        distinct_texts.selectExpr(
            "struct(doc_id, digest) AS label", "copies", "size", "text"
        ),
        with_shingles,
        "label struct<doc_id: long, digest: binary>, copies long, size long, shingles array<long>",
    )
    return stage(sets.withColumn("node", monotonically_increasing_id()))
