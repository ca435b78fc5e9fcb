from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from rollbook.scratch import stage
from tests.llm.corpus import apply_random_edits, make_edge_case_rows, generate_text


def make_pipeline_rows() -> list[tuple]:
    """Build clean (IDs 100+), low-quality (200+) and duplicate (300+) documents, and one with a fake email (400)."""
    clean = [(100 + n, generate_text(100 + n, 80), "abc"[n % 3]) for n in range(60)]
    low_quality = [
        (200 + n, generate_text(200 + n, 80).replace(" ", "### "), "a")
        for n in range(20)
    ]
    duplicates = [
        (300, clean[0][1], "b"),
        (301, apply_random_edits(clean[1][1], 0, 1), "a"),
    ]
    return [
        *clean,
        *low_quality,
        *duplicates,
        (400, f"{generate_text(400, 40)} kim@mail.example", "a"),
    ]


@pytest.fixture
def folder(frame, tmp_path):
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _, _ in make_pipeline_rows()
        if doc_id < 300 and doc_id % 2
    ]
    frame("doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_output_of_previous_stage(
    spark, documents, folder, plain_ids
):
    docs = documents(make_pipeline_rows() + make_edge_case_rows()).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, results = docs.dtypes, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, folder))
        results.append(docs.collect())
    filtered, deduplicated, sanitised, mixed = (
        Counter(row.doc_id for row in rows) for rows in results[:4]
    )

    assert filtered.keys() >= {
        *range(100, 160),
        300,
        301,
        400,
    } and filtered.keys().isdisjoint([*range(200, 220), 1, 2, 3])
    assert filtered - deduplicated == Counter([300, 301, 20])
    assert sanitised == deduplicated and all(
        "@" not in row.text and row.n_chars == len(row.text) for row in results[2]
    )
    assert mixed != sanitised and all(
        count <= 3 * sanitised[doc_id] for doc_id, count in mixed.items()
    )
    assert (
        Counter(segment.doc_id for segment in results[4] if segment.start == 0) == mixed
    )
    assert sum(segment.length for segment in results[4]) == sum(
        len(plain_ids(row.text)) + 1 for row in results[3]
    )


def test_empty_input(spark, documents, folder):
    documents([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
