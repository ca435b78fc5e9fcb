import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from rollbook.errors import WriteConflictError
from rollbook.llm.queries import archived_tokens
from rollbook.llm.rans import CorruptBlockError, FrequencyTable
from rollbook.llm.tables import read_table
from rollbook.llm.token_archive import read_token_archive, write_token_archive
from rollbook.llm.tokenizer import Tokenizer
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, generate_text


@pytest.mark.parametrize("count", [0, 1, 511, 1025, 200_001])
@pytest.mark.parametrize("id_count", [1, 3, 70_000])
def test_blocks_round_trip_and_compress_close_to_entropy(count, id_count):
    ids = np.random.default_rng(count).zipf(1.2, count) % id_count
    counts = np.bincount(ids, minlength=id_count)
    table = FrequencyTable.from_counts(counts)
    block = table.encode(ids)
    assert np.array_equal(FrequencyTable(table.slots.tolist()).decode(block), ids)
    entropy_bytes = -np.log2(counts[ids] / max(count, 1)).sum() / 8
    assert len(block) <= 1.01 * entropy_bytes + count / 60 + 40


def test_detects_corrupt_blocks_and_mismatched_frequency_tables():
    table = FrequencyTable.from_counts(np.array([5, 3, 0, 1]))
    block = table.encode(np.array([0, 1, 3] * 30))
    # Deliberately corrupt each copy by flipping one bit.
    corrupted = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for invalid_block in [
        *corrupted,
        block[:-1],
        b"",
        FrequencyTable.from_counts(np.array([1, 1])).encode(np.array([0])),
    ]:
        with pytest.raises(CorruptBlockError):
            table.decode(invalid_block)
    with pytest.raises(ValueError, match="no slot"):
        table.encode(np.array([2]))


def test_edge_case_documents_round_trip_in_order(
    spark, documents, vocabulary, plain_ids, tmp_path
):
    rows = make_edge_case_rows() + [(500 - n, generate_text(n, 50)) for n in range(60)]
    archive_dir = tmp_path / "archive"
    write_token_archive(
        documents(rows), str(archive_dir), Tokenizer(vocabulary, 2), block_tokens=500
    )

    actual = read_token_archive(spark, str(archive_dir)).orderBy("start").collect()
    decoded = [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    assert_rows_equal(decoded, [(row[0], *plain_ids(row[1]), 2) for row in rows])
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]

    resumed_df = read_token_archive(
        spark, str(archive_dir), from_token=actual[40].start + 1
    )
    assert resumed_df.orderBy("start").collect() == actual[40:]
    with pytest.raises(WriteConflictError):
        write_token_archive(documents(rows), str(archive_dir), Tokenizer(vocabulary, 2))

    part_files = sorted((archive_dir / "blocks").glob("*.rans"))
    assert len(part_files) > 1
    # Deliberately corrupt the file by reversing its bytes.
    part_files[0].write_bytes(part_files[0].read_bytes()[::-1])
    with pytest.raises(PythonException, match="checksum"):
        read_token_archive(spark, str(archive_dir)).collect()


def test_duplicate_rows_are_distributed_across_files(
    spark, documents, vocabulary, plain_ids, tmp_path
):
    text = generate_text(0, 20)
    archive_dir = str(tmp_path / "archive")
    write_token_archive(
        documents([(7, text)] * 600),
        archive_dir,
        Tokenizer(vocabulary, 2),
        block_tokens=500,
    )

    ids = np.array([*plain_ids(text), 2], "<u4")
    expected = [(7, n * len(ids), len(ids), ids.tobytes()) for n in range(600)]
    assert read_token_archive(spark, archive_dir).orderBy("start").collect() == expected
    tokens_per_file = (
        spark.read.parquet(f"{archive_dir}/checkpoints")
        .groupBy("file")
        .sum("n_tokens")
        .collect()
    )
    assert max(n_tokens for _, n_tokens in tokens_per_file) < 250 * len(ids)


def test_empty_input(spark, documents, vocabulary, tmp_path):
    write_token_archive(
        documents([]), str(tmp_path / "archive"), Tokenizer(vocabulary, 2)
    )
    assert read_token_archive(spark, str(tmp_path / "archive")).collect() == []


def test_sample_archive_matches_reference_tokenisation(spark, sample, plain_ids):
    expected, start = [], 0
    for row in read_table(spark, sample, "documents").orderBy("doc_id").collect():
        ids = np.array([*plain_ids(row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(archived_tokens(spark, sample), expected)
