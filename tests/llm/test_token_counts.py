import numpy as np
import pytest

from rollbook.errors import JobValidationError
from rollbook.llm.token_counts import count_tokens
from tests.comparing import assert_rows_equal

SEPARATOR_TOKEN_ID = 0x0102


def reference_document_spans(ids) -> list[tuple]:
    spans, start = [], 0
    for position, token in enumerate(ids):
        if token == SEPARATOR_TOKEN_ID:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(ids) - start, False)] * (start < len(ids))


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i4", 10**6)]
)
def test_document_spans_are_merged_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        "mixed.bin": np.random.default_rng(0).choice(
            [SEPARATOR_TOKEN_ID, 0, 5, 60_000], 300, p=[0.1, 0.3, 0.3, 0.3]
        ),
        "one long document.bin": [3] * 200 + [SEPARATOR_TOKEN_ID],
        "only separators.bin": [SEPARATOR_TOKEN_ID] * 14,
        "no separator.bin": [9] * 21,
        "separator bytes across two ids.bin": [0x0200, 0x0001, SEPARATOR_TOKEN_ID],
        "empty.bin": [],
    }
    for name, ids in files.items():
        np.array(ids, dtype).tofile(tmp_path / name)
    actual = count_tokens(
        spark, str(tmp_path), SEPARATOR_TOKEN_ID, dtype, block_tokens
    ).collect()
    expected = [
        (name, *span)
        for name, ids in files.items()
        for span in reference_document_spans(ids)
    ]
    assert_rows_equal(
        [(row.path.rsplit("/", 1)[1], *row[1:]) for row in actual], expected
    )


def test_rejects_truncated_file(spark, tmp_path):
    # Synthetic file truncated in the middle of a token ID.
    (tmp_path / "torn.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(JobValidationError, match="torn.bin"):
        count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID)


def test_empty_directory(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID).collect() == []
