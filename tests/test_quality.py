"""Compare the data quality checks that have no reference SQL against brute-force results."""

import pyarrow.parquet as pq

from rollbook.plans.quality.tables import source_key_check, source_table_check
from rollbook.sources.schemas import PRIMARY_KEYS, SCHEMAS, TEXT
from tests.comparing import assert_rows_equal


def test_every_column_is_profiled(spark, messy):
    expected = []
    for table, schema in SCHEMAS.items():
        for column, values in (
            pq.read_table(f"{messy}/{table}.parquet").to_pydict().items()
        ):
            blank_count = padded_count = None
            if schema[column].dataType == TEXT:
                texts = [value for value in values if value is not None]
                blank_count = sum(not text.strip(" ") for text in texts)
                padded_count = sum(
                    " " in (text[0], text[-1]) for text in texts if text.strip(" ")
                )
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    blank_count,
                    padded_count,
                )
            )
    assert_rows_equal(source_table_check(spark, messy), expected)


def test_duplicate_and_null_keys_are_counted(spark, college):
    source = college(
        staff=[{"staff_id": key} for key in (1, 1, 1, 2, 2, 3, None, None)]
    )
    valid_table_counts = [(table, 0, 0) for table in PRIMARY_KEYS if table != "staff"]
    assert_rows_equal(
        source_key_check(spark, source), [("staff", 2, 2), *valid_table_counts]
    )
