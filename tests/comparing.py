"""Helpers for comparing Spark results with DuckDB SQL run on the same files, and for inspecting query plans."""

import contextlib
import io
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(folder, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_rows_equal(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_sql(
    actual_df: DataFrame, folder, sql: str, may_be_empty: bool = False
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect(folder) as connection:
        relation = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(name), str(name).lower())
            for name in relation.types
        ]
        assert actual_df.dtypes == list(zip(relation.columns, types))
        expected = relation.fetchall()
    assert expected or may_be_empty, "the comparison would prove nothing"
    assert_rows_equal(actual_df, expected)


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
