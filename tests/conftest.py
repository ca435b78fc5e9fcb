import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook import build_session, clock, files
from rollbook.operators.skew import HOT_KEY_SETTING
from tests.college import generate_messy_tables, write_tables
from tests.comparing import get_query_plan
from tests.sample_run import AS_OF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def stopped_clock(monkeypatch):
    monkeypatch.setattr(clock, "now", lambda: AS_OF)


@pytest.fixture(scope="session")
def sample() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def hot_keys_everywhere(spark):
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    spark.conf.set(HOT_KEY_SETTING, "8")
    yield
    spark.conf.unset(HOT_KEY_SETTING)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and tuples, using Arrow to avoid Python workers."""

    def create_df(schema: str, rows):
        struct = StructType.fromDDL(schema)
        table = pa.Table.from_pylist(
            [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
        )
        return spark.createDataFrame(table, struct)

    return create_df


@pytest.fixture
def college(tmp_path_factory):
    """Return a factory that writes the given tables to a new temporary directory and returns its path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("college"), **tables)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that fails the next commit to a path containing a given substring, after data is written."""
    original_create_json = files.create_json

    def inject_failure(path_substring: str) -> None:
        def fail_once(spark, path, content):
            if path_substring in path:
                monkeypatch.setattr(files, "create_json", original_create_json)
                raise InterruptedError("stopped by the test")
            original_create_json(spark, path, content)

        monkeypatch.setattr(files, "create_json", fail_once)

    return inject_failure


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame written during a test, including staging writes."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def write_spy(df):
        plans.append(get_query_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return plans
