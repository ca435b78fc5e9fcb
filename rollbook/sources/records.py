"""Load and validate the college's source tables."""

import os
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook import files
from rollbook.errors import NotStreamableError, SchemaMismatchError
from rollbook.functions.periods import AcademicYear
from rollbook.operators.skew import HotKeys, get_hot_key_threshold, hot_keys
from rollbook.sources.calendar import Calendar
from rollbook.sources.schemas import SCHEMAS, find_schema_mismatches


class Records:
    """Access to source tables by name, as in ``records["students"]``, each with its declared schema.

    Entries in ``tables`` (DataFrames or catalog table names) take precedence. Other tables are read from
    ``<folder>/<name>.parquet``, which may be a file or a folder of files. Schemas are validated on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame | str] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._given = dict(tables or {})
        self._opened: dict[str, DataFrame] = {}
        self._hot_keys: dict[tuple[str, ...], HotKeys] = {}

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Records":
        """Create ``Records`` from the tables and views in ``database`` that match the source table names."""
        full_names = {name: f"{database}.{name}" for name in SCHEMAS}
        return cls(
            spark,
            tables={
                name: full_name
                for name, full_name in full_names.items()
                if spark.catalog.tableExists(full_name)
            },
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return the supplied streaming DataFrame for a table, or stream from its catalog table or Parquet path."""
        validated_df = self[name]
        supplied = self._given.get(name)
        if validated_df.isStreaming:
            return validated_df
        if isinstance(supplied, DataFrame):
            raise NotStreamableError(
                f"{name} must be a streaming DataFrame, a catalog table or a folder"
            )
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if supplied:
            return select_declared_columns(reader.table(supplied), name, SCHEMAS[name])
        # The file stream source accepts a single file only if its path is a glob.
        path = self._path(
            name if files.is_folder(self.spark, self._path(name)) else f"{{{name}}}"
        )
        return reader.schema(SCHEMAS[name]).parquet(path)

    def hot_keys(self, name: str, *columns: str) -> HotKeys:
        """Return a table's skewed keys: non-null values of ``columns`` with too many rows for one task.

        A streaming DataFrame cannot be profiled and is assumed to have no hot keys.
        """
        if (name, *columns) not in self._hot_keys:
            row_count = (
                None
                if name in self._given
                else files.read_parquet_row_count(self[name])
            )
            skip_detection = (
                self[name].isStreaming
                or row_count is not None
                and row_count < get_hot_key_threshold(self.spark)
            )
            non_null_df = self[name].dropna(subset=columns)
            self._hot_keys[name, *columns] = (
                HotKeys({}) if skip_detection else hot_keys(non_null_df, *columns)
            )
        return self._hot_keys[name, *columns]

    def replacing(self, **tables: DataFrame) -> "Records":
        """Return a copy with the given tables overridden, for example by cleaned versions."""
        return Records(self.spark, self._folder, self._given | tables)

    def check_schemas(self, names: Iterable[str] = SCHEMAS) -> None:
        """Validate table schemas, reporting all missing columns and type mismatches in a single error."""
        if mismatches := [
            mismatch
            for name in names
            for mismatch in find_schema_mismatches(name, self._as_found(name).schema)
        ]:
            raise SchemaMismatchError("; ".join(mismatches))

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar.read(self["academic_years"])

    @property
    def year(self) -> AcademicYear:
        """The current academic year."""
        return self.calendar.current

    def _open(self, name: str) -> DataFrame:
        """Load and validate a table, trying a Parquet footer first, then inference to pick up partition columns."""
        if name not in self._given:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
            if not find_schema_mismatches(
                name, files.read_parquet_schema(df) or df.schema
            ):
                return df
        return select_declared_columns(self._as_found(name), name, SCHEMAS[name])

    def _as_found(self, name: str) -> DataFrame:
        if name not in self._given:
            return self.spark.read.parquet(self._path(name))
        return (
            self.spark.table(supplied)
            if isinstance(supplied := self._given[name], str)
            else supplied
        )

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise SchemaMismatchError(
                f"{name} is missing, and there is no folder to read it from"
            )
        return f"{self._folder.rstrip('/')}/{name}.parquet"


Source = str | os.PathLike | Mapping[str, DataFrame] | Records


def select_declared_columns(df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Select the columns in ``schema``, raising ``SchemaMismatchError`` on a missing column or type mismatch."""
    if mismatches := find_schema_mismatches(name, df.schema, schema):
        raise SchemaMismatchError("; ".join(mismatches))
    return df if df.columns == schema.names else df.select(*schema.names)


def open_records(spark: SparkSession, source: Source) -> Records:
    """Create ``Records`` from a folder of Parquet tables or a mapping of DataFrames, or return an existing instance."""
    if isinstance(source, Records):
        return source
    if isinstance(source, Mapping):
        return Records(spark, tables=source)
    return Records(spark, os.fspath(source))
