"""Versioned Parquet result tables with atomic commits, so a failed or interrupted job cannot corrupt them.

Overwriting a folder is not atomic, so each write goes to a new folder. Once it completes, a numbered manifest
under ``_versions`` lists the folders that make up the new version. Readers see either the old snapshot or the
new one, never a mixture. This module deletes nothing; ``superseded_folders`` lists what can be cleaned up.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc_nulls_last, lit, pmod, rank
from pyspark.sql.types import IntegerType, StructField, StructType

from rollbook import files
from rollbook.operators.lookups import collect_bounded
from rollbook.operators.merges import (
    apply_changes,
    conform_to_schema,
    null_safe_join,
    upsert_by_key,
)

MAX_PARTITIONS = 200_000
BUCKETS_SETTING = "spark.rollbook.tableBuckets"
DEFAULT_BUCKETS = 8
FEW_FOLDERS = 16
MAX_LAYERS = 64
LAYER_FIELD = StructField("_layer", IntegerType())


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table into ``<name>=<value>`` folders, so that a merge rewrites only the affected partitions.

    ``value`` is a date or numeric expression derived from the row's key. Rows are shuffled by it before writing,
    unless ``few_per_task`` indicates that each task already writes to only a few partitions.
    """

    name: str
    value: Column
    few_per_task: bool = False

    @classmethod
    def by_hash(cls, spark: SparkSession, *key: str) -> "Partitioning":
        """Bucket by Spark's shuffle hash of ``key``, for tables whose changes are not clustered by date."""
        n_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        return cls(
            f"bucket_of_{n_buckets}",
            pmod(F.hash(*key), lit(n_buckets)),
            few_per_task=n_buckets <= FEW_FOLDERS,
        )

    @property
    def label(self) -> Column:
        return coalesce(self.value.cast("string"), lit("none"))


class StoredTable:
    """A snapshot of the table in ``folder``, loaded on construction and advanced by each write through this instance.

    Every write accepts ``notes``: metadata committed atomically with the data, which jobs use to track progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: Partitioning | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.partitioning = partitioning
        default_state = {
            "version": 0,
            "partitioning": None,
            "layered_by": None,
            "folders": [],
            "notes": {},
        }
        self._state = default_state | _read_version(spark, self.folder, version)

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict:
        return self._state["notes"]

    def read(self) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored in {self.folder}")
        return self._scan(
            self._state["folders"], StructType.fromJson(self._state["schema"])
        )

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the table does not exist yet."""
        return self._scan(self._state["folders"], schema)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the table, pruned to the partitions that the rows of ``df`` belong to."""
        return self._split_by(df, StructType.fromJson(self._state["schema"]))[0]

    def read_keys(
        self, df: DataFrame, key: Sequence[str], hidden_too: bool = False
    ) -> DataFrame:
        """Read the rows matching ``df`` on ``key``, using its schema. Layers are resolved only for the matching rows.

        ``hidden_too`` skips layer resolution and its shuffle, for callers that can tolerate superseded rows.
        """
        layers_df = self._layers(self._state["folders"], df.schema)
        matched_df = null_safe_join(layers_df, df.select(*key), key, "left_semi")
        return (
            matched_df.drop(LAYER_FIELD.name)
            if hidden_too
            else self._resolved(matched_df)
        )

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, [], notes)

    def replace_near(self, changes_df: DataFrame, df: DataFrame, **notes) -> None:
        """Overwrite the table with ``df``, assuming only the partitions affected by ``changes_df`` differ."""
        if (affected_partitions := self._touched(changes_df)) is not None:
            df = df.filter(self.partitioning.label.isin(*affected_partitions))
        self._commit(df, self._folders_beside(affected_partitions), notes)

    def append(self, df: DataFrame, **notes) -> None:
        self.compact()
        self._commit(df, self._state["folders"], notes)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        affected_partitions: set[str] | None = None,
        **notes,
    ) -> None:
        """Rewrite the partitions affected by ``df`` with the result of ``merge_fn(existing_df, df)``.

        Finding those partitions takes an extra pass over ``df``, so it should be a plain scan or staged, unless the
        caller passes all of their labels as ``affected_partitions``.
        """
        existing_df, retained_folders = self._split_by(
            df, df.schema, affected_partitions
        )
        self._commit(merge_fn(existing_df, df), retained_folders, notes)

    def upsert(self, df: DataFrame, key: Sequence[str], **notes) -> None:
        """Upsert ``df``, replacing any existing rows with the same key.

        A partitioned table rewrites the affected partitions (copy-on-write). An unpartitioned table adds a layer
        that supersedes older rows with the same key (merge-on-read), so only the changed rows are written.
        """
        if self.partitioning:
            self.merge(
                df,
                lambda existing_df, updates_df: upsert_by_key(
                    existing_df, updates_df, key
                ),
                **notes,
            )
            return
        if (
            self._state["layered_by"] != list(key)
            or len(self._state["folders"]) >= MAX_LAYERS
        ):
            self.compact()
        self._commit(
            df,
            self._state["folders"],
            notes,
            layered_by=list(key) if self._state["folders"] else None,
        )

    def compact(self) -> None:
        """Compact the upsert layers into one. Runs automatically at ``MAX_LAYERS``."""
        if self._state["layered_by"]:
            self.replace(self.read())

    def apply(
        self, changes_df: DataFrame, key: Sequence[str], schema: StructType, **notes
    ) -> None:
        """Apply the staged inserts, updates and deletes produced by ``diff_snapshots``."""
        existing_df, retained_folders = self._split_by(changes_df, schema)
        self._commit(
            apply_changes(existing_df, changes_df, key), retained_folders, notes
        )

    def expose_as(self, view_name: str) -> None:
        """Point a catalog view at the current version, giving SQL clients and dashboards a stable name."""
        self.compact()
        path_glob = f"{self.folder}/{{{','.join(self._state['folders'])}}}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{path_glob}`"
        )

    def superseded_folders(self) -> list[str]:
        """List the unreferenced data folders left by earlier versions and incomplete writes."""
        referenced = {folder.split("/")[0] for folder in self._state["folders"]}
        data_folders = [
            name
            for name in files.list_folder(self.spark, self.folder)
            if name.startswith("data-")
        ]
        candidates = [
            name for name in data_folders if int(name.split("-")[1]) <= self.version
        ]
        return [
            f"{self.folder}/{name}" for name in candidates if name not in referenced
        ]

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        return self._resolved(self._layers(folders, schema))

    def _layers(self, folders: Collection[str], schema: StructType) -> DataFrame:
        schema = (
            StructType([*schema, LAYER_FIELD]) if self._state["layered_by"] else schema
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{folder}" for folder in folders)
        )

    def _resolved(self, layers_df: DataFrame) -> DataFrame:
        if not self._state["layered_by"]:
            return layers_df
        layer_window = Window.partitionBy(*self._state["layered_by"]).orderBy(
            desc_nulls_last(LAYER_FIELD.name)
        )
        return (
            layers_df.withColumn(LAYER_FIELD.name, rank().over(layer_window))
            .filter(f"{LAYER_FIELD.name} = 1")
            .drop(LAYER_FIELD.name)
        )

    def _touched(
        self, changes_df: DataFrame, known_partitions: set[str] | None = None
    ) -> set[str] | None:
        """Return the affected partition labels, or None if the table is unpartitioned or stored with another scheme."""
        if (
            self.partitioning is None
            or self.partitioning.name != self._state["partitioning"]
        ):
            return None
        if known_partitions is not None:
            return known_partitions
        labels_df = changes_df.select(self.partitioning.label).distinct()
        return {
            label
            for (label,) in collect_bounded(labels_df, MAX_PARTITIONS, "partitions")
        }

    def _folders_beside(self, affected_partitions: set[str] | None) -> list[str]:
        folders = [] if affected_partitions is None else self._state["folders"]
        return [
            folder
            for folder in folders
            if folder.split("=")[-1] not in affected_partitions
        ]

    def _split_by(
        self,
        changes_df: DataFrame,
        schema: StructType,
        affected_partitions: set[str] | None = None,
    ) -> tuple[DataFrame, list[str]]:
        """Return the existing rows in the partitions affected by ``changes_df``, and the unaffected folders."""
        retained_folders = self._folders_beside(
            self._touched(changes_df, affected_partitions)
        )
        return (
            self._scan(
                sorted(set(self._state["folders"]) - set(retained_folders)), schema
            ),
            retained_folders,
        )

    def _commit(
        self,
        df: DataFrame,
        retained_folders: list[str],
        notes: dict,
        layered_by: list[str] | None = None,
    ) -> None:
        version = self.version + 1
        partitioning = self.partitioning.name if self.partitioning else None
        output_df = df.withColumn(LAYER_FIELD.name, lit(version)) if layered_by else df
        state = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "partitioning": (
                partitioning
                if not retained_folders or partitioning == self._state["partitioning"]
                else None
            ),
            "layered_by": layered_by,
            "folders": retained_folders
            + self._write(output_df, f"data-{version:08d}-{uuid4().hex[:12]}"),
            "notes": self.notes | notes,
        }
        _create_version(self.spark, self.folder, state)
        self._state = state

    def _write(self, df: DataFrame, name: str) -> list[str]:
        path = f"{self.folder}/{name}"
        if self.partitioning is None:
            df.write.parquet(path)
            return [name]
        column = self.partitioning.name
        partitioned_df = df.withColumn(column, self.partitioning.label)
        if not self.partitioning.few_per_task:
            # Rebalance to coalesce small partitions into fewer files and split large ones across tasks.
            partitioned_df = partitioned_df.hint("rebalance", column)
        partitioned_df.write.partitionBy(column).parquet(path)
        return [
            f"{name}/{part}"
            for part in files.list_folder(self.spark, path)
            if part.startswith(f"{column}=")
        ]


class TableSet:
    """Tables in ``<folder>/<name>`` that are committed together, so ``tables[name]`` reads a consistent snapshot."""

    def __init__(self, spark: SparkSession, folder: str, **partitionings: Partitioning):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.partitionings = partitionings
        self._state = {"version": 0, "tables": {}} | _read_version(spark, self.folder)

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name, self._state["tables"][name]).read()

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        validate: Callable[[dict[str, DataFrame]], None] = lambda outputs: None,
    ) -> None:
        """Write all ``tables``, then publish them atomically unless ``validate`` raises on the written data."""
        targets = {name: self._table(name) for name in tables}
        for name, table in targets.items():
            table.replace(tables[name])
        validate({name: table.read() for name, table in targets.items()})
        state = {
            "version": self._state["version"] + 1,
            "tables": {name: targets[name].version for name in targets},
        }
        _create_version(self.spark, self.folder, state)
        self._state = state

    def _table(self, name: str, version: int | None = None) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", self.partitionings.get(name), version
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(1).select().limit(0), schema)


def _read_version(spark: SparkSession, folder: str, version: int | None = None) -> dict:
    """Read the manifest for ``version`` (the latest by default), or return an empty dict if there are no versions."""
    filenames = files.list_folder(spark, f"{folder}/_versions")
    version = version or max(
        (int(name.removesuffix(".json")) for name in filenames if name[0].isdigit()),
        default=0,
    )
    return (
        files.read_json(spark, f"{folder}/_versions/{version:08d}.json")
        if version
        else {}
    )


def _create_version(spark: SparkSession, folder: str, state: dict) -> None:
    files.create_json(spark, f"{folder}/_versions/{state['version']:08d}.json", state)
