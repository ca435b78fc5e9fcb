"""Build the nested source tables from an export of flat parent and child tables."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from rollbook.scratch import scratch_folder
from rollbook.sources.records import select_declared_columns
from rollbook.sources.schemas import PRIMARY_KEYS, SCHEMAS, struct_of
from rollbook.sources.stored import TableSet


class ChildTable(NamedTuple):
    """An array column of a source table. Its flat form has one row per element, with the parent's primary key."""

    parent: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.parent}_{self.column}"

    @property
    def owner(self) -> str:
        return PRIMARY_KEYS[self.parent][0]

    @property
    def has_structs(self) -> bool:
        return isinstance(
            SCHEMAS[self.parent][self.column].dataType.elementType, StructType
        )

    @property
    def fields(self) -> StructType:
        element_type = SCHEMAS[self.parent][self.column].dataType.elementType
        return (
            element_type
            if self.has_structs
            else struct_of(**{self.column: element_type})
        )

    def flatten(self, parent_df: DataFrame) -> DataFrame:
        elements = (
            inline(self.column)
            if self.has_structs
            else explode(self.column).alias(self.column)
        )
        return parent_df.select(self.owner, elements)

    def nest(self, child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Add the child rows to ``parent_df`` as an array column, sorted so that reruns are deterministic."""
        elements = sort_array(collect_list(struct(*self.fields.names)))
        elements = elements if self.has_structs else elements[self.column]
        arrays_df = child_df.groupBy(self.owner).agg(elements.alias(self.column))
        return parent_df.join(arrays_df, self.owner, "left").withColumn(
            self.column, coalesce(self.column, array())
        )


CHILD_TABLES = (
    ChildTable("students", "periodics"),
    ChildTable("students", "customs"),
    ChildTable("students", "applications"),
    ChildTable("enrolments", "periodics"),
    ChildTable("staff", "appointments"),
    ChildTable("modules", "year_of_program"),
)
FLAT_PARENT_SCHEMAS = {
    parent: StructType(
        [field for field in SCHEMAS[parent] if (parent, field.name) not in CHILD_TABLES]
    )
    for parent, _ in CHILD_TABLES
}


def nest_flat_tables(
    spark: SparkSession, export: str, target: str | None = None
) -> DataFrame:
    """Write students, enrolments, staff and modules with their array columns rebuilt from a flat export.

    ``export`` contains ``<table>.parquet`` for each table and ``<table>_<column>.parquet`` for each array column. The
    :class:`TableSet` in ``target`` is overwritten; orphaned child rows go to ``quarantined_<table>_<column>``.

    Returns one row per child table and parent key that has child rows, with the ``outcome`` and the counts of rows,
    distinct rows and non-null values.
    """

    def read_table(name: str, schema: StructType) -> DataFrame:
        return select_declared_columns(
            spark.read.parquet(f"{export}/{name}.parquet"), name, schema
        )

    parent_dfs = {
        name: read_table(name, schema) for name, schema in FLAT_PARENT_SCHEMAS.items()
    }
    nested_dfs, orphan_dfs = dict(parent_dfs), {}
    for child in CHILD_TABLES:
        child_df = read_table(
            child.name, StructType([SCHEMAS[child.parent][child.owner], *child.fields])
        )
        matched_df = child_df.join(parent_dfs[child.parent], child.owner, "left_semi")
        nested_dfs[child.parent] = child.nest(matched_df, nested_dfs[child.parent])
        orphan_dfs[f"quarantined_{child.name}"] = child_df.join(
            parent_dfs[child.parent], child.owner, "left_anti"
        )

    tables = TableSet(spark, target or scratch_folder(spark, "nested-tables"))
    tables.replace(
        {name: df.select(*SCHEMAS[name].names) for name, df in nested_dfs.items()}
        | orphan_dfs
    )
    return reduce(
        DataFrame.union,
        (_summarise_child_table(child, tables) for child in CHILD_TABLES),
    )


def _summarise_child_table(child: ChildTable, tables: TableSet) -> DataFrame:
    nested_df = child.flatten(tables[child.parent]).withColumn("outcome", lit("nested"))
    quarantined_df = tables[f"quarantined_{child.name}"].withColumn(
        "outcome", lit("quarantined")
    )
    return (
        nested_df.union(quarantined_df)
        .groupBy(
            lit(".".join(child)).alias("child_table"),
            col(child.owner).alias("owner_id"),
            "outcome",
        )
        .agg(
            count("*").alias("entries"),
            count_distinct(struct(*child.fields.names)).alias("distinct_entries"),
            sum(map(count, child.fields.names)).alias("filled_values"),
        )
    )
