"""File utilities for any storage that Spark can access, built on the Hadoop FileSystem API."""

import json
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.errors import WriteConflictError

MAX_FILES_TO_INSPECT = 64


def exists(spark: SparkSession, path: str) -> bool:
    fs, location = _resolve_path(spark, path)
    return fs.exists(location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    fs, location = _resolve_path(spark, path)
    return fs.makeQualified(location).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, location = _resolve_path(spark, path)
    return fs.getFileStatus(location).isDirectory()


def is_input_within_size(df: DataFrame, size: int) -> bool:
    """Return whether ``df`` has 1 to ``MAX_FILES_TO_INSPECT`` input files totalling at most ``size`` bytes."""
    input_files = _get_inspectable_files(df)
    return (
        bool(input_files)
        and sum(fs.getFileStatus(location).getLen() for fs, location in input_files)
        <= size
    )


def read_parquet_row_count(df: DataFrame) -> int | None:
    """Sum the row counts in the input files' Parquet footers. Returns None if there are no files or too many."""
    row_counts = []
    for _, location in _get_inspectable_files(df):
        with _open_parquet(df.sparkSession, location) as reader:
            row_counts.append(reader.getRecordCount())
    return sum(row_counts) if row_counts else None


def read_parquet_schema(df: DataFrame) -> StructType | None:
    """Read the schema of the first Parquet input file, if any. Unlike schema inference, this triggers no Spark job."""
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    if not len(paths):
        return None
    converter = getattr(
        spark._jvm,
        "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
    )
    with _open_parquet(spark, _resolve_path(spark, unquote(paths[0]))[1]) as reader:
        jvm_schema = converter(spark._jsparkSession.sessionState().conf()).convert(
            reader.getFileMetaData().getSchema()
        )
    return StructType.fromJson(json.loads(jvm_schema.json()))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, location = _resolve_path(spark, folder)
    if not fs.exists(location):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(location))


def remove_folder(spark: SparkSession, folder: str) -> None:
    fs, location = _resolve_path(spark, folder)
    fs.delete(location, True)


def read_json(spark: SparkSession, path: str) -> dict:
    fs, location = _resolve_path(spark, path)
    stream = fs.open(location)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    create_file_atomically(spark, path, json.dumps(content, indent=1).encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing a temporary file and renaming it. Never overwrites an existing file."""
    folder, name = path.rsplit("/", 1)
    fs, location = _resolve_path(spark, path)
    _, temp_location = _resolve_path(spark, f"{folder}/.{name}.{uuid4().hex}")
    stream = fs.create(temp_location, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(location) or not fs.rename(temp_location, location):
        fs.delete(temp_location, False)
        raise WriteConflictError(f"{path} was written by another run")


def _get_inspectable_files(df: DataFrame) -> list[tuple]:
    paths = df.inputFiles()
    return (
        [_resolve_path(df.sparkSession, unquote(path)) for path in paths]
        if len(paths) <= MAX_FILES_TO_INSPECT
        else []
    )


def _open_parquet(spark: SparkSession, location) -> closing:
    def get_parquet_class(name: str):
        return getattr(spark._jvm, f"org.apache.parquet.{name}")

    hadoop_conf = spark._jsc.hadoopConfiguration()
    input_file = get_parquet_class("hadoop.util.HadoopInputFile").fromPath(
        location, hadoop_conf
    )
    options = get_parquet_class("HadoopReadOptions").builder(hadoop_conf).build()
    return closing(
        get_parquet_class("hadoop.ParquetFileReader").open(input_file, options)
    )


def _resolve_path(spark: SparkSession, path: str):
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location
