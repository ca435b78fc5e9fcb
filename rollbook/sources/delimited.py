"""CSV extracts that round-trip whitespace, quotes and line breaks, and distinguish nulls from empty strings."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.operators.lookups import collect_bounded

CORRUPT_RECORD_COLUMN = "unreadable_text"
MAX_FILES = 1_000_000

# Quotes are escaped by doubling, a null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV files into a new folder."""
    df.write.options(
        **CSV_OPTIONS, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(folder)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, failing if a header does not match it.

    A malformed record keeps its parseable values, with the raw text in ``unreadable_text``. Spark parses
    only the columns that a plan uses, so stage the result before filtering on that column. Since records may
    span lines, each file is read by a single task, so split large extracts into many files. Each file may use
    either LF or CRLF line endings.
    """

    def read_csv(line_ending: str) -> DataFrame:
        return (
            spark.read.schema(
                StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())])
            )
            .options(
                **CSV_OPTIONS, lineSep=line_ending, multiLine=True, enforceSchema=False
            )
            .options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN)
            # The default nullValue is the empty string, which would also parse "" as null.
            .option("nullValue", uuid4().hex)
            .csv(path)
        )

    is_crlf = col("_metadata.file_path").isin(_find_crlf_files(spark, path))
    return read_csv("\n").filter(~is_crlf).unionByName(read_csv("\r\n").filter(is_crlf))


def _find_crlf_files(spark: SparkSession, path: str) -> list[str]:
    """Return files whose header ends in CRLF. The parser's auto-detection would also rewrite line breaks in values."""
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .filter("_metadata.file_block_start = 0")
    )
    numbered = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("line")
    )
    headers = numbered.groupBy("file_path").agg(
        min_by(col("value").endswith("\r"), "line").alias("has_return")
    )
    return [
        header.file_path
        for header in collect_bounded(headers.filter("has_return"), MAX_FILES, "files")
    ]
