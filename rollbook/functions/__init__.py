"""Column expressions. All use Spark built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column. Column expressions are returned unchanged."""
    return col(value) if isinstance(value, str) else value
