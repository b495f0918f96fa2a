"""Named input tables stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession



def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder; columns are pruned and filters pushed down lazily."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_pattern(folder: str, name: str) -> str:
    """A path pattern for reading a table as a file stream, be it one file or a folder of many.

    A stream takes a folder or a pattern, not the path of a single file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"
