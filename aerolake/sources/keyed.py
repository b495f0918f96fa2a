"""Tables with one current row per key, stored as a log of changes.

Every batch appends its own best row of each key, so it writes in proportion to its size and
never replaces a stored file: a crash at any moment loses nothing. Reading picks the best row of
each key. Structured Streaming's ``foreachBatch`` may deliver a micro-batch twice; the second
copy adds equal rows, which changes no answer.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.measures import first_per_group


class KeyedTable(NamedTuple):
    """keys: columns that name a row. order: SQL expressions; the row with the smallest wins, and
    the remaining columns break ties. partition_by: those of the keys that name folders."""

    keys: tuple
    order: tuple
    partition_by: tuple = ()

    def best(self, rows: DataFrame) -> DataFrame:
        return first_per_group(rows, self.keys, [F.expr(o) for o in self.order], rank_col=None).select(*rows.columns)

    def upsert(self, updates: DataFrame, path: str) -> None:
        self.best(updates).write.mode("append").partitionBy(*self.partition_by).parquet(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self.best(spark.read.parquet(path))

    def compact(self, spark: SparkSession, path: str, target: str) -> None:
        """Write the current rows alone as a new table; run it while no stream writes to ``path``."""
        self.read(spark, path).write.partitionBy(*self.partition_by).parquet(target)

    def sink(self, path: str):
        """A ``foreachBatch`` function that upserts every micro-batch into ``path``."""
        return lambda batch, batch_id: self.upsert(batch, path)
