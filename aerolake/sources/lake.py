"""The observation lake: Parquet partitioned by Paris ``day``, ``hour`` and ``quarter``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.schemas import LAKE, LAKE_COLUMNS, LAKE_PARTITIONS


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan with partition discovery and the declared schema.

    The explicit schema keeps ``hour`` and ``quarter`` as long (inference would
    make them int) and lets a filter on ``day`` prune whole directories.
    """
    return spark.read.schema(LAKE).parquet(path).select(*LAKE_COLUMNS)


def for_days(lake: DataFrame, days) -> DataFrame:
    """Rows of the given days; on a partitioned lake this prunes directories."""
    days = [days] if isinstance(days, str) else list(days)
    return lake.where(F.col("day").isin([F.lit(d).cast("date") for d in days]))


def write_lake(df: DataFrame, path: str, mode: str = "append") -> None:
    """Batch write of lake rows, partitioned like the streaming sink.

    Rows are not shuffled first: inputs arrive in time order (topic offsets,
    poll order), so each task touches only a few quarter-hour folders, and a
    busy quarter-hour is still written by many tasks in parallel rather than
    funnelled through one.  ``lake_compaction`` merges the small files later.
    """
    df.select(*LAKE_COLUMNS).write.mode(mode).partitionBy(*LAKE_PARTITIONS).parquet(path)


def by_folder(rows: DataFrame, least: int = 1) -> DataFrame:
    """Rows dealt out so that each quarter-hour folder is written by one task, as one file.

    The number of tasks is fixed, so that adaptive execution keeps the folders spread over them.
    least: tasks that there are at least, for rows that are too many for the session's number.
    """
    tasks = max(least, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *LAKE_PARTITIONS)


def overwrite_partitions(df: DataFrame, path: str, by=LAKE_PARTITIONS) -> None:
    """Replace only the partitions present in ``df``; all others stay untouched.

    Dynamic partition overwrite stages the new files and swaps them in at job
    commit, so a rerun with the same input is idempotent and readers never see
    a half-written partition.
    """
    by = list(by)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def replace_days(rows: DataFrame, path: str, days) -> None:
    """Replace every partition of the given days with ``rows`` of those days.

    Each day folder is overwritten as a whole (static overwrite of
    ``day=<date>``), so hour and quarter folders that the new rows no longer
    fill disappear too; other days are never touched.  Rerunning with the same
    input gives the same lake.
    """
    days = [days] if isinstance(days, str) else list(days)
    for day in days:
        (rows.where(F.col("day") == F.lit(day).cast("date")).select(*LAKE_COLUMNS).drop("day")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("hour", "quarter").parquet(f"{path.rstrip('/')}/day={day}"))


def read_evolving(spark: SparkSession, path: str, zone: str = "Europe/Paris") -> DataFrame:
    """Read every Parquet file under ``path``, whatever its folder layout or age.

    Columns are matched by name against the full lake schema, so files written
    before a column existed read it as NULL.  Folder names are not trusted
    (``recursiveFileLookup`` turns partition discovery off), so ``day``,
    ``hour``, ``quarter`` and ``minute`` are recomputed from ``time``.
    """
    from aerolake.functions.clock import local_buckets
    raw = (spark.read.schema(LAKE).option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.parquet").parquet(path))
    buckets = local_buckets(F.col("time"), zone)
    return raw.select(*[buckets[c].alias(c) if c in buckets else F.col(c) for c in LAKE_COLUMNS])


def compact_lake(spark: SparkSession, source: str, target: str, days=None) -> DataFrame:
    """Rewrite a lake (or some of its days) with one file per day/hour/quarter folder.

    The compacted copy is written to ``target``, a new folder; readers keep
    using ``source`` until they are pointed at ``target`` (for a catalog table,
    ``ALTER TABLE ... SET LOCATION``), so nobody sees a half-rewritten
    partition.  Returns the compacted lake.
    """
    lake = read_lake(spark, source)
    if days is not None:
        lake = for_days(lake, days)
    # As many writers as the scan has tasks, so that a larger lake does not mean larger tasks.
    by_folder(lake, lake.rdd.getNumPartitions()).write.mode("overwrite").partitionBy(*LAKE_PARTITIONS).parquet(target)
    return read_lake(spark, target)
