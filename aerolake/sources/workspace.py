"""Shared working folders for checkpoints, staging and job outputs.

Every path handed out here lives under the folder the cluster names in
``spark.checkpoint.dir``, which all executors can reach.  A machine-local
temporary folder would break as soon as tasks run on more than one host, so
outside local mode the setting is required.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="aerolake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as Parquet files under the shared folder, read back.

    Later plans start from the size of these files. A checkpoint keeps the estimate of the plan that
    made it, and over the rounds of an iteration such estimates become numbers of millions of digits.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
