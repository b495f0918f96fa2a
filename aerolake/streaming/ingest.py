"""Structured Streaming ingest into the observation lake.

The row rules live in ``aerolake.operators.ingest`` and are the same for batch
and stream.  The sink is Spark's file sink: Parquet partitioned by ``day``,
``hour`` and ``quarter``, committed through its ``_spark_metadata`` log, so a
restart on the same checkpoint neither loses nor repeats rows.  Rows are never
filtered or held back by a watermark: a late observation is appended to the
partition of its own event time and an unparsable one to the NULL partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.clock import DEFAULT_ZONE
from aerolake.operators.ingest import lines_to_lake, messages_to_lake, parsed_messages
from aerolake.schemas import LAKE_COLUMNS, LAKE_PARTITIONS


def with_trigger(writer, trigger):
    """Apply a trigger given as ``"available_now"``, ``"once"``, a processing-time string or None."""
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


#: Where a message stood in its topic.
MESSAGE_PLACE = ("topic", "partition", "offset")


def start_lake_sink(lake_rows: DataFrame, lake_path: str, checkpoint: str, trigger=None,
                    query_name: str = None, keep=()) -> StreamingQuery:
    """Append streaming lake rows, and the columns ``keep``, with a stable per-query checkpoint."""
    writer = (lake_rows.select(*keep, *LAKE_COLUMNS).writeStream
              .format("parquet").outputMode("append")
              .partitionBy(*LAKE_PARTITIONS)
              .option("path", lake_path)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def ingest_topic(messages: DataFrame, lake_path: str, checkpoint: str, trigger=None,
                 zone: str = DEFAULT_ZONE, keep=()) -> StreamingQuery:
    """Topic rows (Kafka or a stand-in file stream) to lake rows, one per message.

    ``keep`` names message columns to store beside the lake's own.
    """
    rows = parsed_messages(messages, zone, keep) if keep else messages_to_lake(messages, zone)
    return start_lake_sink(rows, lake_path, checkpoint, trigger, keep=keep)


def ingested_offsets(spark: SparkSession, lake_path: str) -> DataFrame:
    """Messages and offsets in a lake that keeps ``MESSAGE_PLACE``, per topic, partition and day."""
    stored = spark.read.schema("topic string, partition int, offset bigint, day date, hour bigint, quarter bigint")
    return (stored.parquet(lake_path).groupBy("topic", "partition", "day")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def ingest_snapshot_lines(lines: DataFrame, lake_path: str, checkpoint: str, trigger=None,
                          zone: str = DEFAULT_ZONE) -> StreamingQuery:
    """Snapshot file lines (no envelope) to lake rows, one per line."""
    return start_lake_sink(lines_to_lake(lines, "line", zone), lake_path, checkpoint, trigger)
