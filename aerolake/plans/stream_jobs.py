"""Streaming jobs over a table folder, each run until caught up and read back.

Each takes ``(spark, folder)``: the input table is read as a file stream (the
same rows a live source would deliver), the query runs with
``trigger(availableNow=True)`` on a fresh checkpoint under the shared folder,
and the function returns the sink's content as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.schemas import LAKE
from aerolake.sources.lake import read_lake
from aerolake.sources.snapshots import read_snapshot_records
from aerolake.sources.tables import read_table, table_pattern
from aerolake.sources.topic import TOPIC, read_topic, read_topic_table, topic_writer
from aerolake.sources.workspace import fresh_path
from aerolake.streaming import enrich as senrich
from aerolake.streaming import live, watch
from aerolake.streaming.ingest import MESSAGE_PLACE, ingest_topic, ingested_offsets

NOW = "available_now"


def table_stream(spark: SparkSession, folder: str, name: str, schema=None,
                 max_files_per_trigger: int = None) -> DataFrame:
    """A stored table read as a file stream (its files are the stream's input)."""
    schema = schema or read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_pattern(folder, name))


def _paths(spark, *labels):
    return [fresh_path(spark, label) for label in labels]


def stream_busiest_airlines(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "airline-counts", "checkpoint")
    lake = table_stream(spark, folder, "flight_lake", LAKE)
    live.run_live_airline_counts(lake, table, ckpt, NOW).awaitTermination()
    return live.AIRLINE_COUNTS.read(spark, table).select("day", "airline_name", "count")


def stream_quarter_hour_traffic(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "quarter-traffic", "checkpoint")
    live.run_quarter_hour_traffic(table_stream(spark, folder, "flight_messages"), table, ckpt, NOW) \
        .awaitTermination()
    return live.quarter_hour_traffic(spark, table)


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "first-copies", "checkpoint")
    live.run_dedup_messages(table_stream(spark, folder, "flight_messages"), table, ckpt, NOW) \
        .awaitTermination()
    return live.FIRST_COPIES.read(spark, table).select("offset", "timestamp", "value")


def stream_current_positions(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "positions", "checkpoint")
    live.run_current_positions(table_stream(spark, folder, "flight_messages"), table, ckpt, NOW) \
        .awaitTermination()
    return live.POSITIONS.read(spark, table).select(*live.POSITION_COLUMNS)


def stream_airport_balance(spark: SparkSession, folder: str) -> DataFrame:
    flights, balance, ckpt = _paths(spark, "latest-flights", "balance", "checkpoint")
    live.run_airport_balance(table_stream(spark, folder, "flight_lake", LAKE), flights, balance,
                             ckpt, NOW).awaitTermination()
    return spark.read.parquet(balance).select("day", "airport_iata", "inbound", "outbound", "difference")


def stream_feed_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    lake, ckpt = _paths(spark, "lake", "checkpoint")
    lists = lambda: (read_table(spark, folder, "airlines"), read_table(spark, folder, "airports"))
    senrich.run_feed_to_lake(table_stream(spark, folder, "flight_feed"), lists, lake, ckpt, NOW).awaitTermination()
    return read_lake(spark, lake)


def stream_landings(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "landings", "checkpoint")
    live.run_landings(table_stream(spark, folder, "flight_positions"), table, ckpt, NOW).awaitTermination()
    return live.landings(spark, table)


def lost_contact_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flights that fell silent in the air for more than an hour, and when they were heard again."""
    table, ckpt = _paths(spark, "lost-contacts", "checkpoint")
    alerts = watch.lost_contacts(table_stream(spark, folder, "flight_positions"))
    watch.run_watch(alerts, table, ckpt, NOW).awaitTermination()
    return watch.current_alerts(spark, table)


def stream_feed_to_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "snapshots", "checkpoint")
    lists = lambda: (read_table(spark, folder, "airlines"), read_table(spark, folder, "airports"))
    senrich.run_feed_to_snapshots(table_stream(spark, folder, "flight_feed"), lists, out, ckpt, NOW).awaitTermination()
    return read_snapshot_records(spark, out)


def broker_topic_to_lake(spark: SparkSession, folder: str = None, servers: str = None, topic: str = TOPIC,
                         starting: str = "latest", lake: str = None, checkpoint: str = None) -> DataFrame:
    """Ingest what a broker's topic holds that is new, and count what the lake holds of it.

    Every run on the same ``lake`` and ``checkpoint``, which a broker needs, goes on where the last
    one stopped. ``starting`` counts for the first run alone: with ``latest`` it takes no message,
    but marks the end of the topic, from which the next run goes on; ``earliest`` takes all that
    the broker holds. Without a broker, the retained topic in ``folder`` is read from its start.
    """
    if servers and not (lake and checkpoint):
        raise ValueError("reading from a broker needs a lake and a checkpoint that outlast the run")
    lake, checkpoint = lake or fresh_path(spark, "lake"), checkpoint or fresh_path(spark, "checkpoint")
    messages = read_topic(spark, servers, topic, starting) if servers else read_topic_table(spark, folder, streaming=True)
    ingest_topic(messages, lake, checkpoint, NOW, keep=MESSAGE_PLACE).awaitTermination()
    return ingested_offsets(spark, lake)


def publish_enriched_feed(spark: SparkSession, folder: str, servers: str = None, checkpoint: str = None) -> DataFrame:
    """Publish what is new in the feed as enriched envelopes, and return all that the feed gives.

    With a broker, the job publishes to the topic until it has caught up, and every run on the same
    ``checkpoint``, which it then needs, goes on where the last one stopped. Without one, a Parquet
    table stands for the topic.
    """
    if servers and not checkpoint:
        raise ValueError("publishing to a broker needs a checkpoint that outlasts the run")
    lists = read_table(spark, folder, "airlines"), read_table(spark, folder, "airports")
    envelopes = senrich.enriched_envelopes(table_stream(spark, folder, "flight_feed"), *lists)
    text = F.col("value").cast("string").alias("value")
    if servers:
        topic_writer(envelopes.select("value"), servers, checkpoint).trigger(availableNow=True).start().awaitTermination()
        return senrich.enriched_envelopes(read_table(spark, folder, "flight_feed"), *lists).select("id", "polled_at", text)
    out = fresh_path(spark, "topic")
    (envelopes.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint or fresh_path(spark, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(out).select("id", "polled_at", text)
