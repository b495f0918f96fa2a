"""The ``flights`` topic: Kafka reader and writer, and a Parquet stand-in with the same rows.

Spark's Kafka connector must be on the classpath for ``read_topic`` and
``topic_writer``.  ``read_topic_table`` reads retained topic rows kept as
Parquet (same columns as the Kafka source) in batch or as a file stream, which
is how the ingest runs where no broker is reachable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.tables import read_table, table_pattern

TOPIC = "flights"
# Producer settings of the file shipper: gzip batches, leader acknowledgement only,
# and no record above one million bytes.
PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.acks": "1",
    "kafka.max.request.size": "1000000",
}
MAX_RECORD_BYTES = 1_000_000


def read_topic(spark: SparkSession, servers: str, topic: str = TOPIC, starting: str = "latest",
               **options) -> DataFrame:
    """Subscribe to ``topic`` as a stream (``startingOffsets`` = ``starting``)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_table(spark: SparkSession, folder: str, name: str = "flight_messages",
                     streaming: bool = False, max_files_per_trigger: int = None) -> DataFrame:
    """Retained topic rows stored as the table ``name`` in ``folder``, batch or streaming."""
    stored = read_table(spark, folder, name)
    if not streaming:
        return stored
    reader = spark.readStream.schema(stored.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_pattern(folder, name))


def publishable(envelopes: DataFrame, value_col: str = "value") -> DataFrame:
    """Records the broker accepts: no key and a value of at most one million bytes."""
    return (envelopes.where(F.octet_length(F.col(value_col)) <= MAX_RECORD_BYTES)
            .withColumn("key", F.lit(None).cast("binary")))


def writer_options(servers: str, checkpoint: str, topic: str = TOPIC) -> dict:
    """How the shipper publishes to a topic, and where a restart picks up."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint, **PRODUCER_OPTIONS}


def topic_writer(envelopes: DataFrame, servers: str, checkpoint: str, topic: str = TOPIC):
    """A Kafka ``DataStreamWriter`` with the shipper's producer settings (not started)."""
    rows = publishable(envelopes).select("key", F.col("value").cast("binary").alias("value"))
    return rows.writeStream.format("kafka").options(**writer_options(servers, checkpoint, topic))
