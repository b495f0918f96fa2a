"""Continuously maintained answers over the lake and the topic.

Each job is a Structured Streaming query with a stable checkpoint.  Stateful
steps use Spark's state store (deduplication, aggregation) and emit changed
rows in update mode; the sink appends them to a keyed Parquet table
(``aerolake.sources.keyed``), which is idempotent, so a replayed micro-batch
or a restart neither loses nor double-counts anything.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.clock import DEFAULT_ZONE, epoch_seconds, local_buckets
from aerolake.operators.arrivals import flight_movements
from aerolake.operators.ingest import decode_value, envelope_message, parsed_messages
from aerolake.operators.measures import airport_balance, known_airlines
from aerolake.schemas import LAKE_COLUMNS
from aerolake.sources.keyed import KeyedTable
from aerolake.streaming.ingest import with_trigger


AIRLINE_COUNTS = KeyedTable(("day", "airline_name"), ("-count",), ("day",))
QUARTER_MESSAGES = KeyedTable(("received_day", "quarter_start", "aircraft_id"), ("-messages",), ("received_day",))
FIRST_COPIES = KeyedTable(("digest",), ("offset",))
POSITIONS = KeyedTable(("aircraft_id",), ("-time", "-offset"))
#: As ``active_flights``: greatest time first, NULL times last.
LATEST_FLIGHTS = KeyedTable(("day", "aircraft_id"), ("time is null", "-time"), ("day",))

#: A flight's newest state has the most fixes, then a destination, then the smallest one.
LANDINGS = KeyedTable(("id",), ("-fixes", "destination_airport_iata is null", "destination_airport_iata"))


def _start(df: DataFrame, sink, checkpoint: str, trigger, mode: str = "update") -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


# ---------------------------------------------------------------- Q1, live

def live_airline_counts(lake_stream: DataFrame) -> DataFrame:
    """Distinct flights per (day, known airline) as an updating stream.

    The first stateful step remembers every (day, airline, flight) seen, so
    repeated rows and late rows for an earlier day are handled exactly; the
    second keeps the running count per (day, airline).
    """
    rows = known_airlines(lake_stream.where(F.col("day").isNotNull()))
    return (rows.select("day", "airline_name", "aircraft_id")
            .dropDuplicates(["day", "airline_name", "aircraft_id"])
            .groupBy("day", "airline_name").agg(F.count(F.lit(1)).alias("count")))


def run_live_airline_counts(lake_stream: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    return _start(live_airline_counts(lake_stream), AIRLINE_COUNTS.sink(table), checkpoint, trigger)


# ---------------------------------------------------------------- traffic per quarter-hour

#: Seconds that a message may arrive after the position it reports: three days.
LATENESS = 3 * 86400


def live_quarter_flight_messages(messages_stream: DataFrame, lateness_seconds: int = LATENESS,
                                 zone: str = DEFAULT_ZONE) -> DataFrame:
    """Parsed messages per (day received, quarter-hour of the position, aircraft id).

    Messages received more than ``lateness_seconds`` after their own time are not counted. The
    watermark follows the broker's clock, so a wrong time inside a message cannot make others
    count as late; state is kept for the days received within the allowance.
    """
    parsed = parsed_messages(messages_stream, zone, keep=("offset", "timestamp"))
    received = epoch_seconds("timestamp", messages_stream.schema["timestamp"].dataType)
    rows = (parsed.where(F.col("parsed") & F.col("time").isNotNull() & (received - F.col("time") <= lateness_seconds))
            .select(F.timestamp_seconds(received).alias("received"), "aircraft_id",
                    (F.col("time") - F.pmod("time", F.lit(900.0))).alias("quarter_start")))
    return (rows.withWatermark("received", f"{lateness_seconds} seconds")
            .groupBy(F.window("received", "1 day").alias("w"), "quarter_start", "aircraft_id")
            .agg(F.count(F.lit(1)).alias("messages"))
            .select(F.floor(F.unix_seconds("w.start") / 86400).alias("received_day"), "quarter_start", "aircraft_id",
                    "messages"))


def run_quarter_hour_traffic(messages_stream: DataFrame, table: str, checkpoint: str, trigger=None,
                             lateness_seconds: int = LATENESS) -> StreamingQuery:
    return _start(live_quarter_flight_messages(messages_stream, lateness_seconds), QUARTER_MESSAGES.sink(table),
                  checkpoint, trigger)


def quarter_hour_traffic(spark, table: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Messages and distinct non-NULL flights per Paris (day, hour, quarter) from the live table.

    Two quarter-hours share a Paris wall clock when summer time ends, so flights are made distinct
    by wall clock first.
    """
    b = local_buckets(F.col("quarter_start"), zone)
    quarter = ["day", "hour", "quarter"]
    rows = QUARTER_MESSAGES.read(spark, table).select(*[b[c].alias(c) for c in quarter], "aircraft_id", "messages")
    return (rows.groupBy(*quarter, "aircraft_id").agg(F.sum("messages").alias("messages"))
            .groupBy(*quarter).agg(F.sum("messages").cast("long").alias("messages"),
                                   F.count("aircraft_id").alias("flights")))


# ---------------------------------------------------------------- resent copies

def live_first_copies(messages_stream: DataFrame) -> DataFrame:
    """Per distinct message, the (offset, timestamp, value) of its smallest-offset copy.

    Copies carry the same record: a resend has a new envelope around it. A value without a readable
    ``message`` is a copy only of equal bytes, never of a message that reads the same.
    """
    message = envelope_message(decode_value("value"))
    digest = F.when(message.isNotNull(), F.concat(F.lit("message "), F.sha2(message, 256))).otherwise(F.concat(F.lit("value "), F.sha2("value", 256)))
    return (messages_stream.groupBy(digest.alias("digest"))
            .agg(F.min(F.struct("offset", "timestamp", "value")).alias("m"))
            .select("digest", "m.offset", "m.timestamp", "m.value"))


def run_dedup_messages(messages_stream: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    return _start(live_first_copies(messages_stream), FIRST_COPIES.sink(table), checkpoint, trigger)


# ---------------------------------------------------------------- current positions

POSITION_COLUMNS = ["aircraft_id", "time", "current_lat", "current_lon", "on_ground",
                    "ground_speed", "airline_name", "offset"]


def live_latest_positions(messages_stream: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Latest parsed position per aircraft id: greatest time, then greatest offset."""
    parsed = parsed_messages(messages_stream, zone, keep=("offset",))
    rows = parsed.where(F.col("parsed") & F.col("aircraft_id").isNotNull() & F.col("time").isNotNull())
    best = F.max(F.struct("time", "offset", *[c for c in POSITION_COLUMNS
                                               if c not in ("aircraft_id", "time", "offset")]))
    return rows.groupBy("aircraft_id").agg(best.alias("m")).select(
        "aircraft_id", *[F.col(f"m.{c}").alias(c) for c in POSITION_COLUMNS if c != "aircraft_id"])


def run_current_positions(messages_stream: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    return _start(live_latest_positions(messages_stream), POSITIONS.sink(table), checkpoint, trigger)


# ---------------------------------------------------------------- airport balance

def run_airport_balance(lake_stream: DataFrame, flights_table: str, balance_table: str,
                        checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep each flight's latest observation and the per-day airport balance up to date.

    Every micro-batch appends its flights' latest rows to the flight table
    (partitioned by day), then recomputes the balance of the days it touched
    and replaces only those days' partitions.  Both steps are idempotent: a
    replay rebuilds a balance that a crash left half replaced.
    """
    spark = lake_stream.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("day").isNotNull()).select(*LAKE_COLUMNS).persist()
        days = [r.day for r in rows.select("day").distinct().collect()]  # one row a day
        LATEST_FLIGHTS.upsert(rows, flights_table)
        rows.unpersist()
        if days:
            flights = LATEST_FLIGHTS.best(spark.read.parquet(flights_table).where(F.col("day").isin(days)))
            (airport_balance(flights).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(balance_table))

    writer = lake_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


# ---------------------------------------------------------------- arrivals board

def run_landings(positions_stream: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Follow flights from takeoff to landing; state holds the fix times of each flight.

    Flights still in the air are written too, so that a late fix can take a landing back.
    """
    return _start(flight_movements(positions_stream), LANDINGS.sink(table), checkpoint, trigger)


def landings(spark, table: str) -> DataFrame:
    """The arrivals board: flights that have landed."""
    return (LANDINGS.read(spark, table).where("landing_time is not null")
            .select("id", "takeoff_time", "landing_time", "destination_airport_iata"))
