"""Streaming answers equal their batch definitions, and restarts or replays change nothing."""

import json
import os

import pytest
from pyspark.sql import functions as F

from aerolake.operators.ingest import parsed_messages
from aerolake.operators.state import merge_flight_state, read_flight_state
from aerolake.plans import jobs, stream_jobs
from aerolake.schemas import LAKE
from aerolake.sources.tables import read_table
from aerolake.streaming import live
from tests.oracle import _rows, duck, same_rows


def _same(a, b, cols=None):
    cols = cols or a.columns
    assert _rows([tuple(r) for r in a.select(*cols).collect()]) == _rows([tuple(r) for r in b.select(*cols).collect()])


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_live_airline_counts_equal_batch(spark, request, scale):
    folder = request.getfixturevalue(scale)
    _same(stream_jobs.stream_busiest_airlines(spark, folder), jobs.busiest_airlines(spark, folder))


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_live_airport_balance_equals_batch(spark, request, scale):
    folder = request.getfixturevalue(scale)
    _same(stream_jobs.stream_airport_balance(spark, folder), jobs.airport_daily_balance(spark, folder))


def test_current_positions_equal_batch(spark, sf0001):
    parsed = parsed_messages(read_table(spark, sf0001, "flight_messages"), keep=("offset",))
    rows = parsed.where("parsed AND aircraft_id IS NOT NULL AND time IS NOT NULL")
    from pyspark.sql import Window
    w = Window.partitionBy("aircraft_id").orderBy(F.col("time").desc(), F.col("offset").desc())
    want = rows.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(*live.POSITION_COLUMNS)
    _same(stream_jobs.stream_current_positions(spark, sf0001), want)


def test_quarter_hour_traffic_equals_batch(spark, sf0001):
    parsed = parsed_messages(read_table(spark, sf0001, "flight_messages"), keep=("offset", "timestamp"))
    broker = F.unix_timestamp(F.col("timestamp").cast("string"))
    rows = parsed.where(F.col("parsed") & F.col("time").isNotNull() & (broker <= F.col("time") + 3 * 86400))
    want = rows.groupBy("day", "hour", "quarter").agg(F.count(F.lit(1)).alias("messages"),
                                                      F.countDistinct("aircraft_id").alias("flights"))
    _same(stream_jobs.stream_quarter_hour_traffic(spark, sf0001), want)


def test_wrong_times_and_the_autumn_clock_change(spark, scratch):
    """Made-up messages: one from 2035, one in microseconds, and two an hour apart in one Paris quarter."""
    import datetime as dt
    import json
    at = 1729985400  # 2024-10-26 23:30 UTC; summer time ends in Paris at 01:00 UTC
    again = (at + 3600, at + 7200)  # 02:30 twice on the Paris clock
    src = os.path.join(scratch, "src")
    for i, t in enumerate([at, 2_051_222_400, 1e15, *again, at]):
        value = json.dumps({"message": json.dumps({"aircraft_id": "a", "time": t})}).encode()
        rows = [(i, value, dt.datetime(2024, 10, 27, 2) + dt.timedelta(minutes=i))]
        spark.createDataFrame(rows, "offset long, value binary, timestamp timestamp_ntz").coalesce(1).write.mode("append").parquet(src)
    stream = (spark.readStream.schema("offset long, value binary, timestamp timestamp_ntz")
              .option("maxFilesPerTrigger", "3").parquet(src))
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    live.run_quarter_hour_traffic(stream, table, ckpt, "available_now").awaitTermination()
    got = {(str(r.day), r.hour, r.quarter): (r.messages, r.flights) for r in live.quarter_hour_traffic(spark, table).collect()}
    assert got[("2024-10-27", 1, 30)] == (2, 1)
    assert got[("2024-10-27", 2, 30)] == (2, 1)
    assert len(got) == 4


def test_a_micro_batch_appends_and_never_replaces(spark, scratch):
    table, path = live.POSITIONS, os.path.join(scratch, "t")
    files = lambda: {f for f in os.listdir(path) if f.endswith(".parquet")}
    rows = lambda *r: spark.createDataFrame(r, "aircraft_id string, time double, offset long")
    table.upsert(rows(("a", 1.0, 1), ("b", 5.0, 2)), path)
    before = files()
    for _ in range(2):
        table.upsert(rows(("a", 2.0, 3), ("b", 4.0, 4), ("a", 2.0, 2)), path)
    assert before < files()
    want = [("a", 2.0, 3), ("b", 5.0, 2)]
    assert sorted(map(tuple, table.read(spark, path).collect())) == want
    table.compact(spark, path, os.path.join(scratch, "small"))
    assert sorted(map(tuple, spark.read.parquet(os.path.join(scratch, "small")).collect())) == want


def test_first_copies_carry_each_record_once(spark, sf0001):
    def payload(value):
        try:
            found = json.loads(value.decode())
            return found["message"] if isinstance(found["message"], str) else value
        except (ValueError, KeyError, TypeError):
            return value
    rows = read_table(spark, sf0001, "flight_messages").orderBy("offset").collect()
    want = {}
    for r in rows:
        want.setdefault(payload(bytes(r.value)), r.offset)
    got = stream_jobs.stream_dedup_messages(spark, sf0001).collect()
    assert sorted(r.offset for r in got) == sorted(want.values())
    assert {(r.offset, r.timestamp, bytes(r.value)) for r in got} <= {(r.offset, r.timestamp, bytes(r.value)) for r in rows}


def test_live_counts_survive_restart_and_late_files(spark, sf0001, scratch):
    lake = read_table(spark, sf0001, "flight_lake")
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "table", "ckpt"))
    cut = F.col("day") <= F.lit("2024-03-30").cast("date")
    lake.where(~cut | F.col("day").isNull()).write.parquet(os.path.join(src, "a"))

    def run():
        stream = spark.readStream.schema(LAKE).option("recursiveFileLookup", "true").parquet(src)
        live.run_live_airline_counts(stream, table, ckpt, "available_now").awaitTermination()

    run()
    run()
    # Older days arrive late, with every row repeated.
    lake.where(cut).write.parquet(os.path.join(src, "b"))
    lake.where(cut).write.parquet(os.path.join(src, "c"))
    run()
    _same(live.AIRLINE_COUNTS.read(spark, table).select("day", "airline_name", "count"), jobs.busiest_airlines(spark, sf0001))


def test_state_upsert_ignores_order_and_replay(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "flight_feed")
    days = sorted(r[0] for r in feed.select(F.to_date("polled_at")).distinct().collect())
    forward, backward = os.path.join(scratch, "f"), os.path.join(scratch, "b")
    for d in days + days[:2]:
        merge_flight_state(feed.where(F.to_date("polled_at") == F.lit(d)), forward)
    for d in reversed(days):
        merge_flight_state(feed.where(F.to_date("polled_at") == F.lit(d)), backward)
    a, b = read_flight_state(spark, forward), read_flight_state(spark, backward)
    _same(a, b)
    assert a.count() == feed.select("id").distinct().count()
    latest = feed.groupBy("id").agg(F.max("time").alias("t"))
    assert a.join(latest, "id").where(F.col("time") != F.col("t")).count() == 0


def test_published_envelopes_carry_the_enriched_record(spark, sf0001):
    import json
    out = stream_jobs.publish_enriched_feed(spark, sf0001)
    feed_rows = read_table(spark, sf0001, "flight_feed").count()
    rows = out.collect()
    assert len(rows) == feed_rows
    keys = {"aircraft_id", "aircraft_code", "airline_iata", "airline_name", "callsign",
            "destination_airport_iata", "origin_airport_iata", "latitude", "longitude",
            "on_ground", "time", "ground_speed"}
    for r in rows:
        env = json.loads(r.value)
        assert {"@timestamp", "@metadata", "input", "message"} <= set(env)
        assert isinstance(env["input"]["type"], str)
        rec = json.loads(env["message"])
        assert set(rec) == keys and rec["aircraft_id"] == r.id
        for end in ("origin_airport_iata", "destination_airport_iata"):
            assert rec[end] is None or set(rec[end]) == {"name", "iata", "icao", "lat", "lon", "country", "alt"}


def test_dedup_by_carried_message_drops_resends(spark, sf0001, scratch):
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    stream = stream_jobs.table_stream(spark, sf0001, "flight_messages")
    live.run_dedup_messages(stream, table, ckpt, "available_now").awaitTermination()
    got = live.FIRST_COPIES.read(spark, table)
    sql = """SELECT min("offset") FROM (
               SELECT "offset", value, TRY(decode(value)) AS txt FROM flight_messages) m
             GROUP BY coalesce(CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                                    THEN json_extract_string(txt, '$.message') END,
                               CAST(value AS VARCHAR))"""
    want = sorted(r[0] for r in duck(sf0001).execute(sql).fetchall())
    assert sorted(r.offset for r in got.collect()) == want
