"""Alerts about what does not happen, against plain SQL and row by row."""

import os

import pytest
from pyspark.sql import functions as F

from aerolake.operators import positions_sql as sql
from aerolake.plans import stream_jobs
from aerolake.sources.tables import read_table
from aerolake.streaming import watch
from tests.oracle import duck, same_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_silences_match_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert same_rows(stream_jobs.lost_contact_alerts(spark, folder), duck(folder), sql.LOST_CONTACTS_SQL) > 0


class Feed:
    """A folder to which rows are added, followed by one job that is restarted for every addition."""

    def __init__(self, spark, scratch, schema, start):
        self.spark, self.schema, self.start = spark, schema, start
        self.src, self.table, self.ckpt = (os.path.join(scratch, n) for n in ("src", "table", "ckpt"))

    def add(self, *rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.src)
        stream = self.spark.readStream.schema(self.schema).parquet(self.src)
        watch.run_watch(self.start(stream), self.table, self.ckpt, "available_now").awaitTermination()
        return sorted(tuple(r) for r in watch.current_alerts(self.spark, self.table).collect())


T = 1_700_000_000


def test_a_silence_is_raised_corrected_and_withdrawn(spark, scratch):
    # Made-up flights: a falls silent, b only moves the stream's time on.
    feed = Feed(spark, scratch, "id string, time long, latitude double, longitude double, on_ground int", watch.lost_contacts)
    assert feed.add(("a", T, 2.0, 1.0, 0), ("a", T, 1.0, 3.0, None), ("b", T + 3600, 0.0, 0.0, 0)) == []
    assert feed.add(("b", T + 3601, 0.0, 0.0, 0)) == [("a", T, 1.0, 3.0, None)]
    assert feed.add(("a", T + 9000, 5.0, 5.0, 0)) == [("a", T, 1.0, 3.0, T + 9000), ("b", T + 3601, 0.0, 0.0, None)]
    assert feed.add(("a", T + 3000, 4.0, 4.0, 0), ("b", T + 3601, 0.0, 0.0, 1)) == [("a", T + 3000, 4.0, 4.0, T + 9000)]
    assert feed.add(("a", T + 6000, 4.0, 4.0, 1)) == []


def test_order_of_arrival_changes_nothing(spark, sf0001, scratch):
    feed = Feed(spark, scratch, "id string, time long, latitude double, longitude double, on_ground int", watch.lost_contacts)
    rows = read_table(spark, sf0001, "flight_positions").select("id", "time", "latitude", "longitude", "on_ground")
    for part in range(3):
        got = feed.add(*map(tuple, rows.where(F.abs(F.hash("time", "id")) % 3 == part).collect()))
    want = duck(sf0001).execute(f"SELECT * FROM ({sql.LOST_CONTACTS_SQL})").fetchall()
    assert got == sorted(want)


def test_a_position_is_reported_after_its_hour(spark, scratch):
    # Made-up positions of one flight; a message is published when it is received.
    def start(stream):
        at = lambda c: F.timestamp_seconds(c)
        positions = stream.where("kind = 'poll'").select("id", "time", at("at").alias("polled_at"))
        messages = stream.where("kind <> 'poll'").select("id", "time", F.when(F.col("kind") == "message", at("at")).alias("published_at"), at("at").alias("received_at"))
        return watch.undelivered_positions(positions, messages)
    feed = Feed(spark, scratch, "kind string, id string, time long, at long", start)
    assert feed.add(("poll", "a", 1, T), ("poll", "a", 2, T), ("message", "a", 2, T), ("message", "a", 1, T - 1)) == []
    assert feed.add(("poll", "b", 1, T + 3599), ("idle", "b", 1, T + 3599)) == []
    assert feed.add(("poll", "a", 3, T + 3600)) == []
    assert feed.add(("poll", "a", 3, T + 3600), ("idle", "b", 1, T + 3600)) == [("a", 1, T * 10 ** 6)]
    assert feed.add(("message", "a", 1, T + 3600)) == []
