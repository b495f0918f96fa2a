"""Row rules of the ingest on made-up records, and the streaming ingest's guarantees."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from aerolake.operators.ingest import lines_to_lake, messages_to_lake, with_message_problem
from aerolake.schemas import LAKE_COLUMNS
from aerolake.sources.lake import read_lake
from aerolake.streaming.ingest import ingest_topic

# Made-up records in the collector's single-quoted form.
GOOD = ("{'aircraft_id': 'AB12CD', 'aircraft_code': 'A320', 'airline_iata': 'ZA', "
        "'airline_name': 'Air Example', 'callsign': 'EXA12', 'destination_airport_iata': 'Null', "
        "'origin_airport_iata': {'name': \"King's Field\", 'iata': 'KFD', 'icao': 'XKFD', "
        "'lat': 49.0097, 'lon': '2.5479', 'country': 'France', 'alt': '12.7'}, "
        "'latitude': '48.5', 'longitude': 1.25, 'on_ground': 2, 'time': 1704151800, 'ground_speed': 431}")
BAD = [
    GOOD.replace("'on_ground': 2", "'on_ground': None"),
    GOOD.replace("'on_ground': 2", "'on_ground': True"),
    GOOD.replace("Air Example", "Air\\xa0Example"),
    GOOD[:80],
    "",
    GOOD + " and more",
    GOOD + "]",
    GOOD + GOOD,
    f"{GOOD}, {GOOD}",
    f"[{GOOD}]",
    f"{GOOD}, {{}}] x",
    f"{GOOD}, {{'_end': '1'}}] x",
    "null",
]


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_good_record_row(spark):
    r = lines_to_lake(_lines(spark, [GOOD])).collect()[0]
    assert r.aircraft_id == "ab12cd" and r.aircraft_code == "a320" and r.airline_name == "air example"
    assert r.current_lat == 48.5 and r.current_lon == 1.25 and r.on_ground is False
    assert r.destination_airport_name is None and r.destination_airport_alt is None
    assert r.origin_airport_name == "King's Field" and r.origin_airport_lon == 2.5479
    assert r.origin_airport_alt == 12
    assert (r.day, r.hour, r.quarter, r.minute) == (dt.date(2024, 1, 2), 0, 30, 30)
    assert r.ground_speed == 431


def test_bad_records_become_null_rows(spark):
    rows = lines_to_lake(_lines(spark, BAD)).collect()
    assert len(rows) == len(BAD)
    for r in rows:
        assert r.on_ground is False
        assert all(r[c] is None for c in LAKE_COLUMNS if c != "on_ground")


def test_null_airline_and_flags(spark):
    line = GOOD.replace("'Air Example'", "'Null'").replace("'on_ground': 2", "'on_ground': 1")
    r = lines_to_lake(_lines(spark, [line])).collect()[0]
    assert r.airline_name is None and r.on_ground is True


def test_paris_buckets_around_clock_change(spark):
    # 2024-03-31 00:59:59 and 01:00:00 UTC: Paris jumps from 01:59:59 to 03:00:00.
    lines = [GOOD.replace("1704151800", str(t)) for t in (1711846799, 1711846800)]
    rows = lines_to_lake(_lines(spark, lines)).orderBy("time").collect()
    assert [(r.day, r.hour, r.quarter, r.minute) for r in rows] == [
        (dt.date(2024, 3, 31), 1, 45, 59), (dt.date(2024, 3, 31), 3, 0, 0)]


def _envelope(message):
    return json.dumps({"@timestamp": "2024-01-02T00:30:00.000Z",
                       "@metadata": {"beat": "b", "type": "_doc", "version": "1"},
                       "message": message, "input": {"type": "log"}}).encode()


def _messages(spark, records, start=0):
    rows = [(None, _envelope(m) if m is not None else b"{not json", "flights", 0, start + i,
             dt.datetime(2024, 1, 2, 0, 31), 0) for i, m in enumerate(records)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset long, timestamp timestamp_ntz, timestampType int")


def test_message_problems(spark):
    df = _messages(spark, [GOOD, BAD[0], None])
    got = [r.reason for r in with_message_problem(df, ["offset"]).orderBy("offset").collect()]
    assert got == [None, "record", "envelope"]
    rows = messages_to_lake(df).collect()
    assert sum(1 for r in rows if r.aircraft_id is None) == 2


def test_envelopes_that_only_resemble_one(spark):
    good = _envelope(GOOD)
    values = [good, b" " + good + b"\n", good + b" more", good + b"]", good + good, good + b", {}] x", good + b', {"_end": null}]', good[:-2] + b"\xff\"}}", b"[" + good + b"]",
              b"{'message': 'x'}", b'{"message": 5}', b'{"message": {"a": 1}}', b'{"message": null}', b'{"other": "x"}', b"", None]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    got = [r.reason for r in with_message_problem(df, ["offset"]).orderBy("offset").collect()]
    assert got == [None, None] + ["envelope"] * (len(values) - 2)


def test_stream_restart_appends_only_new_messages(spark, scratch):
    src, lake, ckpt = (os.path.join(scratch, n) for n in ("topic", "lake", "ckpt"))
    late = GOOD.replace("1704151800", "1704000000")
    _messages(spark, [GOOD, BAD[1]]).write.parquet(os.path.join(src, "b1"))
    schema = spark.read.parquet(os.path.join(src, "b1")).schema

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        ingest_topic(stream, lake, ckpt, trigger="available_now").awaitTermination()

    run()
    assert read_lake(spark, lake).count() == 2
    run()
    assert read_lake(spark, lake).count() == 2
    _messages(spark, [late, GOOD], start=2).write.parquet(os.path.join(src, "b2"))
    run()
    out = read_lake(spark, lake)
    assert out.count() == 4
    assert out.where(F.col("day").isNull()).count() == 1
    assert out.where(F.col("day") == F.lit("2023-12-31").cast("date")).count() == 1
    dirs = sorted(os.listdir(lake))
    assert "day=2023-12-31" in dirs and "day=__HIVE_DEFAULT_PARTITION__" in dirs


def test_envelopes_over_the_record_limit_are_not_published(spark):
    from aerolake.streaming.ship import wrap_envelope
    # Made-up lines: one ordinary, one empty, one far above the broker's record limit.
    lines = spark.createDataFrame([("f.json", 1, GOOD), ("f.json", 2, ""), ("f.json", 3, "x" * 1_000_100)],
                                  "file_name string, line_no int, line string")
    out = wrap_envelope(lines).collect()
    assert [r.line_no for r in out] == [1]
    assert json.loads(out[0].value)["message"] == GOOD
