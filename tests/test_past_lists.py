"""Lists as they were, and hours in which the feed broke off."""

from datetime import datetime, timedelta

import pytest

from aerolake.operators.outages import feed_outages
from aerolake.operators.past_lists import as_of, record_list, versions
from aerolake.operators.positions_sql import FEED_OUTAGES_SQL
from aerolake.plans import jobs
from tests.oracle import duck, same_rows


def test_each_moment_sees_its_own_list(spark, scratch):
    # Made-up lists: b is renamed, c leaves and comes back.
    path, hour = f"{scratch}/history", lambda n: datetime(2024, 1, 1, n)
    lists = [[("a", "A"), ("b", "B"), ("c", "C"), (None, "?"), ("N/A", "?")], [("a", "A"), ("b", "B2")], [("a", "A"), ("b", "B2")], [("a", "A"), ("b", "B2"), ("c", "C")]]
    for n, entries in enumerate(lists):
        df = spark.createDataFrame([(*e, i + n) for i, e in enumerate(entries)], "icao string, name string, list_pos long")
        record_list(spark, df, "icao", hour(2 * n + 1), path, first=n == 0)
    log = spark.read.parquet(path)
    assert log.where("icao = 'a'").count() == 1 and log.where("icao = 'c'").count() == 3
    rows = spark.createDataFrame([(h, k, hour(h)) for h in range(9) for k in ("a", "b", "c", "N/A", None)], "h int, code string, at timestamp_ntz")
    got = {(r.h, r.code): r.found for r in as_of(rows, versions(log, "icao"), "code", "icao", "at", "found").collect()}
    for (h, code), found in got.items():
        assert found == (dict(lists[(h - 1) // 2]).get(code) if h and code not in (None, "N/A") else None), (h, code)


@pytest.mark.parametrize("scale", ["sf001", "sf0001", "odd"])
def test_outages_match_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    same_rows(jobs.feed_outages(spark, folder), duck(folder), FEED_OUTAGES_SQL)


def test_a_planted_gap_is_found(spark):
    # A made-up feed over three weeks: ten flights an hour, four at night, with a gap in the second week.
    start = datetime(2024, 1, 1)
    hours = [start + timedelta(hours=h) for h in range(21 * 24)]
    rows = [(f"{at}-{n}", at) for i, at in enumerate(hours) if i not in (200, 201, 202) for n in range(10 if at.hour > 5 else 4)]
    feed = spark.createDataFrame([*rows, (f"{hours[202]}", hours[202]), *rows[:5]], "id string, polled_at timestamp_ntz")
    assert [tuple(r) for r in feed_outages(feed).collect()] == [(hours[200], 3, 1, 30.0)]
    assert feed_outages(feed.limit(0)).count() == 0
