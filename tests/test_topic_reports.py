"""Topic reports against a brute-force pass in plain Python (json, ast, zoneinfo)."""

import collections
import datetime as dt
import json
from zoneinfo import ZoneInfo

import pytest

from aerolake.plans import jobs
from aerolake.sources.tables import read_table
from tests.test_snapshot_stats import _readable

PARIS = ZoneInfo("Europe/Paris")


def _classify(value: bytes):
    """(reason, record) for one topic value, as the ingest judges it."""
    try:
        env = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "envelope", None
    if not isinstance(env, dict) or not isinstance(env.get("message"), str):
        return "envelope", None
    rec = _readable(env["message"])
    return ("record", None) if rec is None else (None, rec)


def _paris_day(epoch: float):
    return dt.datetime.fromtimestamp(epoch, tz=dt.timezone.utc).astimezone(PARIS).date()


def _time(rec):
    try:
        return float(rec.get("time"))
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def judged(spark, request):
    out = {}
    for scale in ("sf001", "odd"):
        folder = request.getfixturevalue(scale)
        rows = read_table(spark, folder, "flight_messages").collect()
        out[scale] = (folder, [(r, *_classify(r.value)) for r in rows])
    return out


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_late_arrivals(spark, judged, scale):
    folder, rows = judged[scale]
    want = collections.Counter()
    for r, reason, rec in rows:
        t = _time(rec) if rec is not None else None
        if t is not None:
            arrival = r.timestamp.replace(tzinfo=dt.timezone.utc).astimezone(PARIS).date()
            want[(_paris_day(t), arrival)] += 1
    got = {(r.event_day, r.arrival_day): r.messages for r in jobs.late_arrivals_report(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_reconciliation(spark, judged, scale):
    folder, rows = judged[scale]
    expected = collections.Counter()
    for _, _, rec in rows:
        t = _time(rec) if rec is not None else None
        expected[_paris_day(t) if t is not None else None] += 1
    stored = collections.Counter(r.day for r in read_table(spark, folder, "flight_lake").select("day").collect())
    want = {d: (expected[d], stored[d], stored[d] - expected[d]) for d in set(expected) | set(stored)}
    got = {r.day: (r.expected, r.stored, r.difference) for r in jobs.ingest_reconciliation(spark, folder).collect()}
    assert got == want
