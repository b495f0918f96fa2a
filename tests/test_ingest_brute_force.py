"""Lake rows of every topic message and snapshot line against a plain-Python rendering of the rules."""

import datetime as dt
import math

import pytest

from aerolake.operators.ingest import lines_to_lake, messages_to_lake
from aerolake.schemas import LAKE_COLUMNS
from aerolake.sources.tables import read_table
from tests.oracle import _rows
from tests.test_snapshot_stats import _readable
from tests.test_topic_reports import PARIS, _classify


def _num(v):
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    return x


def _long(v):
    x = _num(v)
    return None if x is None or math.isnan(x) or math.isinf(x) else int(x)


def _text(v):
    return None if v is None else str(v)


def _lower(v):
    return None if v is None else str(v).lower()


def _airport(a):
    if not isinstance(a, dict):
        return [None] * 7
    return [_text(a.get("name")), _text(a.get("iata")), _text(a.get("icao")), _num(a.get("lat")),
            _num(a.get("lon")), _text(a.get("country")), _long(a.get("alt"))]


def lake_row(rec):
    if rec is None:
        return tuple(False if c == "on_ground" else None for c in LAKE_COLUMNS)
    t = _num(rec.get("time"))
    name = _lower(rec.get("airline_name"))
    if t is None:
        day = hour = quarter = minute = None
    else:
        wall = dt.datetime.fromtimestamp(t, tz=dt.timezone.utc).astimezone(PARIS)
        day, hour, minute = wall.date(), wall.hour, wall.minute
        quarter = minute - minute % 15
    return tuple(
        [_lower(rec.get("aircraft_id")), _lower(rec.get("aircraft_code")), _lower(rec.get("airline_iata")),
         None if name == "null" else name, _num(rec.get("latitude")), _num(rec.get("longitude")),
         _num(rec.get("on_ground")) == 1, t]
        + _airport(rec.get("destination_airport_iata")) + _airport(rec.get("origin_airport_iata"))
        + [day, hour, quarter, minute, _long(rec.get("ground_speed"))])


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_message_rows(spark, request, scale):
    folder = request.getfixturevalue(scale)
    messages = read_table(spark, folder, "flight_messages")
    want = _rows([lake_row(_classify(r.value)[1]) for r in messages.collect()])
    got = _rows([tuple(r) for r in messages_to_lake(messages).select(*LAKE_COLUMNS).collect()])
    assert got == want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_snapshot_line_rows(spark, request, scale):
    folder = request.getfixturevalue(scale)
    lines = read_table(spark, folder, "snapshot_lines")
    want = _rows([lake_row(_readable(r.line) if r.line else None) for r in lines.collect()])
    got = _rows([tuple(r) for r in lines_to_lake(lines).select(*LAKE_COLUMNS).collect()])
    assert got == want
