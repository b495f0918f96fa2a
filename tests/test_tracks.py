"""Raw-feed track analytics against whole-flight SQL, and the slicing on a made-up hot flight."""

import pytest
from pyspark.sql import functions as F

from aerolake.operators import tracks_sql as sql
from aerolake.operators.tracks import consecutive_pairs, flight_track_summary
from aerolake.plans import jobs
from tests.oracle import duck, same_rows

CASES = [
    ("flight_track_summary", sql.FLIGHT_TRACK_SUMMARY_SQL),
    ("implausible_positions", sql.IMPLAUSIBLE_POSITIONS_SQL),
    ("callsign_route_catalog", sql.CALLSIGN_ROUTE_CATALOG_SQL),
    ("infer_destination_by_callsign", sql.INFER_DESTINATION_BY_CALLSIGN_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_track_matches_sql(spark, request, scale, name, query):
    folder = request.getfixturevalue(scale)
    same_rows(getattr(jobs, name)(spark, folder), duck(folder), query)


def test_pairs_cross_slices_like_a_whole_flight_window(spark):
    # A made-up flight with fixes every 7 minutes over 30 hours, plus a second flight.
    rows = [("hot", 1000 + 420 * i, float(i % 7)) for i in range(260)] + [("b", 5, 1.0), ("b", 90000, 2.0)]
    df = spark.createDataFrame(rows, "id string, time long, v double")
    pairs = consecutive_pairs(df, "id", ["time"], slice_seconds=3600)
    got = sorted((r.id, r.prev_time, r.time) for r in pairs.collect())
    want = []
    for key in ("hot", "b"):
        ts = sorted(t for k, t, _ in rows if k == key)
        want += [(key, a, b) for a, b in zip(ts, ts[1:])]
    assert got == sorted(want)


def test_single_fix_has_zero_path(spark):
    df = spark.createDataFrame([("x", 10, 1.0, 2.0, 0, 5), ("x", 10, 1.0, 2.0, 1, None)],
                               "id string, time long, latitude double, longitude double, "
                               "on_ground int, ground_speed long")
    r = flight_track_summary(df).collect()[0]
    assert (r.fixes, r.airborne_fixes, r.max_ground_speed, r.path_km) == (1, 1, 5, 0.0)
    assert flight_track_summary(df.where(F.col("id") == "none")).count() == 0
