"""Answers about raw positions against plain SQL, and on made-up flights."""

import os

import pytest

from aerolake.operators import positions_sql as sql
from aerolake.operators.positions import separation_losses
from aerolake.plans import jobs, stream_jobs
from aerolake.streaming import live
from tests.oracle import duck, same_rows

CASES = [(jobs.aircraft_rotations, sql.AIRCRAFT_ROTATIONS_SQL), (jobs.flight_phase_segments, sql.FLIGHT_PHASE_SEGMENTS_SQL),
         (jobs.diverted_flights, sql.DIVERTED_FLIGHTS_SQL), (jobs.separation_losses, sql.SEPARATION_LOSSES_SQL),
         (stream_jobs.stream_landings, sql.LANDINGS_SQL), (jobs.same_day_connections, sql.SAME_DAY_CONNECTIONS_SQL)]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, query):
    folder = request.getfixturevalue(scale)
    assert same_rows(job(spark, folder), duck(folder), query) > 0


def test_flights_meet_across_the_date_line_and_the_pole(spark):
    # Made-up flights: each pair is a few kilometres apart on either side of a border.
    rows = [("a", 9, 10.0, 179.99), ("b", 11, 10.0, -179.99), ("c", 100, 89.99, 0.0), ("d", 105, 89.99, 180.0), ("e", 100, 89.0, 0.0)]
    seen = spark.createDataFrame([(*r, 30000, 0) for r in rows], "id string, time long, latitude double, longitude double, altitude long, on_ground int")
    got = {(r.id_a, r.id_b): r.conflicts for r in separation_losses(seen.union(seen)).collect()}
    assert got == {("a", "b"): 1, ("c", "d"): 1}


def test_a_late_fix_takes_a_landing_back(spark, scratch):
    # A made-up flight, delivered out of order.
    schema = "id string, time long, on_ground int, destination_airport_iata string"
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "table", "ckpt"))
    boards = []
    for batch in [[("a", 10, 1, "N/A"), ("a", 20, 0, "XYZ"), ("a", 30, 1, None)], [("a", 40, 0, "ABC")], [("a", 50, 1, "")] * 2]:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(src)
        live.run_landings(spark.readStream.schema(schema).parquet(src), table, ckpt, "available_now").awaitTermination()
        boards.append([tuple(r) for r in live.landings(spark, table).collect()])
    assert boards == [[("a", 10, 30, "XYZ")], [], [("a", 10, 50, "ABC")]]


def test_landing_times_are_predicted_better_than_by_the_mean(spark, sf001):
    got = jobs.predict_landing_time(spark, sf001).toPandas()
    assert got.id.is_unique and (got.predicted_landing_time > got.time).all()
    landed = got.dropna(subset="landing_time")
    flown = landed.landing_time - landed.time
    error = (landed.predicted_landing_time - landed.landing_time).abs().mean()
    assert error <= 0.5 * (flown - flown.mean()).abs().mean()
