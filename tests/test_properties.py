"""Laws that hold for any input: distance bounds, repeat-invariance, balance sums."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolake.functions.geo import EARTH_RADIUS_KM, great_circle_km
from aerolake.operators.measures import active_flights
from aerolake.plans import questions as q
from aerolake.sources.tables import read_table
from tests.oracle import _rows

lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=40))
def test_distance_is_symmetric_and_bounded(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    rows = df.select(great_circle_km("a", "b", "c", "d").alias("ab"), great_circle_km("c", "d", "a", "b").alias("ba"),
                     great_circle_km("a", "b", "a", "b").alias("aa")).collect()
    for r in rows:
        assert abs(r.ab - r.ba) < 1e-6
        assert 0 <= r.ab <= math.pi * EARTH_RADIUS_KM + 1e-6
        assert r.aa == 0


def test_degree_mode_example(spark):
    df = spark.createDataFrame([(49.0097, 2.5479, 51.47, -0.4543)], "a double, b double, c double, d double")
    km = df.select(great_circle_km("a", "b", "c", "d", to_radians=False)).collect()[0][0]
    assert round(km, 3) == 19596.027


def test_repeated_observations_change_no_answer(spark, sf001):
    lake = read_table(spark, sf001, "flight_lake")
    countries = read_table(spark, sf001, "countries")
    doubled = lake.unionByName(lake)
    for f in (q.busiest_airlines, q.airport_daily_balance, q.longest_routes, q.hourly_airborne_counts):
        assert _rows([tuple(r) for r in f(doubled).collect()]) == _rows([tuple(r) for r in f(lake).collect()])
    a, b = q.mean_route_distance(doubled, countries), q.mean_route_distance(lake, countries)
    assert _rows([tuple(r) for r in a.collect()]) == _rows([tuple(r) for r in b.collect()])


def test_balances_sum_to_one_sided_flights(spark, sf001):
    lake = read_table(spark, sf001, "flight_lake")
    sums = {r.day: r.s for r in q.airport_daily_balance(lake).groupBy("day").agg(F.sum("difference").alias("s")).collect()}
    a = active_flights(lake)
    only_dest = F.col("origin_airport_iata").isNull() & F.col("destination_airport_iata").isNotNull()
    only_orig = F.col("origin_airport_iata").isNotNull() & F.col("destination_airport_iata").isNull()
    law = {r.day: r.s for r in a.groupBy("day").agg(
        (F.sum(only_dest.cast("int")) - F.sum(only_orig.cast("int"))).alias("s")).collect()}
    assert {d: s for d, s in law.items() if d in sums} == sums
