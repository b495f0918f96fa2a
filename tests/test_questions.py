"""Every daily question against its independent SQL formulation, at two scales."""

import pytest

from aerolake.plans import jobs
from aerolake.plans import questions_sql as sql
from tests.oracle import duck, same_rows

CASES = [
    ("busiest_airlines", sql.BUSIEST_AIRLINES_SQL),
    ("busiest_airline_per_day", sql.BUSIEST_AIRLINE_PER_DAY_SQL),
    ("busiest_airlines_range", sql.BUSIEST_AIRLINES_RANGE_SQL),
    ("airline_day_over_day_change", sql.AIRLINE_DAY_OVER_DAY_CHANGE_SQL),
    ("active_flights_latest", sql.ACTIVE_FLIGHTS_SQL),
    ("flight_continents", sql.FLIGHT_CONTINENTS_SQL),
    ("regional_flights", sql.REGIONAL_FLIGHTS_SQL),
    ("aircraft_manufacturer", sql.AIRCRAFT_MANUFACTURER_SQL),
    ("airline_registration_country", sql.AIRLINE_REGISTRATION_COUNTRY_SQL),
    ("airport_daily_balance", sql.AIRPORT_DAILY_BALANCE_SQL),
    ("route_distance_per_flight", sql.ROUTE_DISTANCE_PER_FLIGHT_SQL),
    ("regional_airline_leaders", sql.REGIONAL_AIRLINE_LEADERS_SQL),
    ("longest_routes", sql.LONGEST_ROUTES_SQL),
    ("longest_routes_degree_mode", sql.LONGEST_ROUTES_DEGREE_MODE_SQL),
    ("longest_route_per_day", sql.LONGEST_ROUTE_PER_DAY_SQL),
    ("mean_route_distance", sql.MEAN_ROUTE_DISTANCE_SQL),
    ("top_manufacturer", sql.TOP_MANUFACTURER_SQL),
    ("top_model_by_continent", sql.TOP_MODEL_BY_CONTINENT_SQL),
    ("top_models_by_country", sql.TOP_MODELS_BY_COUNTRY_SQL),
    ("top_destination_by_continent", sql.TOP_DESTINATION_BY_CONTINENT_SQL),
    ("airport_imbalance", sql.AIRPORT_IMBALANCE_SQL),
    ("mean_speed_by_continent", sql.MEAN_SPEED_BY_CONTINENT_SQL),
    ("route_popularity", sql.ROUTE_POPULARITY_SQL),
    ("continent_flow_matrix", sql.CONTINENT_FLOW_MATRIX_SQL),
    ("hourly_airborne_counts", sql.HOURLY_AIRBORNE_COUNTS_SQL),
    ("airline_fleet_mix", sql.AIRLINE_FLEET_MIX_SQL),
    ("airline_share_by_continent", sql.AIRLINE_SHARE_BY_CONTINENT_SQL),
    ("airline_dimension", sql.AIRLINE_DIMENSION_SQL),
    ("airport_dimension", sql.AIRPORT_DIMENSION_SQL),
    ("airline_name_iata_fallback", sql.AIRLINE_NAME_IATA_FALLBACK_SQL),
    ("airport_hourly_movements", sql.AIRPORT_HOURLY_MOVEMENTS_SQL),
    ("airline_route_changes", sql.AIRLINE_ROUTE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_question_matches_sql(spark, request, scale, name, query):
    folder = request.getfixturevalue(scale)
    df = getattr(jobs, name)(spark, folder)
    same_rows(df, duck(folder), query)
