"""Batch jobs over a table folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet`` (see
``aerolake.sources.tables``).  Jobs only read; jobs that write take their output
folders from ``aerolake.sources.workspace``.
"""

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import positions
from aerolake.operators import journeys, outages
from aerolake.operators.arrivals import predict_landing_times
from aerolake.plans import questions as q
from aerolake.sources.tables import read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def busiest_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return q.busiest_airlines(_t(spark, folder, "flight_lake"))


def busiest_airline_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return q.busiest_airline_per_day(_t(spark, folder, "flight_lake"))


def busiest_airlines_range(spark: SparkSession, folder: str,
                           from_day: str = "2024-03-25", to_day: str = "2024-03-31") -> DataFrame:
    return q.busiest_airlines_range(_t(spark, folder, "flight_lake"), from_day, to_day)


def airline_day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    return q.airline_day_over_day_change(_t(spark, folder, "flight_lake"))


def active_flights_latest(spark: SparkSession, folder: str) -> DataFrame:
    from aerolake.operators.measures import active_flights
    return active_flights(_t(spark, folder, "flight_lake"))


def flight_continents(spark, folder):
    return q.flight_continents(_t(spark, folder, "flight_lake"), _t(spark, folder, "countries"))


def regional_flights(spark, folder):
    return q.regional_flights(_t(spark, folder, "flight_lake"), _t(spark, folder, "countries"))


def aircraft_manufacturer(spark, folder):
    return q.aircraft_manufacturer(_t(spark, folder, "flight_lake"), _t(spark, folder, "aircraft_types"))


def airline_registration_country(spark, folder):
    return q.airline_registration_country(_t(spark, folder, "flight_lake"), _t(spark, folder, "airlines"))


def airport_daily_balance(spark, folder):
    return q.airport_daily_balance(_t(spark, folder, "flight_lake"))


def route_distance_per_flight(spark, folder):
    return q.route_distance_per_flight(_t(spark, folder, "flight_lake"))


def regional_airline_leaders(spark, folder):
    return q.regional_airline_leaders(_t(spark, folder, "flight_lake"), _t(spark, folder, "countries"))


def longest_routes(spark, folder):
    return q.longest_routes(_t(spark, folder, "flight_lake"))


def longest_routes_degree_mode(spark, folder):
    return q.longest_routes(_t(spark, folder, "flight_lake"), to_radians=False)


def longest_route_per_day(spark, folder):
    return q.longest_route_per_day(_t(spark, folder, "flight_lake"))


def mean_route_distance(spark, folder):
    return q.mean_route_distance(_t(spark, folder, "flight_lake"), _t(spark, folder, "countries"))


def top_manufacturer(spark, folder):
    return q.top_manufacturer(_t(spark, folder, "flight_lake"), _t(spark, folder, "aircraft_types"))


def top_model_by_continent(spark, folder):
    return q.top_model_by_continent(_t(spark, folder, "flight_lake"), _t(spark, folder, "countries"))


def top_models_by_country(spark, folder):
    return q.top_models_by_country(_t(spark, folder, "flight_lake"), _t(spark, folder, "airlines"))


def top_destination_by_continent(spark, folder):
    return q.top_destination_by_continent(_t(spark, folder, "flight_lake"), _t(spark, folder, "countries"))


def airport_imbalance(spark, folder):
    return q.airport_imbalance(_t(spark, folder, "flight_lake"))


def mean_speed_by_continent(spark, folder):
    return q.mean_speed_by_continent(_t(spark, folder, "flight_lake"), _t(spark, folder, "countries"))


def route_popularity(spark, folder):
    return q.route_popularity(_t(spark, folder, "flight_lake"))


def continent_flow_matrix(spark, folder):
    return q.continent_flow_matrix(_t(spark, folder, "flight_lake"), _t(spark, folder, "countries"))


def hourly_airborne_counts(spark, folder):
    return q.hourly_airborne_counts(_t(spark, folder, "flight_lake"))


def airline_fleet_mix(spark, folder):
    return q.airline_fleet_mix(_t(spark, folder, "flight_lake"))


def airline_share_by_continent(spark, folder):
    return q.airline_share_by_continent(_t(spark, folder, "flight_lake"), _t(spark, folder, "countries"))


def airline_dimension(spark, folder):
    from aerolake.operators.dimensions import airline_dimension as dim
    return dim(_t(spark, folder, "airlines"))


def airport_dimension(spark, folder):
    from aerolake.operators.dimensions import airport_dimension as dim
    return dim(_t(spark, folder, "airports"))


def airline_name_iata_fallback(spark, folder):
    from aerolake.operators.dimensions import with_airline_name
    feed = _t(spark, folder, "flight_feed").select("polled_at", "id", "airline_icao", "airline_iata")
    return with_airline_name(feed, _t(spark, folder, "airlines"), fallback_key="iata")


# ---------------------------------------------------------------- reports

def envelope_schema_drift(spark, folder):
    from aerolake.operators.quality import envelope_schema_drift as f
    return f(_t(spark, folder, "flight_messages"))


def late_arrivals_report(spark, folder):
    from aerolake.operators.quality import late_arrivals
    return late_arrivals(_t(spark, folder, "flight_messages"))


def ingest_reconciliation(spark, folder):
    from aerolake.operators.quality import ingest_reconciliation as f
    return f(_t(spark, folder, "flight_messages"), _t(spark, folder, "flight_lake"))


def snapshot_file_stats(spark, folder):
    from aerolake.operators.quality import snapshot_file_stats as f
    return f(_t(spark, folder, "snapshot_lines"))


def data_quality_report(spark, folder):
    from aerolake.operators.quality import data_quality_report as f
    return f(_t(spark, folder, "flight_lake"))


def duplicate_observation_report(spark, folder):
    from aerolake.operators.quality import duplicate_observation_report as f
    return f(_t(spark, folder, "flight_lake"))


def unknown_code_inventory(spark, folder):
    from aerolake.operators.quality import unknown_code_inventory as f
    return f(_t(spark, folder, "flight_feed"), _t(spark, folder, "airlines"), _t(spark, folder, "airports"))


def enrichment_coverage(spark, folder):
    from aerolake.operators.quality import enrichment_coverage as f
    return f(_t(spark, folder, "flight_feed"), _t(spark, folder, "airlines"))


def airport_country_gaps(spark, folder):
    from aerolake.operators.quality import airport_country_gaps as f
    return f(_t(spark, folder, "airports"), _t(spark, folder, "countries"))


# ---------------------------------------------------------------- raw feed tracks

def flight_track_summary(spark, folder):
    from aerolake.operators.tracks import flight_track_summary as f
    return f(_t(spark, folder, "flight_feed"))


def implausible_positions(spark, folder):
    from aerolake.operators.tracks import implausible_positions as f
    return f(_t(spark, folder, "flight_feed"))


def callsign_route_catalog(spark, folder):
    from aerolake.operators.tracks import callsign_route_catalog as f
    return f(_t(spark, folder, "flight_feed"))


def infer_destination_by_callsign(spark, folder):
    from aerolake.operators.tracks import infer_destination_by_callsign as f
    return f(_t(spark, folder, "flight_feed"))


# ---------------------------------------------------------------- network and sketches

def route_network_components(spark, folder):
    from aerolake.operators.graph import route_network_components as f
    return f(_t(spark, folder, "flight_lake"))


def airport_hub_rank(spark, folder):
    from aerolake.operators.graph import airport_hub_rank as f
    return f(_t(spark, folder, "flight_lake"))


def approx_distinct_flights_per_airline(spark, folder):
    from aerolake.operators.sketches import approx_distinct_flights_per_airline as f
    return f(_t(spark, folder, "flight_lake"))


def approx_route_distance_quantiles(spark, folder):
    from aerolake.operators.sketches import approx_route_distance_quantiles as f
    return f(_t(spark, folder, "flight_lake"), _t(spark, folder, "countries"))


def approx_top_destinations(spark, folder):
    from aerolake.operators.sketches import approx_top_destinations as f
    return f(_t(spark, folder, "flight_lake"))


def predict_destination_airport(spark, folder):
    from aerolake.operators.destinations import predict_destination_airport as f
    return f(_t(spark, folder, "flight_feed"), _t(spark, folder, "airports"))


def airport_hourly_movements(spark, folder):
    return q.airport_hourly_movements(_t(spark, folder, "flight_lake"))


def airline_route_changes(spark, folder):
    return q.airline_route_changes(_t(spark, folder, "flight_lake"))


def aircraft_rotations(spark: SparkSession, folder: str) -> DataFrame:
    return positions.aircraft_rotations(_t(spark, folder, "flight_positions"))


def flight_phase_segments(spark: SparkSession, folder: str) -> DataFrame:
    return positions.flight_phase_segments(_t(spark, folder, "flight_positions"))


def diverted_flights(spark: SparkSession, folder: str) -> DataFrame:
    return positions.diverted_flights(_t(spark, folder, "flight_positions"), _t(spark, folder, "airports"))


def separation_losses(spark: SparkSession, folder: str) -> DataFrame:
    return positions.separation_losses(_t(spark, folder, "flight_positions"))


def predict_landing_time(spark: SparkSession, folder: str) -> DataFrame:
    return predict_landing_times(_t(spark, folder, "flight_positions"), _t(spark, folder, "airports"))


def same_day_connections(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.same_day_connections(_t(spark, folder, "flight_positions"))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    return outages.feed_outages(_t(spark, folder, "flight_feed"))
