"""Schemas of the inputs, the wire formats and the observation lake."""

from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()

# The seven fields of an airport record, in the order the collector writes them.
AIRPORT_FIELDS = ["name", "iata", "icao", "lat", "lon", "country", "alt"]

AIRPORT = T.StructType([
    T.StructField("name", S), T.StructField("iata", S), T.StructField("icao", S),
    T.StructField("lat", D), T.StructField("lon", D), T.StructField("country", S),
    T.StructField("alt", L),
])

# Loosely typed airport record as found inside a message: every leaf is read as
# text first and cast afterwards, so that quoted numbers such as '-1' survive.
AIRPORT_TEXT = T.StructType([T.StructField(n, S) for n in AIRPORT_FIELDS])

# One enriched flight record (a snapshot line or a topic message body).  The two
# airports are kept as raw text here: each is a record or the string 'Null', and
# is parsed on its own so that an unknown airport leaves the rest intact.
RECORD_TEXT = T.StructType([
    T.StructField("aircraft_id", S), T.StructField("aircraft_code", S),
    T.StructField("airline_iata", S), T.StructField("airline_name", S),
    T.StructField("callsign", S),
    T.StructField("destination_airport_iata", S),
    T.StructField("origin_airport_iata", S),
    T.StructField("latitude", S), T.StructField("longitude", S),
    T.StructField("on_ground", S), T.StructField("time", S),
    T.StructField("ground_speed", S),
])


def _airport_columns(end):
    return [
        T.StructField(f"{end}_airport_name", S), T.StructField(f"{end}_airport_iata", S),
        T.StructField(f"{end}_airport_icao", S), T.StructField(f"{end}_airport_lat", D),
        T.StructField(f"{end}_airport_lon", D), T.StructField(f"{end}_airport_country", S),
        T.StructField(f"{end}_airport_alt", L),
    ]


# The observation lake: 27 columns, partitioned by day, hour and quarter.
LAKE = T.StructType(
    [
        T.StructField("aircraft_id", S), T.StructField("aircraft_code", S),
        T.StructField("airline_iata", S), T.StructField("airline_name", S),
        T.StructField("current_lat", D), T.StructField("current_lon", D),
        T.StructField("on_ground", B), T.StructField("time", D),
    ]
    + _airport_columns("destination")
    + _airport_columns("origin")
    + [
        T.StructField("day", T.DateType()), T.StructField("hour", L),
        T.StructField("quarter", L), T.StructField("minute", L),
        T.StructField("ground_speed", L),
    ]
)

LAKE_COLUMNS = [f.name for f in LAKE.fields]
LAKE_PARTITIONS = ["day", "hour", "quarter"]
