"""Latest known state of every flight, merged poll batch by poll batch."""

from pyspark.sql import DataFrame

from aerolake.sources.keyed import KeyedTable

STATE_COLUMNS = ["id", "polled_at", "time", "latitude", "longitude", "on_ground", "ground_speed",
                 "airline_icao", "origin_airport_iata", "destination_airport_iata"]


#: Greatest ``time`` first, then greatest ``polled_at``; the rest ascending, NULLs first.
FLIGHT_STATE = KeyedTable(("id",), (
    "time is null", "-time", "polled_at is null",
    "-timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', cast(polled_at as timestamp_ntz))",
    "latitude", "longitude", "on_ground", "ground_speed", "airline_icao", "origin_airport_iata",
    "destination_airport_iata"))


def merge_flight_state(batch: DataFrame, state_path: str) -> None:
    """Upsert one poll batch into the state table keyed by flight id.

    A stored row is replaced only by a fresher row of the same id, so stale
    or repeated rows never overwrite fresher ones and replaying a batch
    changes nothing; the result does not depend on batch order.
    """
    FLIGHT_STATE.upsert(batch.select(*STATE_COLUMNS), state_path)


def read_flight_state(spark, state_path: str) -> DataFrame:
    return FLIGHT_STATE.read(spark, state_path)
