"""Which airports a traveller reaches on one day's flights, and how early."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.clock import local_date
from aerolake.operators.arrivals import flight_movements
from aerolake.operators.positions import smallest_known

#: Seconds between landing and the next takeoff that a change of planes takes.
TRANSFER = 2700
#: Parts into which the origins of a day are dealt; each is searched in a task of its own.
PARTS = 8


def flown_flights(positions: DataFrame) -> DataFrame:
    """Flights seen from takeoff to landing between known airports, with the local day of takeoff."""
    origins = positions.groupBy("id").agg(smallest_known("origin_airport_iata").alias("origin"))
    flown = flight_movements(positions).join(origins, "id").withColumnRenamed("destination_airport_iata", "destination")
    return (flown.where("takeoff_time is not null and landing_time is not null and origin is not null and destination is not null")
            .select(local_date("takeoff_time").alias("day"), "id", "origin", "destination", "takeoff_time", "landing_time"))


def _search(transfer: int):
    """Earliest arrivals from one part of a day's origins.

    Flights are taken once, by takeoff. All that can bring a traveller to a flight's gate has then
    been seen, so one comparison for all origins tells who can board it.
    """
    def search(flights: pd.DataFrame) -> pd.DataFrame:
        flights = flights.sort_values("takeoff_time")
        airports, ends = np.unique(np.r_[flights["origin"], flights["destination"]].astype(str), return_inverse=True)
        starts, goals = ends.reshape(2, -1)
        ids, id_rank = np.unique(flights["id"].to_numpy(dtype=str), return_inverse=True)
        begin = int(flights["takeoff_time"].iloc[0])
        takeoff, landing = (flights[c].to_numpy() - begin for c in ("takeoff_time", "landing_time"))
        origins = np.unique(starts[flights["part"].to_numpy() == flights["searched"].iloc[0]])
        best = np.full((len(airports), len(origins)), np.iinfo(np.int64).max)  # arrival, then the flight's rank
        best[origins, np.arange(len(origins))] = (-transfer - 1) << 32
        for start, goal, leaves, lands, rank in zip(starts, goals, takeoff, landing, id_rank, strict=True):
            boards = (best[start] >> 32) + transfer <= leaves
            best[goal, boards] = np.minimum(best[goal, boards], (int(lands) << 32) | int(rank))
        goal, origin = np.nonzero((best >= 0) & (best < np.iinfo(np.int64).max))
        found = best[goal, origin]
        return pd.DataFrame({"day": flights["day"].iloc[0], "origin_airport_iata": airports[origins[origin]], "destination_airport_iata": airports[goal],
                             "arrival_time": (found >> 32) + begin, "last_id": ids[found & 0xFFFFFFFF]})
    return search


def same_day_connections(positions: DataFrame, transfer: int = TRANSFER) -> DataFrame:
    """Per day, origin and other airport within reach: the earliest arrival and the flight that brings it.

    A journey takes any number of flights of one day, each at least ``transfer`` seconds after the
    one before has landed where it leaves from. A search needs all flights of its day, some hundred
    thousand in the whole world; days and origins are searched side by side.
    """
    flights = flown_flights(positions).withColumn("part", F.pmod(F.hash("origin"), F.lit(PARTS)))
    dealt = flights.withColumn("searched", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    asked = flights.select("day", F.col("part").alias("searched")).distinct()
    return dealt.join(asked, ["day", "searched"], "left_semi").groupBy("day", "searched").applyInPandas(
        _search(transfer), "day date, origin_airport_iata string, destination_airport_iata string, arrival_time long, last_id string")
