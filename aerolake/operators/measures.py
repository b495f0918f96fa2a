"""Shared building blocks of the daily questions.

Design notes for large lakes:

* Picking one row per group (latest observation, winner of a ranking) is a
  ``row_number() == 1`` filter over a window.  Spark plans a partial
  ``WindowGroupLimit`` before the shuffle, so each task forwards only its best
  row per group: a flight polled thousands of times a day ships one row per
  task, and a hot key never lands whole in one task.
* Distinct flight counts deduplicate on the full ``(group, aircraft_id)`` key
  first, so the shuffle is spread over flights rather than over the few hot
  airlines; the second aggregation only moves partial counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.schemas import LAKE_COLUMNS

UNKNOWN_AIRLINE = "null"


def known_airlines(df: DataFrame, col: str = "airline_name") -> DataFrame:
    """Rows whose airline name is neither NULL nor the textual unknown marker."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != UNKNOWN_AIRLINE))


def dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("day").isNotNull())


def active_flights(lake: DataFrame) -> DataFrame:
    """One row per flight and day: its latest observation, all lake columns kept.

    A flight is a ``(day, aircraft_id)`` pair (all NULL ids of a day form one).
    Among rows with the greatest ``time`` (or when every time is NULL) the least
    row wins, comparing the remaining columns in table order with NULLs first,
    so the choice is deterministic and exact repeats change nothing.
    """
    rest = [c for c in LAKE_COLUMNS if c not in ("day", "aircraft_id", "time")]
    order = [F.col("time").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    return _first_rows(dated(lake).select(*LAKE_COLUMNS), ["day", "aircraft_id"], order)


def _first_rows(df: DataFrame, by: list, order: list) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def distinct_flight_counts(df: DataFrame, by, out: str = "count") -> DataFrame:
    """Number of distinct ``aircraft_id`` per group, a NULL id counting as one flight."""
    by = [by] if isinstance(by, str) else list(by)
    return (df.select(*by, "aircraft_id").distinct()
            .groupBy(*by).agg(F.count(F.lit(1)).alias(out)))


def flight_counts(df: DataFrame, by, out: str = "flights") -> DataFrame:
    """Row count per group (rows are already one per flight)."""
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(out))


def first_per_group(df: DataFrame, by, order: list, rank_col: str = "rank") -> DataFrame:
    """The best row of each group, ``order`` ascending with NULLs first; ``rank`` 1.

    ``order`` holds Columns; negate a numeric column to rank it descending.
    Remaining columns break ties (ascending, NULLs first), so the pick is
    deterministic.
    """
    by = [by] if isinstance(by, str) else list(by)
    keep = [c for c in df.columns if c not in by]
    full = [o.asc_nulls_first() for o in order] + [F.col(c).asc_nulls_first() for c in keep]
    res = _first_rows(df, by, full)
    if rank_col:
        res = res.withColumn(rank_col, F.lit(1).cast("int"))
    return res


def top_n_per_group(df: DataFrame, by, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` best rows of each group numbered 1..n (no shared ranks).

    Spark plans a partial ``WindowGroupLimit`` before the shuffle, so each task
    forwards at most ``n`` rows per group.
    """
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def airport_balance(active: DataFrame) -> DataFrame:
    """Inbound, outbound and inbound − outbound per day and airport code, in one scan.

    Each flight contributes one entry per known end, so a flight with equal
    ends counts at that airport in both directions.
    """
    ends = F.array(
        F.struct(F.col("destination_airport_iata").alias("airport_iata"),
                 F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("origin_airport_iata").alias("airport_iata"),
                 F.lit(0).alias("i"), F.lit(1).alias("o")),
    )
    return (active.select("day", F.explode(ends).alias("e"))
            .where(F.col("e.airport_iata").isNotNull())
            .groupBy("day", F.col("e.airport_iata").alias("airport_iata"))
            .agg(F.sum("e.i").cast("long").alias("inbound"), F.sum("e.o").cast("long").alias("outbound"))
            .withColumn("difference", F.col("inbound") - F.col("outbound")))


def desc(c) -> Column:
    """Helper for ``first_per_group`` orders: a numeric column negated."""
    return -(F.col(c) if isinstance(c, str) else c)


def nulls_last(c) -> list:
    """Order terms for an ascending column with NULLs last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]
