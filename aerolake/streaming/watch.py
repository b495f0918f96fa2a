"""Alerts that depend on what does not happen: flights that fall silent, positions that never arrive.

State keeps what a stream has said about each flight, and an event-time timer wakes the flight when
the stream's own time makes a new alert due, without waiting for another of its rows. A late row
may correct an alert or withdraw it, so every change is written with a version; the newest counts.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aerolake.functions.clock import epoch_seconds
from aerolake.sources.keyed import KeyedTable
from aerolake.streaming.ingest import with_trigger

#: Seconds without a fix, or without a message, after which an alert is due.
ALLOWANCE = 3600
#: Seconds behind the stream's time for which late rows are still taken and flights remembered.
LATENESS = 30 * 86400

ALERTS = KeyedTable(("id", "time"), ("-version",))

#: From a flight's facts and the stream's time in seconds: the alerts that hold, by the time of the
#: fix they are about, and when the next one is due if nothing more is heard; None if none is.
Judge = Callable[[list[dict], float], tuple[dict[int, list], float | None]]


def facts_of(stream: DataFrame, clock: Column, *columns: Column) -> DataFrame:
    """Rows for ``watch``: the flight, the row's instant as epoch seconds, and what it says."""
    return stream.select("id", F.timestamp_seconds(clock).alias("clock"), F.to_json(F.struct(*columns)).alias("fact")).where("id is not null and clock is not null")


def watch(facts: DataFrame, judge: Judge, columns: str, lateness: int = LATENESS) -> DataFrame:
    """Changes of alerts as (id, time, ``columns``, withdrawn, version).

    facts: of ``facts_of``, with a watermark of ``lateness`` seconds. Timers count in the stream's
    time, which is the watermark without this delay.
    """
    names = [c.split()[0] for c in columns.split(", ")]
    columns_out = pd.Index(["id", "time", *names, "withdrawn", "version"])

    def follow(key: tuple, batches, state: GroupState):
        stored = json.loads(state.get[0]) if state.exists else {"facts": [], "alerts": {}, "version": 0}
        facts = set(stored["facts"])
        newest = stored.get("newest", 0.0)
        if not state.hasTimedOut:
            for batch in batches:
                facts.update(batch["fact"])
                newest = max(newest, batch["clock"].to_numpy().max().astype("datetime64[us]").astype(int) / 1e6)
        passed = state.getCurrentWatermarkMs() / 1000
        alerts, due = judge(json.loads(f"[{','.join(facts)}]"), passed + lateness if passed else 0.0)
        alerts = {str(t): values for t, values in alerts.items()}
        version = stored["version"] + 1
        changed = [(int(t), *v, False) for t, v in alerts.items() if stored["alerts"].get(t) != v]
        changed += [(int(t), *v, True) for t, v in stored["alerts"].items() if t not in alerts]
        if due is None and newest < passed:
            state.remove()
        else:
            state.update((json.dumps({"facts": sorted(facts), "alerts": alerts, "version": version, "newest": newest}),))
            wake = newest if due is None else due - lateness
            state.setTimeoutTimestamp(max(int(wake * 1000) - (due is not None), int(passed * 1000) + 1, 1))
        if changed:
            # One frame for each flight is most of its cost, so it is made in one go.
            cells = np.empty((len(changed), len(names) + 4), dtype=object)
            cells[:] = [(key[0], *row, version) for row in changed]
            yield pd.DataFrame(cells, columns=columns_out, copy=False)

    return (facts.groupBy("id").applyInPandasWithState(
        follow, f"id string, time long, {columns}, withdrawn boolean, version long", "state string", "update", GroupStateTimeout.EventTimeTimeout))


def run_watch(alerts: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Write changes of alerts to a keyed table; a restart or a repeated micro-batch changes no answer."""
    writer = alerts.writeStream.outputMode("update").foreachBatch(ALERTS.sink(table)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def current_alerts(spark, table: str) -> DataFrame:
    """The alerts that hold now."""
    return ALERTS.read(spark, table).where("not withdrawn").drop("withdrawn", "version")


# ---------------------------------------------------------------- lost contact

def silences(facts: list[dict], now: float) -> tuple[dict[int, list], float | None]:
    """Airborne fixes after which a flight was not heard for longer than the allowance.

    A fix is airborne if a row of its time says so and none says that it is on the ground; its
    position is the smallest of its rows.
    """
    fixes: dict[int, list[dict]] = {}
    for fact in facts:
        fixes.setdefault(fact["time"], []).append(fact)
    times = sorted(fixes)
    found, due = {}, None
    for t, after in zip(times, [*times[1:], None], strict=True):
        if {f.get("on_ground") for f in fixes[t]} & {0, 1} == {0}:
            if (now if after is None else after) - t > ALLOWANCE:
                found[t] = [*min((f.get("latitude"), f.get("longitude")) for f in fixes[t]), after]
            elif after is None:
                due = t + ALLOWANCE + 1
    return found, due


def lost_contacts(positions_stream: DataFrame, lateness: int = LATENESS) -> DataFrame:
    """Flights that fall silent in the air: the last fix before, and when they were heard again."""
    facts = facts_of(positions_stream, F.col("time"), *map(F.col, ("time", "latitude", "longitude", "on_ground")))
    return watch(facts.withWatermark("clock", f"{lateness} seconds"), silences, "latitude double, longitude double, resumed_time long", lateness)


# ---------------------------------------------------------------- delivery to the topic

def undelivered(facts: list[dict], now: float) -> tuple[dict[int, list], float | None]:
    """Positions without a message published at their poll or within the allowance after it."""
    polled: dict[int, float] = {}
    published: dict[int, list[float]] = {}
    for fact in facts:
        if "polled" in fact:
            polled[fact["time"]] = min(fact["polled"], polled.get(fact["time"], fact["polled"]))
        elif "published" in fact:
            published.setdefault(fact["time"], []).append(fact["published"])
    missing = {t: [at] for t, at in polled.items() if not any(0 <= p - at <= ALLOWANCE * 1e6 for p in published.get(t, []))}
    found = {t: v for t, v in missing.items() if now * 1e6 - v[0] >= ALLOWANCE * 1e6}
    return found, min((v[0] / 1e6 + ALLOWANCE for t, v in missing.items() if t not in found), default=None)


def undelivered_positions(positions_stream: DataFrame, messages_stream: DataFrame, lateness: int = LATENESS) -> DataFrame:
    """Polled positions whose message does not reach the topic in time, matched by flight and time.

    positions_stream: id, time, polled_at. messages_stream: id, time, published_at, and received_at,
    which tells how far the topic has been read; rows without a published_at only move this on. A
    position is reported once both streams have passed its allowance; after a restart, time stands
    still until both have brought a row.
    """
    micros = lambda df, c: F.round(epoch_seconds(c, df.schema[c].dataType) * 1_000_000).cast("long")
    positions = facts_of(positions_stream, epoch_seconds("polled_at", positions_stream.schema["polled_at"].dataType),
                         F.col("time"), micros(positions_stream, "polled_at").alias("polled"))
    messages = facts_of(messages_stream, epoch_seconds("received_at", messages_stream.schema["received_at"].dataType),
                        F.col("time"), micros(messages_stream, "published_at").alias("published"))
    both = [s.withWatermark("clock", f"{lateness} seconds") for s in (positions, messages)]
    return watch(both[0].unionByName(both[1]), undelivered, "polled long", lateness)


def undelivered_report(spark, table: str) -> DataFrame:
    """Positions that did not arrive, with the wall-clock time in UTC of their poll."""
    polled_at = F.timestamp_add("MICROSECOND", F.col("polled"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return current_alerts(spark, table).select("id", "time", polled_at.alias("polled_at"))
