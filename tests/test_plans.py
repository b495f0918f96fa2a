"""Physical plans: pruning, pushdown, broadcast lookups, map-side reduction, no Python in the hot path."""

import contextlib
import io
import os

import pytest

from aerolake.operators.measures import active_flights
from aerolake.plans import jobs
from aerolake.sources.lake import for_days, read_lake, write_lake
from aerolake.sources.tables import read_table

JOBS = [n for n in dir(jobs) if not n.startswith("_") and n not in ("read_table",)
        and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]
GRAPH = {"route_network_components", "airport_hub_rank"}


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [n for n in JOBS if n not in GRAPH])
def test_no_python_udf(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert "PythonUDF" not in text and "EvalPython" not in text and "PythonRunner" not in text


def test_q1_reads_three_columns(spark, sf0001):
    text = plan(jobs.busiest_airlines(spark, sf0001))
    assert "ReadSchema: struct<aircraft_id:string,airline_name:string,day:date>" in text
    assert "PushedFilters: [IsNotNull(day), IsNotNull(airline_name), Not(EqualTo(airline_name,null))]" in text


def test_lookups_are_broadcast(spark, sf0001):
    text = plan(jobs.mean_route_distance(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_latest_row_is_reduced_before_the_shuffle(spark, sf0001):
    text = plan(active_flights(read_table(spark, sf0001, "flight_lake")))
    physical = text.split("\n\n")[0]
    assert physical.count("WindowGroupLimit") == 2


def test_day_filter_prunes_partitions(spark, sf0001, scratch):
    path = os.path.join(scratch, "lake")
    write_lake(read_table(spark, sf0001, "flight_lake"), path)
    df = for_days(read_lake(spark, path), ["2024-03-31"])
    text = plan(df)
    assert "PartitionFilters: [isnotnull(day" in text and "2024-03-31" in text
    assert df.count() == read_table(spark, sf0001, "flight_lake").where("day = DATE'2024-03-31'").count()


def physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_each_json_parse_appears_once(spark, sf0001):
    from aerolake.operators.ingest import messages_to_lake
    # Envelope and record for the report; envelope, record and two airports for full lake rows.
    report = physical(jobs.late_arrivals_report(spark, sf0001)).count("from_json(")
    lake_rows = physical(messages_to_lake(read_table(spark, sf0001, "flight_messages"))).count("from_json(")
    assert 1 <= report <= 2 and 3 <= lake_rows <= 4
