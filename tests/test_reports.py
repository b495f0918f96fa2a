"""Monitoring reports against independent SQL, plus laws that tie them together."""

import pytest

from aerolake.operators import quality_sql as sql
from aerolake.plans import jobs
from tests.oracle import duck, same_rows

CASES = [
    ("data_quality_report", sql.DATA_QUALITY_REPORT_SQL),
    ("duplicate_observation_report", sql.DUPLICATE_OBSERVATION_REPORT_SQL),
    ("unknown_code_inventory", sql.UNKNOWN_CODE_INVENTORY_SQL),
    ("enrichment_coverage", sql.ENRICHMENT_COVERAGE_SQL),
    ("airport_country_gaps", sql.AIRPORT_COUNTRY_GAPS_SQL),
    ("envelope_schema_drift", sql.ENVELOPE_SCHEMA_DRIFT_DUCKDB_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale, name, query):
    folder = request.getfixturevalue(scale)
    same_rows(getattr(jobs, name)(spark, folder), duck(folder), query)


def test_data_quality_rows_sum_to_table(spark, sf001):
    rep = jobs.data_quality_report(spark, sf001)
    total = spark.read.parquet(f"{sf001}/flight_lake.parquet").count()
    assert rep.groupBy().sum("rows").collect()[0][0] == total
