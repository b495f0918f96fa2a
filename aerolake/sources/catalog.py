"""Ad-hoc SQL over the lake: an external catalog table and one view per question."""

import re

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans import questions_sql as qsql
from aerolake.schemas import LAKE, LAKE_PARTITIONS

# SQL text of each question view, written against a table named flight_lake.
QUESTION_VIEWS = {
    "busiest_airlines": qsql.BUSIEST_AIRLINES_SQL,
    "regional_airline_leaders": qsql.REGIONAL_AIRLINE_LEADERS_SQL,
    "longest_routes": qsql.LONGEST_ROUTES_SQL,
    "mean_route_distance": qsql.MEAN_ROUTE_DISTANCE_SQL,
    "top_manufacturer": qsql.TOP_MANUFACTURER_SQL,
    "top_model_by_continent": qsql.TOP_MODEL_BY_CONTINENT_SQL,
    "top_models_by_country": qsql.TOP_MODELS_BY_COUNTRY_SQL,
    "top_destination_by_continent": qsql.TOP_DESTINATION_BY_CONTINENT_SQL,
    "airport_imbalance": qsql.AIRPORT_IMBALANCE_SQL,
    "mean_speed_by_continent": qsql.MEAN_SPEED_BY_CONTINENT_SQL,
}


def register_lake(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the lake folder as an external partitioned table and discover its partitions.

    Dropping the table later never deletes the folder.  Works for lakes
    written in batch; over a streaming sink folder use the sink's log instead
    (``read_lake``), since its partitions are not listed in the catalog.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LAKE.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({', '.join(LAKE_PARTITIONS)}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def refresh_lake(spark: SparkSession, name: str) -> None:
    """Make partitions written since registration visible to SQL."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")


def create_question_views(spark: SparkSession, lake_table: str = "flight_lake") -> list:
    """One temporary view per daily question over ``lake_table``.

    Views that need the countries, airlines or aircraft-type lists expect them
    registered under those names.
    """
    for view, sql in QUESTION_VIEWS.items():
        body = re.sub(r"\bflight_lake\b", lake_table, sql)
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {body}")
    return list(QUESTION_VIEWS)


def publish_question_views(spark: SparkSession, database: str, lake_path: str, lists: dict[str, str]) -> list:
    """Lasting views of the ten questions in ``database``, over the lake and the lists stored there.

    ``lists`` gives the folders of the countries, aircraft_types and airlines. Running it again
    points tables and views at the folders given then; the data stay where they are.
    """
    # A session of its own: temporary views of the caller would hide the tables.
    own = spark.newSession()
    own.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    own.sql(f"USE {database}")
    for name in ("flight_lake", *lists):
        own.sql(f"DROP TABLE IF EXISTS {name}")
    register_lake(own, "flight_lake", lake_path)
    for name, path in lists.items():
        own.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    for view, sql in QUESTION_VIEWS.items():
        own.sql(f"CREATE OR REPLACE VIEW {view} AS {sql}")
    return list(QUESTION_VIEWS)


def question_view_rows(spark: SparkSession, database: str) -> DataFrame:
    """Rows of every lasting question view per day, read by a new session."""
    counts = [f"SELECT '{view}' AS question, day, count(*) AS rows FROM {database}.{view} GROUP BY day" for view in QUESTION_VIEWS]
    return spark.newSession().sql(" UNION ALL ".join(counts))


ROWS_PER_DAY_SQL = "SELECT day, count(*) AS rows FROM {table} GROUP BY day"
