"""The daily batch: one day of the lake, all ten questions, each answer stored.

Only the requested day is read (partition pruning on ``day``).  The active
flights of the day, shared by eight questions, are computed once and
checkpointed to the shared folder.  Each answer has one folder a day, so
rerunning a day replaces exactly that day's answers and leaves every other day
alone.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.measures import active_flights
from aerolake.plans import questions as q
from aerolake.sources.lake import for_days, read_lake
from aerolake.sources.workspace import shared_dir

QUESTIONS = [
    "busiest_airlines", "regional_airline_leaders", "longest_routes", "mean_route_distance",
    "top_manufacturer", "top_model_by_continent", "top_models_by_country",
    "top_destination_by_continent", "airport_imbalance", "mean_speed_by_continent",
]


def answer_day(lake: DataFrame, day: str, countries: DataFrame, aircraft_types: DataFrame,
               airlines: DataFrame) -> dict:
    """The ten answers for ``day`` as DataFrames, keyed by question name."""
    spark = lake.sparkSession
    shared_dir(spark)
    rows = for_days(lake, [day])
    active = active_flights(rows).checkpoint()
    return {
        "busiest_airlines": q.busiest_airlines(rows),
        "regional_airline_leaders": q.regional_airline_leaders(rows, countries, active),
        "longest_routes": q.longest_routes(rows),
        "mean_route_distance": q.mean_route_distance(rows, countries, active),
        "top_manufacturer": q.top_manufacturer(rows, aircraft_types, active),
        "top_model_by_continent": q.top_model_by_continent(rows, countries, active),
        "top_models_by_country": q.top_models_by_country(rows, airlines, active=active),
        "top_destination_by_continent": q.top_destination_by_continent(rows, countries, active),
        "airport_imbalance": q.airport_imbalance(rows, active),
        "mean_speed_by_continent": q.mean_speed_by_continent(rows, countries, active),
    }


def store_answers(answers: dict, answers_path: str, day: str) -> None:
    """Write each answer for ``day`` as the folder ``answers_path/<question>/day=<day>``.

    The folder is replaced whole, so an answer that became empty leaves no old rows behind.
    """
    for name, df in answers.items():
        (df.drop("day").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{answers_path}/{name}/day={day}"))


def stored_counts(spark: SparkSession, answers_path: str, day: str) -> DataFrame:
    """Rows per question stored for ``day``: (question, day, rows)."""
    parts = [spark.read.parquet(f"{answers_path}/{name}")
             .where(F.col("day") == F.lit(day).cast("date"))
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("question"), F.lit(day).cast("date").alias("day"), "rows")
             for name in QUESTIONS]
    return reduce(DataFrame.unionByName, parts)


def daily_report(spark: SparkSession, lake_path: str, day: str, countries: DataFrame,
                 aircraft_types: DataFrame, airlines: DataFrame, answers_path: str) -> DataFrame:
    """Answer all questions for ``day``, store them, and return rows per stored answer."""
    answers = answer_day(read_lake(spark, lake_path), day, countries, aircraft_types, airlines)
    store_answers(answers, answers_path, day)
    return stored_counts(spark, answers_path, day)
