"""Hours in which the polled feed carried far less traffic than usual."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feed_outages(feed: DataFrame, poor_share: float = 0.5) -> DataFrame:
    """Runs of hours with less than ``poor_share`` of the usual number of distinct flights.

    Usual is the median of all hours with the same weekday and hour of day; hours without any row
    count as zero. After the first step there is one row for each hour of the feed's span.
    """
    hour = F.date_trunc("hour", F.col("polled_at")).cast("timestamp_ntz")
    seen = feed.where("polled_at is not null").select(hour.alias("hour"), "id").distinct().groupBy("hour").agg(F.count("id").alias("flights"))
    span = seen.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour")).join(seen, "hour", "left").fillna(0, ["flights"])
    alike = Window.partitionBy(F.weekday("hour"), F.hour("hour"))
    poor = hours.withColumn("usual", F.median("flights").over(alike)).where(F.col("flights") < poor_share * F.col("usual"))
    place = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("hour"))
    run = place - F.row_number().over(Window.orderBy("hour"))  # one row for each poor hour
    return (poor.withColumn("run", run).groupBy("run")
            .agg(F.min("hour").alias("start_time"), F.count(F.lit(1)).alias("hours"), F.sum("flights").alias("flights"), F.sum("usual").alias("usual_flights"))
            .drop("run"))
