"""aerolake: flight-tracking analytics on Apache Spark.

Polled aircraft positions are enriched with airline and airport lists,
streamed into a Parquet observation lake partitioned by Paris day, hour and
quarter-hour, and queried for daily air-traffic questions.  Every operator is a
DataFrame -> DataFrame (or Column -> Column) function so that the same code runs
in batch jobs, Structured Streaming queries and ad-hoc SQL.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
