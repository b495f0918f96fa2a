"""Enrichment of polled positions as a stream.

Two ways to look up the airline and airport lists:

* ``enrich_stream``: a stream-static join.  Spark re-scans the static lists in
  every micro-batch, so edits to the list files' contents are seen; it writes
  through the exactly-once file sink.
* ``run_fresh_enrichment``: ``foreachBatch`` that reloads the lists at the
  start of each micro-batch (new listing, so replaced files are seen) and
  writes each batch to a folder keyed by its batch id, which a replay simply
  overwrites.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators.enrich import enrich_flights, record_fields, record_json
from aerolake.operators.ingest import enriched_to_lake
from aerolake.sources.lake import write_lake
from aerolake.streaming.ingest import with_trigger
from aerolake.streaming.ship import wrap_envelope


def enrich_stream(feed_stream: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    return enrich_flights(feed_stream, airlines, airports)


def run_feed_to_lake(feed_stream: DataFrame, load_dimensions, lake_path: str, checkpoint: str,
                     trigger=None) -> StreamingQuery:
    """Polled positions to lake rows in one streaming job (no files, shipper or topic between).

    ``load_dimensions`` is called for every micro-batch and returns ``(airlines, airports)``. A
    micro-batch writes its own folder of the lake, partitioned like any other, which a replay
    overwrites; ``read_lake`` reads them as one.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = enriched_to_lake(enrich_flights(batch, *load_dimensions()))
        write_lake(rows, f"{lake_path}/batch_id={batch_id}", mode="overwrite")

    writer = feed_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def run_feed_to_snapshots(feed_stream: DataFrame, load_dimensions, path: str, checkpoint: str,
                          trigger=None) -> StreamingQuery:
    """Write each micro-batch of polled positions as one snapshot: a folder of JSON lines.

    The folder is named by the micro-batch, so a replay replaces its own records.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            (enrich_flights(batch, *load_dimensions()).select(*record_fields())
             .write.mode("overwrite").option("ignoreNullFields", "false").json(f"{path}/flight_data_{batch_id:09d}"))

    writer = feed_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def enriched_envelopes(feed_stream: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Each enriched record as a topic envelope: ``id``, ``polled_at`` and the envelope text."""
    enriched = enrich_stream(feed_stream, airlines, airports)
    lines = enriched.select(F.col("aircraft_id").alias("id"), "polled_at",
                            record_json(enriched).alias("line"))
    return wrap_envelope(lines, "line", keep=("id", "polled_at"))


def run_fresh_enrichment(feed_stream: DataFrame, load_dimensions, out_path: str, checkpoint: str,
                         trigger=None, max_files_per_trigger: int = None) -> StreamingQuery:
    """Enrich each micro-batch against the lists as ``load_dimensions()`` returns them then.

    ``load_dimensions`` is called once per micro-batch and returns
    ``(airlines, airports)`` DataFrames.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        airlines, airports = load_dimensions()
        (enrich_flights(batch, airlines, airports)
         .write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}"))

    writer = feed_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
