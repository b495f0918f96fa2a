"""The file shipper as a Spark job: snapshot lines to envelopes on the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.sources.topic import publishable

# Fields the envelope's @metadata and input carry; their values identify the shipper.
SHIPPER_METADATA = {"beat": "aerolake", "type": "_doc", "version": "1"}
INPUT_TYPE = "log"


def wrap_envelope(lines: DataFrame, line_col: str = "line", keep=("file_name", "line_no")) -> DataFrame:
    """One JSON envelope per non-empty line: ``@timestamp``, ``@metadata``, ``message``, ``input``.

    ``message`` carries the line byte for byte; parsing the envelope and reading
    ``message`` gives the line back.  Values above the topic's record limit are
    dropped, as the broker would refuse them.
    """
    env = F.struct(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("@timestamp"),
        F.struct(*[F.lit(v).alias(k) for k, v in SHIPPER_METADATA.items()]).alias("@metadata"),
        F.col(line_col).alias("message"),
        F.struct(F.lit(INPUT_TYPE).alias("type")).alias("input"),
    )
    keep = [c for c in keep if c in lines.columns]
    out = (lines.where(F.length(F.col(line_col)) > 0)
           .select(*keep, F.to_json(env).alias("value")))
    return publishable(out).drop("key")


def run_shipper(lines: DataFrame, checkpoint: str, servers: str = None, out_path: str = None,
                trigger="available_now"):
    """Publish every snapshot line as an envelope, exactly once per line across restarts.

    ``lines`` is a stream of numbered snapshot lines
    (``sources.snapshots.read_numbered_snapshot_lines(..., streaming=True)``).
    With ``servers`` the envelopes go to the Kafka topic with the shipper's
    producer settings; otherwise they are appended to ``out_path`` as Parquet,
    a stand-in topic with the same exactly-once guarantee.
    """
    from aerolake.sources.topic import topic_writer
    from aerolake.streaming.ingest import with_trigger
    envelopes = wrap_envelope(lines)
    if servers:
        writer = topic_writer(envelopes, servers, checkpoint)
    else:
        writer = (envelopes.writeStream.format("parquet").option("path", out_path)
                  .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()
