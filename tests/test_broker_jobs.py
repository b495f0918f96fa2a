"""Jobs on a message broker, with a folder of messages or a table in its place."""

import pytest

from aerolake.plans import stream_jobs
from aerolake.sources.tables import read_table
from aerolake.sources.topic import MAX_RECORD_BYTES, writer_options


def test_ingest_goes_on_where_it_stopped(spark, sf0001, scratch, monkeypatch):
    messages = read_table(spark, sf0001, "flight_messages")
    asked = []

    def read_topic(session, *where):
        asked.append(where)
        return session.readStream.schema(messages.schema).parquet(f"{scratch}/topic")
    monkeypatch.setattr(stream_jobs, "read_topic", read_topic)
    run = lambda: stream_jobs.broker_topic_to_lake(spark, servers="broker:9092", starting="earliest", lake=f"{scratch}/lake", checkpoint=f"{scratch}/checkpoint")
    total = 0
    for part in ("offset < 100", "offset >= 100 and offset < 150", "false"):
        new = messages.where(part)
        new.write.mode("append").parquet(f"{scratch}/topic")
        total += new.count()
        assert run().agg({"messages": "sum"}).first()[0] == total
    assert asked == [("broker:9092", "flights", "earliest")] * 3


def test_publishing_ends_and_goes_on_where_it_stopped(spark, sf0001, scratch, monkeypatch):
    def topic_writer(envelopes, servers, checkpoint):
        return envelopes.writeStream.format("parquet").option("path", f"{scratch}/topic").option("checkpointLocation", checkpoint)
    monkeypatch.setattr(stream_jobs, "topic_writer", topic_writer)
    for _ in range(2):
        sent = stream_jobs.publish_enriched_feed(spark, sf0001, "broker:9092", f"{scratch}/checkpoint")
        assert spark.read.parquet(f"{scratch}/topic").count() == sent.count() == read_table(spark, sf0001, "flight_feed").count()
        assert not spark.streams.active


def test_brokers_need_lasting_places(spark, sf0001):
    for job in (stream_jobs.broker_topic_to_lake, stream_jobs.publish_enriched_feed):
        with pytest.raises(ValueError):
            job(spark, sf0001, "broker:9092")


def test_writer_options():
    assert writer_options("broker:9092", "/ck") == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "flights", "checkpointLocation": "/ck",
        "kafka.compression.type": "gzip", "kafka.acks": "1", "kafka.max.request.size": str(MAX_RECORD_BYTES)}
