"""Writers and layouts: backfill, catalog, evolving reads, compaction, daily answers, files, shipper."""

import glob
import json
import os
from datetime import date

from pyspark.sql import functions as F
from aerolake.operators.ingest import messages_to_lake
from aerolake.plans.daily import QUESTIONS, daily_report
from aerolake.schemas import LAKE, LAKE_COLUMNS
from aerolake.sources import catalog
from aerolake.sources.lake import compact_lake, read_evolving, read_lake, replace_days, write_lake
from aerolake.sources.tables import read_table
from aerolake.streaming.enrich import run_fresh_enrichment
from tests.oracle import _rows


def _bag(df, cols=LAKE_COLUMNS):
    return _rows([tuple(r) for r in df.select(*cols).collect()])


def test_backfill_replaces_only_chosen_days(spark, sf0001, scratch):
    lake_path = os.path.join(scratch, "lake")
    lake = read_table(spark, sf0001, "flight_lake")
    write_lake(lake, lake_path)
    parsed = messages_to_lake(read_table(spark, sf0001, "flight_messages"))
    days = ["2024-03-30", "2024-03-31"]
    in_days = F.col("day").isin([F.lit(d).cast("date") for d in days])
    want = _bag(lake.where(~in_days | F.col("day").isNull()).unionByName(parsed.where(in_days)))
    replace_days(parsed, lake_path, days)
    assert _bag(read_lake(spark, lake_path)) == want
    replace_days(parsed, lake_path, days)
    assert _bag(read_lake(spark, lake_path)) == want


def test_catalog_sees_all_partitions_and_refreshes(spark, sf0001, scratch):
    lake_path = os.path.join(scratch, "lake")
    lake = read_table(spark, sf0001, "flight_lake")
    early = F.col("day") < F.lit("2024-04-01").cast("date")
    write_lake(lake.where(early | F.col("day").isNull()), lake_path)
    spark.sql("DROP TABLE IF EXISTS lake_under_test")
    catalog.register_lake(spark, "lake_under_test", lake_path)
    def count():
        return spark.sql("SELECT count(*) FROM lake_under_test").collect()[0][0]

    assert count() == lake.where(early | F.col("day").isNull()).count()
    write_lake(lake.where(~early), lake_path)
    catalog.refresh_lake(spark, "lake_under_test")
    assert count() == lake.count()
    for name in ("countries", "airlines", "aircraft_types"):
        read_table(spark, sf0001, name).createOrReplaceTempView(name)
    views = catalog.create_question_views(spark, "lake_under_test")
    assert spark.sql("SELECT count(*) FROM busiest_airlines").collect()[0][0] > 0
    assert set(views) == set(QUESTIONS)
    spark.sql("DROP TABLE lake_under_test")
    assert os.path.isdir(lake_path)


def test_evolving_layout_reads_by_name(spark, sf0001, scratch):
    lake = read_table(spark, sf0001, "flight_lake")
    old = F.col("day") < F.lit("2024-03-31").cast("date")
    lake.where(old).drop("ground_speed", "day", "hour", "quarter", "minute").write.parquet(
        os.path.join(scratch, "archive", "2024", "march"))
    write_lake(lake.where(~old | F.col("day").isNull()), os.path.join(scratch, "current"))
    got = read_evolving(spark, scratch)
    want = lake.withColumn("ground_speed", F.when(~old | F.col("day").isNull(), F.col("ground_speed")))
    assert _bag(got) == _bag(want)


def test_compaction_keeps_rows_one_file_per_partition(spark, sf0001, scratch):
    src, dst = os.path.join(scratch, "src"), os.path.join(scratch, "dst")
    lake = read_table(spark, sf0001, "flight_lake")
    for k in range(4):
        write_lake(lake.where(F.pmod(F.xxhash64(*LAKE_COLUMNS), F.lit(4)) == k), src)
    out = compact_lake(spark, src, dst)
    assert _bag(out) == _bag(lake)
    folders = {}
    for f in glob.glob(os.path.join(dst, "day=*", "hour=*", "quarter=*", "*.parquet")):
        folders[os.path.dirname(f)] = folders.get(os.path.dirname(f), 0) + 1
    assert folders and max(folders.values()) == 1


def test_a_lake_of_many_files_is_compacted_by_as_many_tasks(spark, scratch, monkeypatch):
    from aerolake.sources import lake as lakes
    src, written = os.path.join(scratch, "src"), []
    hours = spark.range(40).selectExpr("date'2024-03-01' day", "id % 20 hour", "0L quarter", "id minute")
    write_lake(hours.select(*[c if c in hours.columns else F.lit(None).cast(LAKE[c].dataType).alias(c) for c in LAKE_COLUMNS]), src)
    by_folder = lakes.by_folder
    monkeypatch.setattr(lakes, "by_folder", lambda *a: written.append(by_folder(*a)) or written[0])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")  # one small file for each task of a scan
    try:
        assert compact_lake(spark, src, os.path.join(scratch, "dst")).count() == 40
        assert written[0].rdd.getNumPartitions() >= 20 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_daily_report_rerun_keeps_other_days(spark, sf0001, scratch):
    lake_path, answers = os.path.join(scratch, "lake"), os.path.join(scratch, "answers")
    write_lake(read_table(spark, sf0001, "flight_lake"), lake_path)
    dims = [read_table(spark, sf0001, n) for n in ("countries", "aircraft_types", "airlines")]
    first = {r.question: r.rows for r in daily_report(spark, lake_path, "2024-03-30", *dims, answers).collect()}
    again = {r.question: r.rows for r in daily_report(spark, lake_path, "2024-03-31", *dims, answers).collect()}
    rerun = {r.question: r.rows for r in daily_report(spark, lake_path, "2024-03-31", *dims, answers).collect()}
    assert set(first) == set(QUESTIONS) and again == rerun
    kept = spark.read.parquet(os.path.join(answers, "busiest_airlines"))
    assert kept.where(F.col("day") == F.lit("2024-03-30").cast("date")).count() == first["busiest_airlines"]


def test_each_batch_sees_the_lists_of_its_time(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "flight_feed")
    airlines, airports = read_table(spark, sf0001, "airlines"), read_table(spark, sf0001, "airports")
    src, out, ckpt = (os.path.join(scratch, n) for n in ("feed", "out", "ckpt"))
    versions = {"now": (airlines.withColumn("name", F.concat("name", F.lit(" (old)"))),
                        airports.withColumn("name", F.concat("name", F.lit(" (old)"))))}
    cut = F.col("polled_at") < F.lit("2024-03-31 00:00:00").cast("timestamp_ntz")
    feed.where(cut).write.parquet(os.path.join(src, "1"))

    def run():
        stream = spark.readStream.schema(feed.schema).option("recursiveFileLookup", "true").parquet(src)
        run_fresh_enrichment(stream, lambda: versions["now"], out, ckpt, "available_now").awaitTermination()

    run()
    versions["now"] = (airlines, airports)
    feed.where(~cut).write.parquet(os.path.join(src, "2"))
    run()
    res = spark.read.parquet(out)
    assert res.count() == feed.count()
    early = res.where(F.col("polled_at") < F.lit("2024-03-31 00:00:00").cast("timestamp_ntz"))
    assert early.where(F.col("airline_name").isNotNull() & ~F.col("airline_name").endswith(" (old)")).count() == 0
    late = res.where(F.col("polled_at") >= F.lit("2024-03-31 00:00:00").cast("timestamp_ntz"))
    assert late.where(F.col("airline_name").endswith(" (old)")).count() == 0


def test_daily_report_of_an_empty_day(spark, sf0001, scratch):
    dims = [spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("countries", "aircraft_types", "airlines")]
    lake, answers = f"{scratch}/lake", f"{scratch}/answers"
    spark.read.parquet(os.path.join(sf0001, "flight_lake.parquet")).write.parquet(lake)
    day = "2024-03-31"
    assert any(r.rows for r in daily_report(spark, lake, day, *dims, answers).collect())
    spark.read.parquet(os.path.join(sf0001, "flight_lake.parquet")).where("day <> '2024-03-31'").write.parquet(f"{scratch}/later")
    emptied = daily_report(spark, f"{scratch}/later", day, *dims, answers).collect()
    assert len(emptied) == len(QUESTIONS) and not any(r.rows for r in emptied)
