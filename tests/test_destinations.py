"""Destination prediction scored on flights held out from training."""

from pyspark.sql import functions as F

from aerolake.operators.destinations import fit_destination_model, flight_units, predict_destinations
from aerolake.sources.tables import read_table


def _accuracy(spark, folder):
    feed = read_table(spark, folder, "flight_feed")
    units = flight_units(feed).where(F.col("dest").isNotNull())
    held = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    train, test = units.where(~held), units.where(held)
    model = fit_destination_model(train)
    pred = predict_destinations(test.withColumn("dest", F.lit(None).cast("string")), model,
                                read_table(spark, folder, "airports"))
    truth = test.select(F.col("id").alias("_id"), F.col("callsign").alias("_cs"), F.col("dest").alias("truth"))
    scored = pred.join(truth, (F.col("id") == F.col("_id")) & F.col("callsign").eqNullSafe(F.col("_cs")))
    n = scored.count()
    hits = scored.where(F.col("predicted_destination") == F.col("truth")).count()
    by_origin = (train.groupBy("origin_airport_iata", "dest").count()
                 .groupBy(F.col("origin_airport_iata").alias("_o")).agg(F.max_by("dest", "count").alias("base")))
    base = (test.join(by_origin, F.col("origin_airport_iata").eqNullSafe(F.col("_o")), "left")
            .where(F.col("base") == F.col("dest")).count())
    return n, hits, base, pred


def test_held_out_accuracy_beats_origin_baseline(spark, sf001):
    n, hits, base, pred = _accuracy(spark, sf001)
    assert n > 50
    # Most callsigns fly once at this scale, so the ceiling is low; the model must still
    # clearly beat guessing each origin's most common destination.
    assert hits / n >= 0.2
    assert hits >= 1.5 * base
    assert pred.where(F.col("method") == "own").count() == 0


def test_every_unit_gets_at_most_one_prediction(spark, sf001):
    from aerolake.plans import jobs
    out = jobs.predict_destination_airport(spark, sf001)
    assert out.count() == out.select("id", "callsign", "airline_icao", "origin_airport_iata").distinct().count()
