"""The click forecast learns from earlier rows only and beats the plain click rate."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from adsift.functions import parse_click_time
from adsift.plans import click_forecast as cf
from adsift.sources import tables as tb


def test_forecast_covers_later_rows_and_beats_the_click_rate(spark, sf001, scratch):
    forecast = cf.click_probability_forecast(spark, sf001, scratch)
    times = tb.read_table(spark, sf001, "searches").select("search_id", parse_click_time("search_date").alias("ts"))
    impressions = tb.read_table(spark, sf001, "impressions").filter("object_type = 3").join(times, "search_id")
    expected = impressions.filter(F.col("ts") >= cf.CUTOFF).select("search_id", "ad_id", "position", "is_click")
    got = forecast.drop("probability")
    assert got.count() > 0
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert forecast.filter("probability <= 0 OR probability >= 1 OR probability IS NULL").isEmpty()
    report = spark.read.parquet(f"{scratch}/report").first()
    assert report["log_loss"] < report["log_loss_of_rate"]


def test_later_labels_change_no_probability(spark, sf001, scratch):
    base = f"{scratch}/tables"
    os.makedirs(base)
    for path in glob.glob(f"{sf001}/*.parquet"):
        if os.path.basename(path) != "impressions.parquet":
            os.symlink(path, f"{base}/{os.path.basename(path)}")
    times = tb.read_table(spark, sf001, "searches").select("search_id", parse_click_time("search_date").alias("ts"))
    timed = tb.read_table(spark, sf001, "impressions").join(times, "search_id", "left")
    # Made-up labels: every later row is a click.
    flipped = timed.withColumn("is_click", F.when(F.col("ts") >= cf.CUTOFF, 1).otherwise(F.col("is_click"))).drop("ts")
    flipped.write.parquet(f"{base}/impressions.parquet")

    def probabilities(folder, out):
        rows = cf.click_probability_forecast(spark, folder, f"{scratch}/{out}").collect()
        return sorted((r["search_id"], r["ad_id"], r["position"] or 0, round(r["probability"], 9)) for r in rows)

    assert probabilities(base, "flipped") == probabilities(sf001, "given")
