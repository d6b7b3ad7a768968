"""Actual against expected clicks per hour of search time, over a stream of training rows.

Search times come in no order, so a watermark would lose late rows, and state
kept for every hour would only grow.  Instead each micro-batch is summed up by hour, and its sums land
exactly once under the batch's number.  The result adds up all landed sums.  So the stream can
stop at any point and go on later, and a row counts however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.functions import parse_click_time
from adsift.operators.clicks import CONTEXTUAL
from adsift.workspace import Landing

HOUR_MICROS = 3_600_000_000
SUMS_SCHEMA = "hour timestamp, examples bigint, clicks bigint, expected_clicks double"


def _totals(rows: DataFrame, examples: str, clicks: str, expected: str) -> DataFrame:
    return rows.groupBy("hour").agg(
        F.sum(examples).cast("bigint").alias("examples"),
        F.sum(clicks).cast("bigint").alias("clicks"),
        F.sum(expected).alias("expected_clicks"),
    )


def hourly_sums(examples: DataFrame, searches: DataFrame) -> DataFrame:
    """``hour, examples, clicks, expected_clicks`` of contextual rows with a label and a historical rate.

    Rows whose search is missing or has no readable time share the NULL hour.
    """
    usable = examples.filter((F.col("objectType") == CONTEXTUAL) & F.col("isClick").isNotNull() & F.col("histctr").isNotNull())
    micros = F.unix_micros(parse_click_time("search_date"))
    hours = searches.select(F.col("search_id").alias("searchID"), F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS))).alias("hour"))
    return _totals(usable.join(hours, "searchID", "left").withColumn("one", F.lit(1)), "one", "isClick", "histctr")


def follow_click_rates(stream: DataFrame, searches: DataFrame, run_dir: str) -> DataFrame:
    """Take in all rows of ``stream`` that ``run_dir`` has not seen yet; return the totals by hour."""
    landing = Landing(searches.sparkSession, f"{run_dir}/sums")

    def land(rows: DataFrame, batch: int) -> None:
        if batch in landing.folders():  # landed before a stop, and now replayed
            return
        folder = landing.new_folder()
        hourly_sums(rows, searches).write.parquet(f"{folder}/hours")
        landing.record(batch, folder)

    query = stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return _totals(landing.read("hours", SUMS_SCHEMA), "examples", "clicks", "expected_clicks")
