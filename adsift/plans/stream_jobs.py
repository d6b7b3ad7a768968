"""Jobs that ingest ``train_sample`` in pages and stream the pages through the
online regression.

``run_dir`` holds a run's landed pages, cursors, stream checkpoint and outputs.
Given the folder of an earlier run, a job goes on where that run stopped.
Without one it starts afresh under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsift.functions import parse_click_time
from adsift.operators.clicks import contextual_impressions
from adsift.operators.history import contact_events
from adsift.plans import clicks, sql_text
from adsift.sources import ingest
from adsift.sources import tables as tb
from adsift.streaming import click_rates, contacts, earlier_contacts, online
from adsift.workspace import Landing, fresh_dir

PAGE_SIZE = 100


def _ingested(spark: SparkSession, base_dir: str, run_dir: str) -> Landing:
    landing = Landing(spark, f"{run_dir}/pages")
    ingest.ingest_pages(tb.read_table(spark, base_dir, "train_sample"), landing, PAGE_SIZE)
    return landing


def train_sample_ingest(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Contextual training rows with the page of 100 in which each landed."""
    return ingest.landed_rows(_ingested(spark, base_dir, run_dir or fresh_dir(spark, "train-sample-ingest")))


def example_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Landed rows as labeled four-feature examples; incomplete rows are set aside."""
    run_dir = run_dir or fresh_dir(spark, "example-stream")
    results = online.stream_examples(_ingested(spark, base_dir, run_dir), f"{run_dir}/examples")
    return results.read("examples", online.EXAMPLE_SCHEMA)


def _regression(spark: SparkSession, base_dir: str, run_dir: str | None) -> Landing:
    run_dir = run_dir or fresh_dir(spark, "online-regression")
    return online.stream_regression(_ingested(spark, base_dir, run_dir), f"{run_dir}/regression")


def online_regression(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Least-squares weights after each page, and the scale of the features they apply to."""
    return _regression(spark, base_dir, run_dir).read("weights", online.WEIGHT_SCHEMA)


def online_predictions(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Label and prediction of each example, by the weights just updated on its page."""
    return _regression(spark, base_dir, run_dir).read("predictions", online.PREDICTION_SCHEMA)


def click_rate_monitor(spark: SparkSession, base_dir: str, run_dir: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Examples, clicks and expected clicks per hour of search time, to see where historical rates stop holding."""
    stream = spark.readStream.schema(tb.SCHEMAS["train_sample"]).option("maxFilesPerTrigger", files_per_batch)
    return click_rates.follow_click_rates(
        # Spark streams a table that is one file, not a folder, only if its path is a pattern.
        stream.parquet(tb.table_path(base_dir, "{train_sample}")),
        tb.read_table(spark, base_dir, "searches"),
        run_dir or fresh_dir(spark, "click-rates"),
    )


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    # As above, the path is a pattern so that a table of one file can be streamed.
    return spark.readStream.schema(tb.SCHEMAS[name]).parquet(tb.table_path(base_dir, f"{{{name}}}"))


def contact_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Distinct timed contacts, taken in as streams of visits and phone requests."""
    logs = [_stream(spark, base_dir, name) for name in ("visits", "phone_requests")]
    return contacts.follow_contacts(*logs, run_dir or fresh_dir(spark, "contacts"))


def prior_contact_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Earlier visits and phone requests of each contextual ad shown to a known user, while all three logs grow.

    Impressions get their user and time from the searches stored so far.  Those without either are left out.
    """
    searches = tb.read_table(spark, base_dir, "searches").select("search_id", "user_id", parse_click_time("search_date").alias("ts"))
    users = tb.read_table(spark, base_dir, "users").select("user_id").distinct()
    shown = contextual_impressions(_stream(spark, base_dir, "impressions")).select("search_id", "ad_id")
    shown = shown.join(searches.join(users, "user_id"), "search_id")
    events = contact_events(_stream(spark, base_dir, "visits"), _stream(spark, base_dir, "phone_requests"))
    return earlier_contacts.follow_earlier_contacts(shown, events, run_dir or fresh_dir(spark, "prior-contacts"))


# ----------------------------------------------------------- reference SQL

TRAIN_SAMPLE_INGEST_SQL = """
SELECT id, isClick, searchID, adID, position, histctr,
       CAST((row_number() OVER (ORDER BY id) - 1) // 100 + 1 AS INTEGER) AS page
FROM train_sample WHERE objectType = 3
"""

EXAMPLE_STREAM_SQL = f"""
SELECT page AS batch, CAST(isClick AS DOUBLE) AS label,
       [CAST(searchID AS DOUBLE), CAST(adID AS DOUBLE), CAST(position AS DOUBLE), histctr] AS features
FROM ({TRAIN_SAMPLE_INGEST_SQL})
WHERE isClick IS NOT NULL AND searchID IS NOT NULL AND adID IS NOT NULL AND position IS NOT NULL AND histctr IS NOT NULL
"""

CLICK_RATE_MONITOR_SQL = f"""
SELECT date_trunc('hour', s.ts) AS hour, count(*) AS examples, CAST(sum(t.isClick) AS BIGINT) AS clicks, sum(t.histctr) AS expected_clicks
FROM train_sample t LEFT JOIN (SELECT search_id, {sql_text.click_time('search_date')} AS ts FROM searches) s ON s.search_id = t.searchID
WHERE t.objectType = 3 AND t.isClick IS NOT NULL AND t.histctr IS NOT NULL GROUP BY 1
"""

CONTACT_STREAM_SQL = f"""
SELECT DISTINCT kind, user_id, ad_id, ts FROM (
  SELECT 'visit' AS kind, user_id, ad_id, {sql_text.click_time('view_date')} AS ts FROM visits
  UNION ALL SELECT 'phone', user_id, ad_id, {sql_text.click_time('phone_request_date')} FROM phone_requests)
WHERE ts IS NOT NULL
"""

PRIOR_CONTACT_STREAM_SQL = f"""
SELECT v.search_id, v.ad_id, v.prior_visits, p.prior_phone_requests
FROM ({clicks.PRIOR_VISITS_SQL}) v
JOIN ({clicks.PRIOR_PHONE_REQUESTS_SQL}) p ON p.search_id = v.search_id AND p.ad_id = v.ad_id
JOIN searches s ON s.search_id = v.search_id
WHERE {sql_text.click_time('s.search_date')} IS NOT NULL AND s.user_id IN (SELECT user_id FROM users)
"""
