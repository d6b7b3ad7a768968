"""Every ad's daily and running counts of impressions, clicks and contacts, kept up to date by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import parse_click_time, utc_date
from adsift.operators import history as hist
from adsift.plans import sql_text
from adsift.sources import tables as tb
from adsift.sources.dated import DatedTables
from adsift.workspace import fresh_dir, materialize

COUNTS = ["impressions", "clicks", "visits", "phone_requests"]
_TOTALS = [f"{c}_to_date" for c in COUNTS]
_SCHEMA = ", ".join(["ad_id bigint", "day date", *[f"{c} bigint" for c in [*COUNTS, *_TOTALS]]])


def daily_counts(impressions: DataFrame, searches: DataFrame, visits: DataFrame, phone_requests: DataFrame) -> DataFrame:
    """``ad_id, day`` and the day's counts of each ad with an event on it.

    An impression happens at its search's time.  Repeated impressions count each time, a contact repeated from another
    address once.  Events without a time are left out.
    """
    timed = searches.select("search_id", parse_click_time("search_date").alias("ts")).filter("ts IS NOT NULL")
    # Counted per search and ad first, so that a hot ad's rows shrink before they are shuffled by ad.
    shown = impressions.groupBy("search_id", "ad_id").agg(F.count(F.lit(1)).alias("impressions"), F.coalesce(F.sum("is_click"), F.lit(0)).alias("clicks"))
    shown = shown.join(timed, "search_id").select("ad_id", "ts", "impressions", "clicks")
    contacts = hist.contact_history(hist.contact_events(visits, phone_requests)).filter("ts IS NOT NULL")
    contacts = contacts.select("ad_id", "ts", (F.col("kind") == "visit").cast("long").alias("visits"), (F.col("kind") == "phone").cast("long").alias("phone_requests"))
    events = shown.unionByName(contacts, allowMissingColumns=True).withColumn("day", utc_date("ts"))
    return events.groupBy("ad_id", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS])


class AdHistory:
    """Running counts per ad.  Each day's part holds all ads seen so far, so the next day needs only that part and its own events."""

    def __init__(self, spark: SparkSession, root: str):
        self.days = DatedTables(spark, root)

    def take_in(self, day: str, counts: DataFrame) -> None:
        """Add ``day`` with its ``counts`` (``ad_id`` and :data:`COUNTS`), or replace it.

        Days after it are then added up anew from their stored counts; their events are not read again.
        """
        later = [d for d in self.days.folders if d > day]
        self._add(day, counts)
        for other in later:
            self._add(other, self.days.read("ads", _SCHEMA, [other]).select("ad_id", *COUNTS))

    def _add(self, day: str, counts: DataFrame) -> None:
        before = [d for d in self.days.folders if d < day][-1:]
        totals = self.days.read("ads", _SCHEMA, before).select("ad_id", *_TOTALS)
        both = totals.join(counts, "ad_id", "full")
        today = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS]
        sums = [(F.coalesce(t, F.lit(0)) + F.coalesce(c, F.lit(0))).cast("long").alias(t) for c, t in zip(COUNTS, _TOTALS)]
        self.days.take_in(day, {"ads": both.select("ad_id", F.lit(day).cast("date").alias("day"), *today, *sums)})

    def table(self) -> DataFrame:
        """``ad_id, day``, the day's counts and those up to it, for days on which the ad had an event."""
        return self.days.read("ads", _SCHEMA).filter(" + ".join(COUNTS) + " > 0")


def ad_daily_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of every ad, taking in the logs one day at a time."""
    logs = [tb.read_table(spark, base_dir, n) for n in ("impressions", "searches", "visits", "phone_requests")]
    counts = materialize(daily_counts(*logs))
    history = AdHistory(spark, fresh_dir(spark, "ad-history"))
    for row in counts.select("day").distinct().orderBy("day").collect():
        history.take_in(str(row["day"]), counts.filter(F.col("day") == row["day"]).drop("day"))
    return history.table()


# ----------------------------------------------------------- reference SQL

AD_DAILY_HISTORY_SQL = f"""
WITH timed AS (SELECT search_id, {sql_text.click_time('search_date')} AS ts FROM searches),
contacts AS (
  SELECT DISTINCT 'visit' AS kind, user_id, ad_id, {sql_text.click_time('view_date')} AS ts FROM visits
  UNION ALL
  SELECT DISTINCT 'phone', user_id, ad_id, {sql_text.click_time('phone_request_date')} FROM phone_requests
), events AS (
  SELECT ad_id, ts, 1 AS impressions, coalesce(is_click, 0) AS clicks, 0 AS visits, 0 AS phone_requests
  FROM impressions JOIN timed USING (search_id)
  UNION ALL
  SELECT ad_id, ts, 0, 0, (kind = 'visit')::INT, (kind = 'phone')::INT FROM contacts
), days AS (
  SELECT ad_id, ts::DATE AS day, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
         sum(visits)::BIGINT AS visits, sum(phone_requests)::BIGINT AS phone_requests
  FROM events WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(impressions) OVER w AS BIGINT) AS impressions_to_date, CAST(sum(clicks) OVER w AS BIGINT) AS clicks_to_date,
       CAST(sum(visits) OVER w AS BIGINT) AS visits_to_date, CAST(sum(phone_requests) OVER w AS BIGINT) AS phone_requests_to_date
FROM days WINDOW w AS (PARTITION BY ad_id ORDER BY day)
"""
