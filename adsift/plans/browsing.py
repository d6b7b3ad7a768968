"""What users do between searching for an ad and contacting its seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import parse_click_time
from adsift.operators import history as hist
from adsift.operators.sessions import sessions
from adsift.plans import sql_text
from adsift.sources import tables as tb

KINDS = ["searches", "visits", "phone_requests"]


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's searches, ad visits and phone requests in sessions, which end after 30 minutes without any.

    A contact repeated from another address counts once.
    """
    logs = {n: tb.read_table(spark, base_dir, n) for n in KINDS}
    searches = logs["searches"].select("user_id", parse_click_time("search_date").alias("ts"), F.lit("searches").alias("kind"))
    contacts = hist.contact_history(hist.contact_events(logs["visits"], logs["phone_requests"]))
    kind = F.when(F.col("kind") == "visit", "visits").otherwise("phone_requests")
    events = searches.unionByName(contacts.select("user_id", "ts", kind.alias("kind")))
    return sessions(events.select("user_id", "ts", *[(F.col("kind") == k).cast("long").alias(k) for k in KINDS]), KINDS)


# ----------------------------------------------------------- reference SQL

USER_SESSIONS_SQL = f"""
WITH events AS (
  SELECT user_id, {sql_text.click_time('search_date')} AS ts, 1 AS searches, 0 AS visits, 0 AS phone_requests FROM searches
  UNION ALL
  SELECT user_id, ts, 0, 1, 0 FROM (SELECT DISTINCT user_id, ad_id, {sql_text.click_time('view_date')} AS ts FROM visits)
  UNION ALL
  SELECT user_id, ts, 0, 0, 1 FROM (SELECT DISTINCT user_id, ad_id, {sql_text.click_time('phone_request_date')} AS ts FROM phone_requests)
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, sum(searches)::BIGINT AS searches,
       sum(visits)::BIGINT AS visits, sum(phone_requests)::BIGINT AS phone_requests
FROM numbered GROUP BY user_id, n
"""
