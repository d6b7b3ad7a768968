"""Event histories: deduplicated contacts and counts of strictly earlier events.

The central operator, :func:`count_earlier`, answers "how many events with the
same key happened strictly before this point in time" for many points at once.
A direct inequality join is quadratic inside a busy key, and a single running
window per key sends a hot key (one user or ad can hold a large share of all
events) to one task.  Instead time is cut into fixed buckets:

1. inside each (key, bucket), a running window gives the earlier events of the
   same bucket;
2. per-(key, bucket) totals, summed over a key's earlier *buckets* (a key has at
   most span / bucket rows here, whatever its event count), give everything
   before the point's bucket.

Points keep their own columns on the way, so they are shuffled once and need no
join back.  Most users never contact most ads that they are shown: the jobs on
contacts first leave out points and events whose keys never meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsift.functions import parse_click_time
from adsift.workspace import fresh_dir, materialize, stored

DEFAULT_BUCKET_SECONDS = 3600


def count_earlier(
    points: DataFrame,
    events: DataFrame,
    keys: list[str],
    values: dict[str, Column] | None = None,
    time_col: str = "ts",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add, to every point row, sums of event values strictly earlier than it.

    ``points`` and ``events`` both carry the ``keys`` columns and a timestamp
    ``time_col``.  ``values`` maps each output column to an expression over
    ``events`` (default: one column ``earlier`` counting events).  Points with a
    NULL key or time get 0; events with a NULL time never count.  Every point
    row is returned once, with all of its own columns.
    """
    values = values or {"earlier": F.lit(1)}
    time = F.unix_micros(F.col(time_col).cast("timestamp"))
    bucket = F.floor(time / (bucket_seconds * 1_000_000))
    placed = F.col(time_col).isNotNull()
    for k in keys:
        placed = placed & F.col(k).isNotNull()

    # No event precedes a point without a key or time; such points spread by their contents.
    asked = points.select("*", time.alias("_t"), F.when(placed, bucket).otherwise(F.xxhash64(*points.columns)).alias("_b"), F.lit(True).alias("_asked"))
    told = events.filter(placed).select(*keys, time.alias("_t"), bucket.alias("_b"), *[v.cast("long").alias(f"_of_{n}") for n, v in values.items()])
    told = told.filter(reduce(Column.__or__, [F.col(f"_of_{n}") != 0 for n in values]))

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    moments = asked.unionByName(told, allowMissingColumns=True)
    staged = moments.select(*points.columns, "_b", "_asked", *[F.sum(f"_of_{n}").over(in_bucket).alias(f"_in_{n}") for n in values]).filter("_asked")

    buckets = points.filter(placed).select(*keys, bucket.alias("_b")).unionByName(told.drop("_t"), allowMissingColumns=True)
    bucket_sums = buckets.groupBy(*keys, "_b").agg(*[F.sum(f"_of_{n}").alias(n) for n in values])
    by_bucket = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before_bucket = bucket_sums.select(*keys, "_b", *[F.sum(n).over(by_bucket).alias(f"_pre_{n}") for n in values])
    before_bucket = before_bucket.filter(reduce(Column.__or__, [F.col(f"_pre_{n}") != 0 for n in values]))
    return staged.join(before_bucket, [*keys, "_b"], "left").select(
        *points.columns, *[(F.coalesce(f"_in_{n}", F.lit(0)) + F.coalesce(f"_pre_{n}", F.lit(0))).cast("long").alias(n) for n in values]
    )


def latest_until(
    points: DataFrame, events: DataFrame, keys: list[str], value: Column, name: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Add, to every point row, ``name``: the latest event of its keys at or before its time ``ts``.

    ``name`` is ``struct(ts, value)``.  Among events of one time, the smallest
    ``value`` counts.  Points with a NULL key or time, or without such an event, get NULL.
    Time is cut into buckets as in :func:`count_earlier`, so a hot key spreads over many tasks.
    """
    at = [*keys, "_t"]
    time = F.unix_micros("ts")
    told = events.filter(F.col("ts").isNotNull()).select(*keys, time.alias("_t"), F.lit(False).alias("_asked"), value.alias("_value"))
    asked = points.filter(F.col("ts").isNotNull()).select(*keys, time.alias("_t"), F.lit(True).alias("_asked"))
    moments = told.unionByName(asked, allowMissingColumns=True).groupBy(*at).agg(F.max("_asked").alias("_asked"), F.min("_value").alias("_value"))
    event = F.when(F.col("_value").isNotNull(), F.struct(F.timestamp_micros("_t").alias("ts"), F.col("_value").alias("value")))
    moments = moments.select(*at, "_asked", event.alias("_event"), F.floor(F.col("_t") / (bucket_seconds * 1_000_000)).alias("_b"))

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    staged = moments.withColumn("_in", F.last("_event", ignorenulls=True).over(in_bucket))
    by_bucket = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bucket_last = staged.groupBy(*keys, "_b").agg(F.max("_in").alias("_last"))
    before = bucket_last.select(*keys, "_b", F.last("_last", ignorenulls=True).over(by_bucket).alias("_pre"))
    found = staged.filter("_asked").join(before, [*keys, "_b"]).select(*at, F.coalesce("_in", "_pre").alias(name))
    return points.withColumn("_t", time).join(found, at, "left").select(*points.columns, name)


def contact_events(visits: DataFrame, phone_requests: DataFrame) -> DataFrame:
    """``kind, user_id, ip_id, ad_id, ts`` for every visit and phone-request row."""
    return visits.select(
        F.lit("visit").alias("kind"), "user_id", "ip_id", "ad_id", parse_click_time("view_date").alias("ts")
    ).unionByName(
        phone_requests.select(
            F.lit("phone").alias("kind"),
            "user_id",
            "ip_id",
            "ad_id",
            parse_click_time("phone_request_date").alias("ts"),
        )
    )


def contact_history(events: DataFrame) -> DataFrame:
    """Distinct (kind, user_id, ad_id, ts) events; the IP is ignored.

    Times are compared exactly (minutes and fractions included).  Rows are dealt
    by user and ad, so a busy user's events still spread over many reducers, and
    joins on both need no further shuffle.
    """
    return events.select("kind", "user_id", "ad_id", "ts").repartition("user_id", "ad_id").distinct()


def user_contacts(users: DataFrame, history: DataFrame) -> DataFrame:
    """One row per user with the distinct (ad_id, ts) visit and phone histories.

    This is the nested view of the contact table: a user's whole history is
    one array value, sorted by ad and time (a NULL time first).  Jobs that only need counts use the flat table instead.
    """
    per_user = history.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind") == "visit", F.struct("ad_id", "ts")))).alias("visits"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "phone", F.struct("ad_id", "ts")))).alias("phones"),
    )
    empty = F.array().cast("array<struct<ad_id:bigint,ts:timestamp>>")
    return users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("visits", empty).alias("visits"),
        F.coalesce("phones", empty).alias("phones"),
    )


def prior_contacts(
    pairs: DataFrame,
    searches: DataFrame,
    known_users: DataFrame,
    events: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    found_only: bool = False,
) -> DataFrame:
    """``search_id, ad_id, prior_visits, prior_phone_requests`` per (search, ad) pair.

    ``searches`` carries ``search_id, user_id, search_ts``; ``known_users`` the
    user ids contacts may reach a search through.  A count covers the distinct
    events of the search's user on the pair's ad with a time strictly before
    the search; a missing search, time or user, or an unknown user, gives 0.
    ``found_only`` leaves out pairs whose user never contacted the ad.

    Most contacts concern ads that the user was never shown in a search.  One hash
    aggregate over the ids alone finds the users and ads that meet; only their searches and
    contacts are then sorted by time.
    """
    spark, both = pairs.sparkSession, ["user_id", "ad_id"]
    placed = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    timed = searches.select("search_id", "user_id", F.col("search_ts").alias("ts")).filter(placed)
    shown = stored(pairs.select("search_id", "ad_id").join(timed, "search_id"), fresh_dir(spark, "shown-ads"))
    sides = shown.select(*both, F.lit(1).alias("side")).unionByName(events.select(*both, F.lit(2).alias("side")))
    met = sides.groupBy(*both).agg(F.bit_or("side").alias("sides")).filter("sides = 3").select(*both)
    met = stored(met.join(known_users.select("user_id"), "user_id", "left_semi"), fresh_dir(spark, "met-ads"))
    contacts = events.filter(F.col("ts").isNotNull()).select("kind", *both, "ts").join(met, both).distinct()
    counted = count_earlier(
        materialize(shown.join(met, both)),
        materialize(contacts),
        both,
        {
            "prior_visits": F.when(F.col("kind") == "visit", 1).otherwise(0),
            "prior_phone_requests": F.when(F.col("kind") == "phone", 1).otherwise(0),
        },
        bucket_seconds=bucket_seconds,
    ).select("search_id", "ad_id", "prior_visits", "prior_phone_requests")
    if found_only:
        return counted
    return pairs.select("search_id", "ad_id").join(counted, ["search_id", "ad_id"], "left").select(
        "search_id", "ad_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("prior_visits", "prior_phone_requests")]
    )


def prior_ad_clicks(
    labeled: DataFrame, searches: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """``search_id, ad_id, prior_clicks``: clicks the ad got in strictly earlier searches.

    ``labeled`` holds contextual labeled impressions; each is timed by its
    search.  Pairs whose search has no time get no row, and such rows never
    count.  Repeated impression rows count each time.
    """
    timed = labeled.select("search_id", "ad_id", "is_click").join(
        searches.select("search_id", F.col("search_ts").alias("ts")).filter(F.col("ts").isNotNull()),
        "search_id",
    )
    points = timed.select("search_id", "ad_id", "ts").distinct()
    counted = count_earlier(points, timed, ["ad_id"], {"prior_clicks": F.col("is_click")}, bucket_seconds=bucket_seconds)
    return counted.select("search_id", "ad_id", "prior_clicks")


def contact_attribution(history: DataFrame, searches: DataFrame, impressions: DataFrame) -> DataFrame:
    """Each contact with the user's latest search, up to the contact's time, that showed the ad.

    ``searches`` carries ``search_id, user_id, search_ts``.  Among searches of one time the
    smallest ``search_id`` counts; ``position`` is the ad's smallest position in it.
    """
    # Only searches of users with contacts, and ads with contacts, can match.
    timed = searches.filter(F.col("search_ts").isNotNull()).join(history.select("user_id").distinct(), "user_id", "left_semi")
    impressions = impressions.join(history.select("ad_id").distinct(), "ad_id", "left_semi")
    shown = impressions.select("search_id", "ad_id", "position").join(timed, "search_id").withColumnRenamed("search_ts", "ts")
    # A missing position sorts behind all others of the same search.
    search = F.struct("search_id", F.col("position").isNull().alias("unplaced"), "position")
    both = ["user_id", "ad_id"]
    shown_keys = shown.select(*both).distinct()
    met = history.join(shown_keys, both, "left_semi")
    found = latest_until(met, shown.join(history.select(*both).distinct(), both, "left_semi"), both, search, "shown").select(
        "kind",
        "user_id",
        "ad_id",
        "ts",
        F.col("shown.value.search_id").alias("search_id"),
        F.col("shown.ts").alias("search_ts"),
        F.col("shown.value.position").alias("position"),
    )
    # The other contacts were never preceded by the ad.
    return found.unionByName(history.join(shown_keys, both, "left_anti"), allowMissingColumns=True)
