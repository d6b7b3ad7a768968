"""Earlier contacts of each shown ad, kept up to date while impressions and contacts arrive.

For a shown ad, a count covers the user's distinct visits to it, or phone requests for it, before the search.
Each micro-batch lands once, under its number, with what later ones need to know:

* ``settled``: for each (user, ad), how many contacts lie behind the watermark, where nothing can arrive any more;
* ``waiting``: the contacts and searches after the watermark, which may still meet newcomers.

A pair is written as soon as it is shown, and again when its user and ad get another row.  Counts never fall, so the
largest ones written are the latest: readers need no version.  A batch counts all its pairs together, by joins and
windows that spread busy users and ads, so its time depends on its rows and not on how many pairs they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.operators.history import count_earlier
from adsift.streaming.contacts import DELAY
from adsift.workspace import Landing, materialize

COUNT_SCHEMA = "search_id bigint, ad_id bigint, prior_visits bigint, prior_phone_requests bigint"
WAITING_SCHEMA = "kind string, user_id bigint, ad_id bigint, search_id bigint, ts timestamp"
SETTLED_SCHEMA = "user_id bigint, ad_id bigint, old_visits bigint, old_phones bigint"
PAIR = ["user_id", "ad_id"]


def arriving_events(shown: DataFrame, contacts: DataFrame) -> DataFrame:
    """Searches and contacts as one stream of ``kind, user_id, ad_id, search_id, ts``; rows without a user, ad or time are left out."""
    events = shown.select(F.lit("search").alias("kind"), *PAIR, "search_id", "ts").unionByName(
        contacts.select("kind", *PAIR, F.lit(None).cast("bigint").alias("search_id"), "ts")
    )
    return events.filter("user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL")


def _of_kind(kind: str, name: str):
    return F.sum((F.col("kind") == kind).cast("long")).alias(name)


def take_in(landing: Landing, batch: int, events: DataFrame, delay: str = DELAY) -> None:
    """Land the counts that ``events`` add or may have raised, and the state after them."""
    folders = landing.folders()
    if batch in folders:  # landed before a stop, and now replayed
        return
    spark, events = landing.spark, events.select("kind", *PAIR, "search_id", "ts")
    last = folders[max(folders)] if folders else None
    if last:
        watermark = spark.read.parquet(f"{last}/watermark").first()["ts"]
        waiting, settled = (spark.read.schema(s).parquet(f"{last}/{n}") for n, s in (("waiting", WAITING_SCHEMA), ("settled", SETTLED_SCHEMA)))
        # Rows at or before the watermark are final: any that still arrive are left out.
        events = materialize(events.filter(F.col("ts") > F.lit(watermark)))
        rows = materialize(events.unionByName(waiting).distinct())
        touched = rows.join(events.select(*PAIR).distinct(), PAIR, "left_semi")
    else:
        watermark, settled = None, spark.createDataFrame([], SETTLED_SCHEMA)
        rows = touched = materialize(events.distinct())

    contacts = {"prior_visits": (F.col("kind") == "visit").cast("long"), "prior_phone_requests": (F.col("kind") == "phone").cast("long")}
    counted = count_earlier(touched.filter("kind = 'search'"), touched.filter("kind <> 'search'"), PAIR, contacts)
    older = [(F.col(c) + F.coalesce(old, F.lit(0))).alias(c) for c, old in zip(contacts, ("old_visits", "old_phones"))]
    counts = counted.join(settled, PAIR, "left").select("search_id", "ad_id", *older)

    latest = rows.agg((F.max("ts") - F.expr(f"INTERVAL {delay}")).alias("ts")).first()["ts"]
    watermark = max((t for t in (latest, watermark) if t is not None), default=None)
    if watermark is None:  # no row has arrived yet
        return
    passed = F.col("ts") <= F.lit(watermark)
    newly = rows.filter(passed & (F.col("kind") != "search")).groupBy(*PAIR).agg(_of_kind("visit", "old_visits"), _of_kind("phone", "old_phones"))
    folder = landing.new_folder()
    counts.write.parquet(f"{folder}/counts")
    rows.filter(~passed).write.parquet(f"{folder}/waiting")
    settled.unionByName(newly).groupBy(*PAIR).agg(*[F.sum(c).alias(c) for c in ("old_visits", "old_phones")]).write.parquet(f"{folder}/settled")
    spark.createDataFrame([(watermark,)], "ts timestamp").coalesce(1).write.parquet(f"{folder}/watermark")
    landing.record(batch, folder)


def follow_earlier_contacts(shown: DataFrame, contacts: DataFrame, run_dir: str, delay: str = DELAY) -> DataFrame:
    """``search_id, ad_id, prior_visits, prior_phone_requests`` of all pairs so far, once ``run_dir`` has taken in what the streams have.

    The stream ``shown`` has ``search_id, ad_id, user_id, ts`` and ``contacts`` has ``kind, user_id, ad_id, ts``, where
    ``kind`` is visit or phone.  Rows without a user, ad or time are left out, as are those that come later than ``delay``.
    """
    landing = Landing(shown.sparkSession, f"{run_dir}/state")
    writer = arriving_events(shown, contacts).writeStream.foreachBatch(lambda rows, batch: take_in(landing, batch, rows, delay))
    writer.option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    counts = landing.read("counts", COUNT_SCHEMA)
    return counts.groupBy("search_id", "ad_id").agg(
        F.max("prior_visits").alias("prior_visits"), F.max("prior_phone_requests").alias("prior_phone_requests")
    )
