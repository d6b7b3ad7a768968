"""The click feature table, kept up to date as logs arrive.

Most of an example's 54 slots never change once its search is over.  They are stored when its part of the logs is taken
in.  The other slots come from sums over all logs: clicks per ad, and the term counts behind the chi-square scores.
These sums are stored for each part and merged when the table is read, as parts of a sum add up.  Contacts before a part
are known by one running count for each user and ad.  So no log is read twice: a new part reads its own rows and the
running counts, and the table reads stored examples.

Parts are cut by time.  Searches without a time, and impressions without a search, can come with any part.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import parse_click_time, utc_date
from adsift.operators import chi_square as chi
from adsift.operators import clicks as ck
from adsift.operators import history as hist
from adsift.operators.ranking import top_terms
from adsift.plans import click_features as cf
from adsift.sources import tables as tb
from adsift.sources.dated import DatedTables
from adsift.workspace import fresh_dir, materialize

_SCORES = [f"{kind}_score_{stat}" for kind in ("key", "query", "title") for stat in ("mean", "min", "max")]
CHANGING = {"ad_clicks", *_SCORES, "ad_cat_price", "search_cat_price", "ad_cat_higher"}
CONTACTS = ["prior_visits", "prior_phone_requests"]
_COUNTS_SCHEMA = "term string, label string, a bigint, as_label bigint"
_CONTACTS_SCHEMA = "user_id bigint, ad_id bigint, prior_visits bigint, prior_phone_requests bigint"
RECENT_DAYS = 2


class ClickFeatures:
    """Examples and sums of all parts taken in so far, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.parts = DatedTables(spark, root)

    def take_in(self, date: str, t: cf.ClickTables) -> None:
        """Add the logs of ``date``: ``t`` with only its impressions, searches, visits and phone requests.

        Dates come in ascending order; the last one can be taken in again.  Catalogue tables are as of now.
        """
        before = [d for d in self.parts.folders if d < date][-1:]
        contacts = self.parts.read("contacts", _CONTACTS_SCHEMA, before)
        imps = ck.labeled_contextual(t.impressions).select("search_id", "ad_id", "position", "hist_ctr", "is_click")
        # Each use of the searches and contacts needs a few columns: reading these again is less work than storing all.
        loaded = tb.load_searches(t.searches, 0).rows
        searches = cf.search_side(t).drop("search_cat_price", "search_ts")
        events = hist.contact_events(t.visits, t.phone_requests)
        history = hist.contact_history(events).filter("ts IS NOT NULL")

        timed = loaded.select("search_id", "user_id", "search_ts")
        pairs = imps.select("search_id", "ad_id").distinct()
        now = hist.prior_contacts(pairs, timed, t.users, events, found_only=True)
        known = timed.filter("search_ts IS NOT NULL").join(t.users.select("user_id").distinct(), "user_id", "left_semi")
        earlier = pairs.join(known, "search_id").join(contacts, ["user_id", "ad_id"]).select("search_id", "ad_id", *[F.col(c).alias(f"_{c}") for c in CONTACTS])
        counted = now.join(earlier, ["search_id", "ad_id"], "full").select(
            "search_id", "ad_id", *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in CONTACTS]
        )
        # Each join shuffles what the rows carry by then, so the widest table comes last.
        rows = imps.join(counted, ["search_id", "ad_id"], "left").join(cf.ad_side(t).drop("ad_cat_price"), "ad_id", "left")
        rows = cf.with_text_pairs(cf.with_dimensions(rows.join(searches, "search_id", "left"), t))
        stable = [n for n in cf.FEATURE_NAMES if n not in CHANGING and n not in ("search_id", "ad_id", "position")]

        new = history.groupBy("user_id", "ad_id").agg(*[F.sum((F.col("kind") == kind).cast("long")).alias(c) for c, kind in zip(CONTACTS, ("visit", "phone"))])
        docs = materialize(ck.labeled_searches(t.impressions, t.searches))
        self.parts.take_in(
            date,
            {
                "examples": rows.select("search_id", "ad_id", "position", "is_click", *stable),
                "searches": loaded.join(imps.select("search_id").distinct(), "search_id", "left_semi").select("search_id", "query_terms", F.col("param_keys").alias("search_keys")),
                "clicks": ck.ad_click_totals(t.impressions),
                "contacts": contacts.unionByName(new).groupBy("user_id", "ad_id").agg(*[F.sum(c).alias(c) for c in CONTACTS]),
                "queries": chi.merge_counts(chi.element_counts(chi.corpus(docs, "is_click", "query_terms", "weight"))),
                "keys": chi.merge_counts(chi.element_counts(chi.corpus(docs, "is_click", "param_keys", "weight"))),
                "titles": chi.merge_counts(chi.element_counts(ck.title_token_corpus(t.impressions, t.ads))),
            },
        )

    def scores(self) -> cf.TermScores:
        """Chi-square scores over all parts, from their merged counts."""
        return cf.TermScores(*[chi.scores_from_counts(chi.merge_counts(self.parts.read(n, _COUNTS_SCHEMA))) for n in ("keys", "queries", "titles")])

    def table(self, ads: DataFrame, top_k: int = cf.TOP_K) -> DataFrame:
        """The examples of all parts with their 54 slots, as :func:`click_features.click_feature_table` gives them over all logs."""
        scores = self.scores()
        examples = self._read("examples")
        searches = self._read("searches").dropDuplicates(["search_id"])
        titles = ads.select("ad_id", "title")
        clicks = self.parts.read("clicks", "ad_id bigint, clicks bigint").groupBy("ad_id").agg(F.sum("clicks").alias("ad_clicks"))
        prices = ck.category_avg_price(ads).filter("category_id IS NOT NULL")
        per_search = ck.scored_tokens_stats(searches, "search_id", F.col("query_terms"), top_terms(scores.queries, top_k), "query_score", True)
        per_search = per_search.join(ck.key_score_stats(searches, "search_keys", scores.keys), "search_id", "left")
        per_ad = ck.scored_tokens_stats(titles, "ad_id", F.split("title", " ", -1), top_terms(scores.titles, top_k), "title_score", False)
        per_ad = per_ad.join(clicks, "ad_id", "left")
        rows = examples.join(per_search, "search_id", "left").join(per_ad, "ad_id", "left")
        for side in ("ad", "search"):
            price = prices.select(F.col("category_id").alias(f"{side}_category_id"), F.col("avg_price").alias(f"{side}_cat_price"))
            rows = rows.join(price, f"{side}_category_id", "left")
        return cf.examples(rows)

    def _read(self, name: str) -> DataFrame:
        return self.parts.spark.read.parquet(*[f"{folder}/{name}" for folder in self.parts.folders.values()])


def _between(t: cf.ClickTables, first: str | None, end: str | None) -> cf.ClickTables:
    """The logs of the days from ``first`` to before ``end``; those without a day come with the earliest."""

    def during(rows: DataFrame, time: str) -> DataFrame:
        day = utc_date(parse_click_time(time))
        kept = F.lit(True) if end is None else F.coalesce(day < F.lit(end).cast("date"), F.lit(True))
        return rows.filter(kept if first is None else kept & (day >= F.lit(first).cast("date")))

    searches = during(t.searches, "search_date")
    # An impression belongs to the day of its search; without one, to the earliest part.
    if first is None:
        later = t.searches.select("search_id").join(searches.select("search_id"), "search_id", "left_anti")
        impressions = t.impressions.join(later, "search_id", "left_anti")
    else:
        impressions = t.impressions.join(searches.select("search_id"), "search_id", "left_semi")
    return replace(t, searches=searches, impressions=impressions, visits=during(t.visits, "view_date"), phone_requests=during(t.phone_requests, "phone_request_date"))


def click_features_by_day(spark: SparkSession, base_dir: str, recent_days: int = RECENT_DAYS) -> DataFrame:
    """The click feature table, built from all but the last days at once and then from each of those in turn."""
    t = cf.ClickTables.read(spark, base_dir)
    days = t.searches.select(utc_date(parse_click_time("search_date")).alias("day")).filter("day IS NOT NULL").distinct()
    starts = [str(r["day"]) for r in days.orderBy(F.desc("day")).limit(recent_days).collect()][::-1]
    features = ClickFeatures(spark, fresh_dir(spark, "click-features"))
    for first, end in zip([None, *starts], [*starts, None]):
        features.take_in(first or "0001-01-01", _between(t, first, end))
    return features.table(t.ads)
