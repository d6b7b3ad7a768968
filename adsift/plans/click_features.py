"""The 54-feature labeled example per contextual impression.

Plan shape: the impressions (the largest table) are joined only three times —
to a per-search table, a per-ad table and a per-(search, ad) table — and every
side table is computed once at its own grain.  Per-search and per-ad score
statistics against the bounded top-k term lists are broadcast hash joins;
dimensions are small joins Spark broadcasts by measured size; the earlier-event
counts come from the bucketed counter in :mod:`adsift.operators.history`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import parse_click_time, utc_date
from adsift.operators import clicks as ck
from adsift.operators import history as hist
from adsift.operators.ranking import top_terms
from adsift.sources import tables as tb

TOP_K = 1000

# Feature slots 1..54 in vector order.
FEATURE_NAMES = [
    # 1-4 impression
    "search_id", "ad_id", "position", "hist_ctr",
    # 5-12 search
    "search_day_of_month", "search_day_of_week", "ip_id", "user_id", "is_user_logged_on",
    "query_term_count", "search_location_id", "search_category_id",
    # 13-16 user
    "user_agent_id", "user_agent_family_id", "user_agent_os_id", "user_device_id",
    # 17-21 ad
    "ad_ad_id", "ad_category_id", "ad_title_length", "ad_price", "ad_is_context",
    # 22 click history of the ad
    "ad_clicks",
    # 23-26 search category, 27-30 ad category
    "search_cat_id", "search_cat_level", "search_cat_parent", "search_cat_subcategory",
    "ad_cat_id", "ad_cat_level", "ad_cat_parent", "ad_cat_subcategory",
    # 31-34 search location, 35-38 ad location
    "search_loc_id", "search_loc_level", "search_loc_region", "search_loc_city",
    "ad_loc_id", "ad_loc_level", "ad_loc_region", "ad_loc_city",
    # 39 shared parameter keys
    "shared_keys",
    # 40-48 score statistics of keys, query terms, title tokens
    "key_score_mean", "key_score_min", "key_score_max",
    "query_score_mean", "query_score_min", "query_score_max",
    "title_score_mean", "title_score_min", "title_score_max",
    # 49 query-title similarity
    "query_title_dice",
    # 50-52 category prices
    "ad_cat_price", "search_cat_price", "ad_cat_higher",
    # 53-54 earlier contacts
    "prior_visits", "prior_phone_requests",
]
BASE_FEATURE_COUNT = 38


@dataclass(frozen=True)
class ClickTables:
    """The eight stored click tables."""

    impressions: DataFrame
    searches: DataFrame
    ads: DataFrame
    users: DataFrame
    categories: DataFrame
    locations: DataFrame
    visits: DataFrame
    phone_requests: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "ClickTables":
        names = [
            "impressions", "searches", "ads", "users", "categories", "locations", "visits", "phone_requests",
        ]
        return cls(*[tb.read_table(spark, base_dir, n) for n in names])


@dataclass(frozen=True)
class TermScores:
    """Chi-square score tables (``term, score``) that feed slots 40-48."""

    keys: DataFrame
    queries: DataFrame
    titles: DataFrame

    @classmethod
    def select(cls, impressions: DataFrame, searches: DataFrame, ads: DataFrame) -> "TermScores":
        """Score tables learned from the given (for a model: training) impressions."""
        queries, keys = ck.search_text_selection(impressions, searches)
        return cls(keys=keys, queries=queries, titles=ck.title_term_selection(impressions, ads))


def with_dimensions(rows: DataFrame, t: ClickTables, guarded: bool = False) -> DataFrame:
    """Add slots 23-38, the categories and locations of the search and the ad.

    Both tables are small and broadcast, so they come after the large joins, which then shuffle ids alone.
    """
    categories, locations = tb.load_categories(t.categories, guarded).rows, tb.load_locations(t.locations, guarded).rows
    for side in ("search", "ad"):
        key = f"{side}_category_id"
        fields = {"id": F.col("category_id"), "level": F.col("level"), "parent": F.col("parent_category_id"), "subcategory": F.col("subcategory_id")}
        rows = rows.join(categories.select(F.col("category_id").alias(key), *[c.alias(f"{side}_cat_{n}") for n, c in fields.items()]), key, "left")
        key = f"{side}_location_id"
        fields = {"id": F.col("location_id"), "level": F.col("level"), "region": F.col("region_id"), "city": F.col("city_id")}
        rows = rows.join(locations.select(F.col("location_id").alias(key), *[c.alias(f"{side}_loc_{n}") for n, c in fields.items()]), key, "left")
    return rows


def search_side(t: ClickTables, guarded: bool = False, query_top: DataFrame | None = None, key_scores: DataFrame | None = None) -> DataFrame:
    """One row per kept search with slots 5-16, 40-45 and 51."""
    loaded = tb.load_searches(t.searches, tb.SEARCH_FIELDS if guarded else 0).rows
    users = tb.load_users(t.users, guarded).rows
    s = loaded.select(
        "search_id",
        "search_ts",
        F.dayofmonth(utc_date("search_ts")).alias("search_day_of_month"),
        F.dayofweek(utc_date("search_ts")).alias("search_day_of_week"),
        "ip_id",
        "user_id",
        "is_user_logged_on",
        F.size("query_terms").alias("query_term_count"),
        "category_id",
        F.col("location_id").alias("search_location_id"),
        F.col("category_id").alias("search_category_id"),
        F.col("param_keys").alias("search_keys"),
        F.col("query_terms"),
    )
    s = ck.left_lookup(
        s,
        users,
        "user_id",
        {
            "user_agent_id": "user_agent_id",
            "user_agent_family_id": "user_agent_family_id",
            "user_agent_os_id": "user_agent_os_id",
            "user_device_id": "user_device_id",
        },
    )
    prices = ck.category_avg_price(t.ads).filter(F.col("category_id").isNotNull())
    s = ck.left_lookup(s, prices, "category_id", {"avg_price": "search_cat_price"})
    # Score statistics read only the loaded searches, not the enriched rows.
    if query_top is not None:
        s = s.join(
            ck.scored_tokens_stats(loaded, "search_id", F.col("query_terms"), query_top, "query_score", True),
            "search_id",
        )
    if key_scores is not None:
        stats = ck.key_score_stats(loaded, "param_keys", key_scores)
        s = s.join(stats, "search_id", "left")
    return s.drop("category_id")


def ad_side(
    t: ClickTables, guarded: bool = False, title_top: DataFrame | None = None, click_totals: DataFrame | None = None
) -> DataFrame:
    """One row per ad with slots 17-21, 22 (totals), 46-48 and 50."""
    ads = tb.load_ads(t.ads, guarded).rows
    a = ads.select(
        "ad_id",
        "category_id",
        F.col("ad_id").alias("ad_ad_id"),
        F.col("location_id").alias("ad_location_id"),
        F.col("category_id").alias("ad_category_id"),
        F.length("title").alias("ad_title_length"),
        F.col("price").alias("ad_price"),
        F.col("is_context").alias("ad_is_context"),
        F.col("param_keys").alias("ad_keys"),
        "title",
    )
    prices = ck.category_avg_price(t.ads).filter(F.col("category_id").isNotNull())
    a = ck.left_lookup(a, prices, "category_id", {"avg_price": "ad_cat_price"})
    if click_totals is not None:
        a = ck.left_lookup(a, click_totals, "ad_id", {"clicks": "ad_clicks"})
    if title_top is not None:
        tokens = F.split("title", " ", -1)
        a = a.join(ck.scored_tokens_stats(ads, "ad_id", tokens, title_top, "title_score", False), "ad_id")
    return a.drop("category_id")


def base_features(t: ClickTables, guarded: bool = False) -> DataFrame:
    """Slots 1-38 per labeled contextual impression; unmatched tables give zeros.

    ``guarded`` is for rows that come straight from text files: it leaves out those
    that fail their loader's field-count guard.  Stored tables need no guard.
    """
    imps = ck.labeled_contextual(t.impressions).select("search_id", "ad_id", "position", "hist_ctr", "is_click")
    s = search_side(t, guarded)
    a = ad_side(t, guarded, click_totals=ck.ad_click_totals(t.impressions))
    # Many rows may share an ad, so they meet it while they are narrow.
    rows = with_dimensions(imps.join(a, "ad_id", "left").join(s, "search_id", "left"), t, guarded)
    names = FEATURE_NAMES[:BASE_FEATURE_COUNT]
    return rows.select(
        "is_click", *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in names]
    )


def with_text_pairs(rows: DataFrame) -> DataFrame:
    """Add slots 39 and 49, which compare a search's text with the ad's."""
    empty = F.array().cast("array<string>")
    return rows.withColumn(
        "shared_keys",
        F.size(F.array_intersect(F.coalesce("search_keys", empty), F.coalesce("ad_keys", empty))),
    ).withColumn(
        "query_title_dice",
        F.coalesce(ck.query_title_dice(F.coalesce("query_terms", empty), F.col("title")), F.lit(0.0)),
    )


def examples(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The labeled examples of ``rows``, which have a column for every slot but 52."""
    ad_p = F.coalesce(F.col("ad_cat_price"), F.lit(0.0))
    search_p = F.coalesce(F.col("search_cat_price"), F.lit(0.0))
    rows = rows.withColumn("ad_cat_higher", F.when((ad_p > search_p) & ~F.col("ad_category_id").eqNullSafe(F.col("search_category_id")), 1).otherwise(0))
    features = F.array(*[F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in FEATURE_NAMES])
    return rows.select(
        "search_id",
        "ad_id",
        "position",
        "is_click",
        F.col("is_click").cast("double").alias("label"),
        features.alias("features"),
        *keep,
    )


def click_feature_table(
    t: ClickTables,
    scores: TermScores | None = None,
    click_history: str = "total",
    guarded: bool = False,
    top_k: int = TOP_K,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``search_id, ad_id, position, is_click, label, features`` (54 doubles).

    ``scores`` defaults to score tables selected from all labeled impressions.
    ``click_history`` chooses slot 22: ``"total"`` is the ad's click total over
    all labeled contextual rows (the row's own label included); ``"prior"``
    counts only clicks in strictly earlier searches, which keeps a model's
    training and test labels out of its features.  ``guarded`` is as in
    :func:`base_features`.  ``keep`` names further columns of the impressions to
    carry along.
    """
    if scores is None:
        scores = TermScores.select(t.impressions, t.searches, t.ads)
    imps = ck.labeled_contextual(t.impressions).select("search_id", "ad_id", "position", "hist_ctr", "is_click", *keep)

    s = search_side(t, guarded, top_terms(scores.queries, top_k), scores.keys)
    totals = ck.ad_click_totals(t.impressions) if click_history == "total" else None
    a = ad_side(t, guarded, top_terms(scores.titles, top_k), totals)

    # Dealt by search, the pairs need no further shuffle to meet theirs.
    pairs = imps.select("search_id", "ad_id").repartition("search_id").distinct()
    contacts = hist.contact_events(t.visits, t.phone_requests)
    users = tb.load_users(t.users, guarded).rows
    timed = tb.load_searches(t.searches, tb.SEARCH_FIELDS if guarded else 0).rows.select("search_id", "user_id", "search_ts")
    rows = imps.join(hist.prior_contacts(pairs, timed, users, contacts, found_only=True), ["search_id", "ad_id"], "left")
    if click_history == "prior":
        searches_timed = t.searches.select("search_id", parse_click_time("search_date").alias("search_ts"))
        prior = hist.prior_ad_clicks(ck.labeled_contextual(t.impressions), searches_timed).withColumnRenamed(
            "prior_clicks", "ad_clicks"
        )
        rows = rows.join(prior.filter("ad_clicks <> 0"), ["search_id", "ad_id"], "left")
    elif click_history != "total":
        raise ValueError(f"click_history must be 'total' or 'prior', not {click_history!r}")

    # Each join shuffles what the rows carry by then, so the widest table comes last.
    rows = with_dimensions(rows.join(a, "ad_id", "left").join(s.drop("search_ts"), "search_id", "left"), t, guarded)
    return examples(with_text_pairs(rows), keep)
