"""Click-log operators: selection corpora, side tables, lookups and features.

Inputs are the stored tables (``impressions``, ``searches``, ``ads``, ...)
with their stored column names.  Labeled impressions are rows with a click
label; contextual ones have object type 3.  Impressions have no row key and
may repeat: features are computed per search, per ad or per distinct
(search, ad) pair and joined back, never by grouping impressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsift.functions import dice, param_keys, parse_click_time, query_terms, space_pieces, utc_date
from adsift.operators import chi_square as chi
from adsift.workspace import materialize

CONTEXTUAL = 3


# ---------------------------------------------------------------- row filters


def contextual_impressions(impressions: DataFrame) -> DataFrame:
    """Rows with object type 3, unchanged (repeats stay repeated)."""
    return impressions.filter(F.col("object_type") == CONTEXTUAL)


def labeled(impressions: DataFrame) -> DataFrame:
    """Rows carrying a click label."""
    return impressions.filter(F.col("is_click").isNotNull())


def labeled_contextual(impressions: DataFrame) -> DataFrame:
    return labeled(contextual_impressions(impressions))


def contextual_pairs(impressions: DataFrame) -> DataFrame:
    """Distinct (search_id, ad_id) among contextual impressions."""
    return contextual_impressions(impressions).select("search_id", "ad_id").distinct()


def searches_with_text(searches: DataFrame) -> DataFrame:
    """``search_id, query_terms, param_keys`` of searches with a term or a key."""
    typed = searches.select(
        "search_id",
        query_terms("search_query").alias("query_terms"),
        param_keys("search_params").alias("param_keys"),
    )
    return typed.filter((F.size("query_terms") > 0) | (F.size("param_keys") > 0))


def click_labeled_queries(impressions: DataFrame, searches: DataFrame) -> DataFrame:
    """One row per labeled impression whose search carries text, with its query terms."""
    docs = labeled(impressions).select("search_id", "ad_id", "is_click")
    return docs.join(searches_with_text(searches), "search_id").select(
        "search_id", "ad_id", "is_click", "query_terms"
    )


# ------------------------------------------------------- selection corpora


def _label_counts(impressions: DataFrame, key: str) -> DataFrame:
    """Labeled impressions collapsed to (key, label, documents): identical
    documents are counted once and weighted, so a hot key adds one row."""
    return labeled(impressions).groupBy(key, "is_click").agg(F.count(F.lit(1)).alias("weight"))


def labeled_searches(impressions: DataFrame, searches: DataFrame) -> DataFrame:
    """Weighted click-labeled documents with both token sets of their search."""
    return _label_counts(impressions, "search_id").join(searches_with_text(searches), "search_id")


def query_term_corpus(impressions: DataFrame, searches: DataFrame, token_col: str = "query_terms") -> DataFrame:
    """Weighted click-labeled documents whose tokens are a search's terms or keys."""
    return chi.corpus(labeled_searches(impressions, searches), "is_click", token_col, "weight")


def title_token_corpus(impressions: DataFrame, ads: DataFrame) -> DataFrame:
    """Weighted click-labeled documents whose tokens are the ad's title pieces of
    three or more characters, repeats kept; a NULL title still counts."""
    titles = ads.select(
        "ad_id",
        F.filter(
            F.coalesce(space_pieces("title"), F.array().cast("array<string>")),
            lambda p: F.length(p) >= 3,
        ).alias("tokens"),
    )
    docs = _label_counts(impressions, "ad_id").join(titles, "ad_id")
    return chi.corpus(docs, "is_click", "tokens", "weight")


def query_term_selection(impressions: DataFrame, searches: DataFrame, min_support: int = 5) -> DataFrame:
    return chi.chi_square_scores(query_term_corpus(impressions, searches, "query_terms"), min_support)


def param_key_selection(impressions: DataFrame, searches: DataFrame, min_support: int = 5) -> DataFrame:
    return chi.chi_square_scores(query_term_corpus(impressions, searches, "param_keys"), min_support)


def search_text_selection(impressions: DataFrame, searches: DataFrame, min_support: int = 5) -> tuple[DataFrame, DataFrame]:
    """The scores of :func:`query_term_selection` and :func:`param_key_selection`, from one join of the two tables."""
    docs = materialize(labeled_searches(impressions, searches).select("is_click", "weight", "query_terms", "param_keys"))
    terms, keys = [chi.chi_square_scores(chi.corpus(docs, "is_click", c, "weight"), min_support) for c in ("query_terms", "param_keys")]
    return terms, keys


def title_term_selection(impressions: DataFrame, ads: DataFrame, min_support: int = 5) -> DataFrame:
    return chi.chi_square_scores(title_token_corpus(impressions, ads), min_support)


# ---------------------------------------------------------------- side tables


def ad_click_totals(impressions: DataFrame) -> DataFrame:
    """``ad_id, clicks`` over labeled contextual rows (partial sums per task)."""
    return labeled_contextual(impressions).groupBy("ad_id").agg(F.sum("is_click").cast("long").alias("clicks"))


def impression_ad_clicks(impressions: DataFrame) -> DataFrame:
    """Every labeled contextual row with its ad's click total.

    The totals are aggregated first and joined back; a per-ad window would
    put a hot ad's rows in one task.
    """
    rows = labeled_contextual(impressions)
    totals = ad_click_totals(impressions).withColumnRenamed("clicks", "ad_clicks")
    return rows.join(totals, "ad_id", "left").select(
        "search_id", "ad_id", "position", "is_click", F.coalesce("ad_clicks", F.lit(0)).cast("long").alias("ad_clicks")
    )


def category_avg_price(ads: DataFrame) -> DataFrame:
    """``category_id, avg_price`` with missing prices counted as 0."""
    return ads.groupBy("category_id").agg(F.avg(F.coalesce(F.col("price"), F.lit(0.0))).alias("avg_price"))


# ------------------------------------------------------------ lookups


def left_lookup(rows: DataFrame, dim: DataFrame, key: str, fields: dict[str, str]) -> DataFrame:
    """Left join ``dim`` on ``key`` and bring ``fields`` (dim column -> new name).

    A NULL key never matches.  Spark sizes the dimension at runtime: small
    ones are broadcast, large ones shuffle-join with skewed keys split.
    """
    picked = dim.select(F.col(key), *[F.col(src).alias(dst) for src, dst in fields.items()])
    return rows.join(picked, key, "left")


def search_calendar(searches: DataFrame) -> DataFrame:
    """``search_id, search_ts, day_of_month, day_of_week`` (Sunday = 1)."""
    ts = parse_click_time("search_date")
    return searches.select("search_id", ts.alias("search_ts")).select(
        "search_id",
        "search_ts",
        F.dayofmonth(utc_date("search_ts")).alias("day_of_month"),
        F.dayofweek(utc_date("search_ts")).alias("day_of_week"),
    )


# ------------------------------------------------------- text features


def scored_tokens_stats(
    rows: DataFrame, key: str, tokens: Column, top: DataFrame, prefix: str, distinct: bool
) -> DataFrame:
    """``key, <prefix>_mean/min/max`` over the scores of a row's tokens found in ``top``.

    ``top`` holds at most k scored terms (k = 1,000), a proven bound, so it is
    broadcast and joined as a hash table: each token costs one lookup.  With
    ``distinct`` equal scores count once (the mean of the distinct values);
    otherwise every scored occurrence counts.  Rows without a scored token get
    zeros.  ``key`` must identify the rows.
    """
    exploded = rows.select(key, F.explode(tokens).alias("term"))
    scored = exploded.join(F.broadcast(top.select("term", "score")), "term")
    if distinct:
        mean = F.sum_distinct("score") / F.count_distinct("score")
    else:
        mean = F.avg("score")
    stats = scored.groupBy(key).agg(
        mean.alias(f"{prefix}_mean"), F.min("score").alias(f"{prefix}_min"), F.max("score").alias(f"{prefix}_max")
    )
    names = [f"{prefix}_mean", f"{prefix}_min", f"{prefix}_max"]
    return rows.select(key).join(stats, key, "left").select(
        key, *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names]
    )


def query_score_stats(searches: DataFrame, top: DataFrame) -> DataFrame:
    """``search_id, query_score_mean/min/max`` over the distinct scores of its
    query terms among the top-k terms ``top``."""
    return scored_tokens_stats(searches, "search_id", query_terms("search_query"), top, "query_score", True)


def title_score_stats(ads: DataFrame, top: DataFrame) -> DataFrame:
    """``ad_id, title_score_mean/min/max`` over every scored title token occurrence."""
    return scored_tokens_stats(ads, "ad_id", space_pieces("title"), top, "title_score", False)


def key_score_stats(searches: DataFrame, keys_col: str, key_scores: DataFrame) -> DataFrame:
    """``search_id, key_score_mean/min/max`` of the searches with a scored key in the array ``keys_col``."""
    scored = searches.select("search_id", F.explode(keys_col).alias("term")).join(key_scores.select("term", "score"), "term")
    return scored.groupBy("search_id").agg(
        (F.sum_distinct("score") / F.count_distinct("score")).alias("key_score_mean"),
        F.min("score").alias("key_score_min"),
        F.max("score").alias("key_score_max"),
    )


def param_score_stats(searches: DataFrame, key_scores: DataFrame) -> DataFrame:
    """``search_id, key_score_mean/min/max`` over the distinct scores of its keys.

    ``key_scores`` is the full key score table (no cut), so it is joined rather
    than shipped as a map; Spark broadcasts it when it is small.
    """
    stats = key_score_stats(searches.select("search_id", param_keys("search_params").alias("keys")), "keys", key_scores)
    return searches.select("search_id").join(stats, "search_id", "left").select(
        "search_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("key_score_mean", "key_score_min", "key_score_max")],
    )


def query_title_dice(terms: Column, title: Column) -> Column:
    """Sum of the distinct Dice values of each term against the whole title."""
    values = F.array_distinct(F.transform(terms, lambda t: dice(t, title)))
    return F.when(title.isNull(), F.lit(0.0)).otherwise(
        F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    )


def pair_text(impressions: DataFrame, searches: DataFrame, ads: DataFrame) -> DataFrame:
    """Distinct contextual pairs with the raw search and ad text columns."""
    return (
        contextual_pairs(impressions)
        .join(searches.select("search_id", "search_query", "search_params", "category_id"), "search_id", "left")
        .join(
            ads.select("ad_id", "title", "params", F.col("category_id").alias("ad_category_id")),
            "ad_id",
            "left",
        )
    )


def param_overlap(pairs_text: DataFrame) -> DataFrame:
    """``search_id, ad_id, shared_keys``: keys in both the search's and the ad's params."""
    return pairs_text.select(
        "search_id",
        "ad_id",
        F.size(F.array_intersect(param_keys("search_params"), param_keys("params"))).alias("shared_keys"),
    )


def text_pair_similarity(pairs_text: DataFrame) -> DataFrame:
    """``search_id, ad_id, dice`` of the raw query against the raw title."""
    return pairs_text.select("search_id", "ad_id", dice(F.col("search_query"), F.col("title")).alias("dice"))


def query_title_similarity(pairs_text: DataFrame) -> DataFrame:
    """``search_id, ad_id, query_title_dice`` (feature slot 49)."""
    return pairs_text.select(
        "search_id",
        "ad_id",
        query_title_dice(query_terms("search_query"), F.col("title")).alias("query_title_dice"),
    )


def category_price_features(pairs_text: DataFrame, cat_prices: DataFrame) -> DataFrame:
    """``search_id, ad_id, ad_cat_price, search_cat_price, ad_cat_higher``."""
    prices = cat_prices.filter(F.col("category_id").isNotNull())
    with_ad = pairs_text.join(
        prices.select(F.col("category_id").alias("ad_category_id"), F.col("avg_price").alias("ad_cat_price")),
        "ad_category_id",
        "left",
    )
    both = with_ad.join(
        prices.select("category_id", F.col("avg_price").alias("search_cat_price")), "category_id", "left"
    )
    ad_p = F.coalesce(F.col("ad_cat_price"), F.lit(0.0))
    search_p = F.coalesce(F.col("search_cat_price"), F.lit(0.0))
    return both.select(
        "search_id",
        "ad_id",
        ad_p.alias("ad_cat_price"),
        search_p.alias("search_cat_price"),
        # A category never costs more than itself, whatever order its prices were summed in.
        F.when((ad_p > search_p) & ~F.col("category_id").eqNullSafe(F.col("ad_category_id")), 1).otherwise(0).alias("ad_cat_higher"),
    )
