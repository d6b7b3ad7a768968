"""Jobs over the ad-click logs: loaders, lookups, side tables, features and
term selection.  Each job reads the stored tables under ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import param_keys as keys_of
from adsift.functions import query_terms as terms_of
from adsift.operators import clicks as ck
from adsift.operators import history as hist
from adsift.operators.ranking import top_terms as best_terms
from adsift.plans import click_features as cf
from adsift.plans import sql_text
from adsift.sources import tables as tb
from adsift.sources import text_io as tio
from adsift.workspace import fresh_dir


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return tb.read_table(spark, base_dir, name)


# ------------------------------------------------------------------ loaders


def _landed(spark: SparkSession, loaded: tb.Loaded, name: str) -> DataFrame:
    """Write a typed table and its quarantine to a new shared folder; return the table as written."""
    folder = fresh_dir(spark, name)
    loaded.write(folder)
    return spark.read.schema(loaded.rows.schema).parquet(f"{folder}/rows")


def load_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landed(spark, tb.load_impressions(_t(spark, base_dir, "impressions")), "impressions")


def load_searches(spark: SparkSession, base_dir: str, min_fields: int = 9) -> DataFrame:
    return _landed(spark, tb.load_searches(_t(spark, base_dir, "searches"), min_fields), "searches")


def load_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landed(spark, tb.load_ads(_t(spark, base_dir, "ads")), "ads")


def load_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landed(spark, tb.load_users(_t(spark, base_dir, "users")), "users")


def load_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landed(spark, tb.load_categories(_t(spark, base_dir, "categories")), "categories")


def load_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landed(spark, tb.load_locations(_t(spark, base_dir, "locations")), "locations")


def load_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landed(spark, tb.load_contacts(_t(spark, base_dir, "visits"), _t(spark, base_dir, "phone_requests")), "contacts")


# ------------------------------------------------------------ filters, sets


def contextual_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.contextual_impressions(_t(spark, base_dir, "impressions"))


def searches_with_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.searches_with_text(_t(spark, base_dir, "searches"))


def click_labeled_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.click_labeled_queries(_t(spark, base_dir, "impressions"), _t(spark, base_dir, "searches"))


def query_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "searches").select("search_id", terms_of("search_query").alias("query_terms"))


def param_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    searches = _t(spark, base_dir, "searches").select(
        F.lit("search").alias("kind"), F.col("search_id").alias("id"), keys_of("search_params").alias("param_keys")
    )
    ads = _t(spark, base_dir, "ads").select(
        F.lit("ad").alias("kind"), F.col("ad_id").alias("id"), keys_of("params").alias("param_keys")
    )
    return searches.unionByName(ads)


def search_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.search_calendar(_t(spark, base_dir, "searches"))


# ------------------------------------------------------------------ lookups


def search_users(spark: SparkSession, base_dir: str) -> DataFrame:
    users = _t(spark, base_dir, "users")
    fields = {c: c for c in ["user_agent_id", "user_agent_os_id", "user_device_id", "user_agent_family_id"]}
    rows = _t(spark, base_dir, "searches").select("search_id", "user_id")
    return ck.left_lookup(rows, users, "user_id", fields).select("search_id", "user_id", *fields.values())


def _dim_lookup(spark: SparkSession, base_dir: str, rows_table: str, row_key: str, dim_table: str, dim_key: str, fields: list[str]) -> DataFrame:
    rows = _t(spark, base_dir, rows_table).select(row_key, dim_key)
    dim = _t(spark, base_dir, dim_table)
    return ck.left_lookup(rows, dim, dim_key, {f: f for f in fields}).select(row_key, dim_key, *fields)


def search_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dim_lookup(spark, base_dir, "searches", "search_id", "locations", "location_id", ["level", "region_id", "city_id"])


def search_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dim_lookup(
        spark, base_dir, "searches", "search_id", "categories", "category_id", ["level", "parent_category_id", "subcategory_id"]
    )


def ad_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dim_lookup(spark, base_dir, "ads", "ad_id", "categories", "category_id", ["level", "parent_category_id", "subcategory_id"])


def ad_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dim_lookup(spark, base_dir, "ads", "ad_id", "locations", "location_id", ["level", "region_id", "city_id"])


def impression_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    fields = {
        "location_id": "ad_location_id",
        "category_id": "ad_category_id",
        "params": "ad_params",
        "price": "ad_price",
        "title": "ad_title",
        "is_context": "ad_is_context",
    }
    return ck.left_lookup(_t(spark, base_dir, "impressions"), _t(spark, base_dir, "ads"), "ad_id", fields).select(
        *tb.SCHEMAS["impressions"].names, *fields.values()
    )


def impression_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    search_fields = [c for c in tb.SCHEMAS["searches"].names if c != "search_id"]
    return ck.left_lookup(
        _t(spark, base_dir, "impressions"), _t(spark, base_dir, "searches"), "search_id", {f: f for f in search_fields}
    ).select(*tb.SCHEMAS["impressions"].names, *search_fields)


# -------------------------------------------------------------- side tables


def ad_click_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.ad_click_totals(_t(spark, base_dir, "impressions"))


def impression_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.impression_ad_clicks(_t(spark, base_dir, "impressions"))


def category_avg_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.category_avg_price(_t(spark, base_dir, "ads"))


def contact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.contact_history(hist.contact_events(_t(spark, base_dir, "visits"), _t(spark, base_dir, "phone_requests")))


def user_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.user_contacts(_t(spark, base_dir, "users"), contact_history(spark, base_dir))


def _timed_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "searches").select(
        "search_id", "user_id", tb.parse_click_time("search_date").alias("search_ts")
    )


def contact_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contact with the latest search that showed its ad to the user: feedback on ads without click labels."""
    return hist.contact_attribution(
        contact_history(spark, base_dir), _timed_searches(spark, base_dir), _t(spark, base_dir, "impressions")
    )


def _prior_contacts(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Earlier contacts of one kind.  The filter on it also spares the scan of the other log."""
    pairs = ck.contextual_pairs(_t(spark, base_dir, "impressions"))
    events = hist.contact_events(_t(spark, base_dir, "visits"), _t(spark, base_dir, "phone_requests")).filter(F.col("kind") == kind)
    return hist.prior_contacts(pairs, _timed_searches(spark, base_dir), _t(spark, base_dir, "users"), events)


def prior_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prior_contacts(spark, base_dir, "visit").select("search_id", "ad_id", "prior_visits")


def prior_phone_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prior_contacts(spark, base_dir, "phone").select("search_id", "ad_id", "prior_phone_requests")


def prior_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    labeled = ck.labeled_contextual(_t(spark, base_dir, "impressions"))
    return hist.prior_ad_clicks(labeled, _timed_searches(spark, base_dir))


# ----------------------------------------------------------- term selection


def query_term_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.query_term_selection(_t(spark, base_dir, "impressions"), _t(spark, base_dir, "searches"))


def title_term_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.title_term_selection(_t(spark, base_dir, "impressions"), _t(spark, base_dir, "ads"))


def param_key_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.param_key_selection(_t(spark, base_dir, "impressions"), _t(spark, base_dir, "searches"))


# ------------------------------------------------------------ pair features


def _pairs_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.pair_text(_t(spark, base_dir, "impressions"), _t(spark, base_dir, "searches"), _t(spark, base_dir, "ads"))


def param_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.param_overlap(_pairs_text(spark, base_dir))


def text_pair_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.text_pair_similarity(_pairs_text(spark, base_dir))


def query_title_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.query_title_similarity(_pairs_text(spark, base_dir))


def category_price_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.category_price_features(_pairs_text(spark, base_dir), ck.category_avg_price(_t(spark, base_dir, "ads")))


def param_score_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return ck.param_score_stats(_t(spark, base_dir, "searches"), param_key_selection(spark, base_dir))


def query_score_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    top = best_terms(query_term_selection(spark, base_dir), cf.TOP_K)
    return ck.query_score_stats(_t(spark, base_dir, "searches"), top)


def title_score_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    top = best_terms(title_term_selection(spark, base_dir), cf.TOP_K)
    return ck.title_score_stats(_t(spark, base_dir, "ads"), top)


# ------------------------------------------------------------ feature table


def base_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return cf.base_features(cf.ClickTables.read(spark, base_dir))


def click_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return cf.click_feature_table(cf.ClickTables.read(spark, base_dir))


# ---------------------------------------------------------- text hand-offs


def term_scores_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write query-term scores as ``(term,score)`` lines and read them back."""
    path = out_dir or fresh_dir(spark, "query-term-scores")
    tio.write_term_scores(query_term_selection(spark, base_dir), path)
    return tio.read_term_scores(spark, path)


def labeled_points_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write complete contextual training rows as ``(label, [features])`` lines and read them back."""
    rows = _t(spark, base_dir, "train_sample").filter(F.col("objectType") == ck.CONTEXTUAL)
    complete = F.col("isClick").isNotNull()
    for c in ("searchID", "adID", "position", "histctr"):
        complete = complete & F.col(c).isNotNull()
    examples = rows.filter(complete).select(
        F.col("isClick").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in ("searchID", "adID", "position", "histctr")]).alias("features"),
    )
    path = out_dir or fresh_dir(spark, "labeled-points")
    tio.write_lines(tio.labeled_point_lines(examples), path)
    return tio.parse_labeled_points(tio.read_lines(spark, path))


# ----------------------------------------------------------- reference SQL

_QT = sql_text.query_terms
_PK = sql_text.param_keys
_TS = sql_text.click_time

LOAD_IMPRESSIONS_SQL = """
SELECT search_id, ad_id, position, object_type, hist_ctr, is_click FROM impressions WHERE is_click IS NOT NULL
"""

LOAD_SEARCHES_SQL = f"""
SELECT search_id, {_TS('search_date')} AS search_ts, ip_id, user_id, is_user_logged_on,
       {_QT('search_query')} AS query_terms, location_id, category_id, {_PK('search_params')} AS param_keys
FROM searches WHERE search_params IS NOT NULL AND search_params <> ''
"""

LOAD_ADS_SQL = f"""
SELECT ad_id, location_id, category_id, {_PK('params')} AS param_keys, coalesce(price, 0.0) AS price, title, is_context
FROM ads WHERE is_context IS NOT NULL
"""

LOAD_USERS_SQL = """
SELECT user_id, user_agent_id, user_agent_os_id, user_device_id, user_agent_family_id
FROM users WHERE user_agent_family_id IS NOT NULL
"""

LOAD_CATEGORIES_SQL = """
SELECT category_id, level, parent_category_id, subcategory_id FROM categories WHERE subcategory_id IS NOT NULL
"""

LOAD_LOCATIONS_SQL = "SELECT location_id, level, region_id, city_id FROM locations WHERE city_id IS NOT NULL"

LOAD_CONTACTS_SQL = f"""
SELECT 'visit' AS kind, user_id, ip_id, ad_id, {_TS('view_date')} AS ts
FROM visits WHERE view_date IS NOT NULL AND view_date <> ''
UNION ALL
SELECT 'phone' AS kind, user_id, ip_id, ad_id, {_TS('phone_request_date')} AS ts
FROM phone_requests WHERE phone_request_date IS NOT NULL AND phone_request_date <> ''
"""

CONTEXTUAL_IMPRESSIONS_SQL = "SELECT * FROM impressions WHERE object_type = 3"

SEARCHES_WITH_TEXT_SQL = f"""
SELECT search_id, query_terms, param_keys FROM (
  SELECT search_id, {_QT('search_query')} AS query_terms, {_PK('search_params')} AS param_keys FROM searches)
WHERE len(query_terms) > 0 OR len(param_keys) > 0
"""

CLICK_LABELED_QUERIES_SQL = f"""
SELECT i.search_id, i.ad_id, i.is_click, s.query_terms
FROM impressions i JOIN ({SEARCHES_WITH_TEXT_SQL}) s ON s.search_id = i.search_id
WHERE i.is_click IS NOT NULL
"""

QUERY_TERMS_SQL = f"SELECT search_id, {_QT('search_query')} AS query_terms FROM searches"

PARAM_KEYS_SQL = f"""
SELECT 'search' AS kind, search_id AS id, {_PK('search_params')} AS param_keys FROM searches
UNION ALL SELECT 'ad' AS kind, ad_id AS id, {_PK('params')} AS param_keys FROM ads
"""

SEARCH_CALENDAR_SQL = f"""
SELECT search_id, search_ts, CAST(day(search_ts) AS INTEGER) AS day_of_month,
       CAST(dayofweek(search_ts) + 1 AS INTEGER) AS day_of_week
FROM (SELECT search_id, {_TS('search_date')} AS search_ts FROM searches)
"""

SEARCH_USERS_SQL = """
SELECT s.search_id, s.user_id, u.user_agent_id, u.user_agent_os_id, u.user_device_id, u.user_agent_family_id
FROM searches s LEFT JOIN users u ON u.user_id = s.user_id
"""

SEARCH_LOCATIONS_SQL = """
SELECT s.search_id, s.location_id, l.level, l.region_id, l.city_id
FROM searches s LEFT JOIN locations l ON l.location_id = s.location_id
"""

SEARCH_CATEGORIES_SQL = """
SELECT s.search_id, s.category_id, c.level, c.parent_category_id, c.subcategory_id
FROM searches s LEFT JOIN categories c ON c.category_id = s.category_id
"""

AD_CATEGORIES_SQL = """
SELECT a.ad_id, a.category_id, c.level, c.parent_category_id, c.subcategory_id
FROM ads a LEFT JOIN categories c ON c.category_id = a.category_id
"""

AD_LOCATIONS_SQL = """
SELECT a.ad_id, a.location_id, l.level, l.region_id, l.city_id
FROM ads a LEFT JOIN locations l ON l.location_id = a.location_id
"""

IMPRESSION_ADS_SQL = """
SELECT i.*, a.location_id AS ad_location_id, a.category_id AS ad_category_id, a.params AS ad_params,
       a.price AS ad_price, a.title AS ad_title, a.is_context AS ad_is_context
FROM impressions i LEFT JOIN ads a ON a.ad_id = i.ad_id
"""

IMPRESSION_SEARCHES_SQL = """
SELECT i.*, s.search_date, s.ip_id, s.user_id, s.is_user_logged_on, s.search_query, s.location_id,
       s.category_id, s.search_params
FROM impressions i LEFT JOIN searches s ON s.search_id = i.search_id
"""

AD_CLICK_TOTALS_SQL = """
SELECT ad_id, CAST(sum(is_click) AS BIGINT) AS clicks FROM impressions
WHERE object_type = 3 AND is_click IS NOT NULL GROUP BY ad_id
"""

IMPRESSION_AD_CLICKS_SQL = f"""
SELECT i.search_id, i.ad_id, i.position, i.is_click, coalesce(t.clicks, 0) AS ad_clicks
FROM impressions i LEFT JOIN ({AD_CLICK_TOTALS_SQL}) t ON t.ad_id = i.ad_id
WHERE i.object_type = 3 AND i.is_click IS NOT NULL
"""

CATEGORY_AVG_PRICE_SQL = "SELECT category_id, avg(coalesce(price, 0.0)) AS avg_price FROM ads GROUP BY category_id"

CONTACT_HISTORY_SQL = f"""
SELECT DISTINCT kind, user_id, ad_id, ts FROM (
  SELECT 'visit' AS kind, user_id, ad_id, {_TS('view_date')} AS ts FROM visits
  UNION ALL SELECT 'phone' AS kind, user_id, ad_id, {_TS('phone_request_date')} AS ts FROM phone_requests)
"""

CONTACT_ATTRIBUTION_SQL = f"""
WITH c AS ({CONTACT_HISTORY_SQL}),
shown AS (SELECT s.user_id, i.ad_id, s.ts, s.search_id, min(i.position) AS position
          FROM impressions i JOIN (SELECT search_id, user_id, {_TS('search_date')} AS ts FROM searches) s ON s.search_id = i.search_id
          WHERE s.ts IS NOT NULL GROUP BY ALL),
best AS (SELECT c.*, s.search_id, s.ts AS search_ts, s.position
         FROM c JOIN shown s ON s.user_id = c.user_id AND s.ad_id = c.ad_id AND s.ts <= c.ts
         QUALIFY row_number() OVER (PARTITION BY c.kind, c.user_id, c.ad_id, c.ts ORDER BY s.ts DESC, s.search_id) = 1)
SELECT c.kind, c.user_id, c.ad_id, c.ts, best.search_id, best.search_ts, best.position
FROM c LEFT JOIN best ON best.kind = c.kind AND best.user_id = c.user_id AND best.ad_id = c.ad_id AND best.ts = c.ts
"""

USER_CONTACTS_SQL = f"""
WITH h AS ({CONTACT_HISTORY_SQL}),
v AS (SELECT user_id, list({{'ad_id': ad_id, 'ts': ts}} ORDER BY ad_id, ts NULLS FIRST) AS visits
      FROM h WHERE kind = 'visit' GROUP BY user_id),
p AS (SELECT user_id, list({{'ad_id': ad_id, 'ts': ts}} ORDER BY ad_id, ts NULLS FIRST) AS phones
      FROM h WHERE kind = 'phone' GROUP BY user_id)
SELECT u.user_id, coalesce(v.visits, []) AS visits, coalesce(p.phones, []) AS phones
FROM users u LEFT JOIN v ON v.user_id = u.user_id LEFT JOIN p ON p.user_id = u.user_id
"""


def _prior_contact_sql(table: str, date_col: str, out: str) -> str:
    return f"""
WITH pairs AS (SELECT DISTINCT search_id, ad_id FROM impressions WHERE object_type = 3),
known AS (SELECT search_id, user_id, {_TS('search_date')} AS ts FROM searches
          WHERE user_id IN (SELECT user_id FROM users)),
ev AS (SELECT DISTINCT user_id, ad_id, {_TS(date_col)} AS ts FROM {table}),
cnt AS (SELECT p.search_id, p.ad_id, count(*) AS n FROM pairs p
        JOIN known k ON k.search_id = p.search_id
        JOIN ev ON ev.user_id = k.user_id AND ev.ad_id = p.ad_id AND ev.ts < k.ts
        GROUP BY p.search_id, p.ad_id)
SELECT p.search_id, p.ad_id, coalesce(cnt.n, 0) AS {out}
FROM pairs p LEFT JOIN cnt ON cnt.search_id = p.search_id AND cnt.ad_id = p.ad_id
"""


PRIOR_VISITS_SQL = _prior_contact_sql("visits", "view_date", "prior_visits")

PRIOR_PHONE_REQUESTS_SQL = _prior_contact_sql("phone_requests", "phone_request_date", "prior_phone_requests")

PRIOR_AD_CLICKS_SQL = f"""
WITH timed AS (
  SELECT i.search_id, i.ad_id, i.is_click, {_TS('s.search_date')} AS ts
  FROM impressions i JOIN searches s ON s.search_id = i.search_id
  WHERE i.object_type = 3 AND i.is_click IS NOT NULL),
known AS (SELECT * FROM timed WHERE ts IS NOT NULL),
pts AS (SELECT DISTINCT search_id, ad_id, ts FROM known)
SELECT p.search_id, p.ad_id, CAST(coalesce(sum(k.is_click), 0) AS BIGINT) AS prior_clicks
FROM pts p LEFT JOIN known k ON k.ad_id = p.ad_id AND k.ts < p.ts
GROUP BY p.search_id, p.ad_id
"""

_TEXT_SEARCHES = f"""
SELECT search_id, {_QT('search_query')} AS qt, {_PK('search_params')} AS pk FROM searches
"""

QUERY_TERM_SELECTION_SQL = sql_text.chi_square(
    f"SELECT CAST(i.is_click AS VARCHAR) AS label, s.qt AS tokens FROM impressions i "
    f"JOIN ({_TEXT_SEARCHES}) s ON s.search_id = i.search_id "
    f"WHERE i.is_click IS NOT NULL AND (len(s.qt) > 0 OR len(s.pk) > 0)",
    5,
)

PARAM_KEY_SELECTION_SQL = sql_text.chi_square(
    f"SELECT CAST(i.is_click AS VARCHAR) AS label, s.pk AS tokens FROM impressions i "
    f"JOIN ({_TEXT_SEARCHES}) s ON s.search_id = i.search_id "
    f"WHERE i.is_click IS NOT NULL AND (len(s.qt) > 0 OR len(s.pk) > 0)",
    5,
)

TITLE_TERM_SELECTION_SQL = sql_text.chi_square(
    "SELECT CAST(i.is_click AS VARCHAR) AS label, "
    "list_filter(coalesce(string_split(a.title, ' '), []), lambda p: length(p) >= 3) AS tokens "
    "FROM impressions i JOIN ads a ON a.ad_id = i.ad_id WHERE i.is_click IS NOT NULL",
    5,
)

_PAIRS_TEXT = """
SELECT p.search_id, p.ad_id, s.search_query, s.search_params, s.category_id, a.title, a.params,
       a.category_id AS ad_category_id
FROM (SELECT DISTINCT search_id, ad_id FROM impressions WHERE object_type = 3) p
LEFT JOIN searches s ON s.search_id = p.search_id LEFT JOIN ads a ON a.ad_id = p.ad_id
"""

PARAM_OVERLAP_SQL = f"""
SELECT search_id, ad_id, CAST(len(list_intersect({_PK('search_params')}, {_PK('params')})) AS INTEGER) AS shared_keys
FROM ({_PAIRS_TEXT})
"""

TEXT_PAIR_SIMILARITY_SQL = f"""
SELECT search_id, ad_id, {sql_text.dice('search_query', 'title')} AS dice FROM ({_PAIRS_TEXT})
"""

QUERY_TITLE_SIMILARITY_SQL = f"""
SELECT search_id, ad_id,
       CASE WHEN title IS NULL THEN 0.0 ELSE coalesce(
         list_sum(list_distinct(list_transform({_QT('search_query')}, lambda t: {sql_text.dice('t', 'title')}))), 0.0)
       END AS query_title_dice
FROM ({_PAIRS_TEXT})
"""

CATEGORY_PRICE_FEATURES_SQL = f"""
WITH prices AS ({CATEGORY_AVG_PRICE_SQL})
SELECT p.search_id, p.ad_id, coalesce(pa.avg_price, 0.0) AS ad_cat_price, coalesce(ps.avg_price, 0.0) AS search_cat_price,
       CASE WHEN coalesce(pa.avg_price, 0.0) > coalesce(ps.avg_price, 0.0) THEN 1 ELSE 0 END AS ad_cat_higher
FROM ({_PAIRS_TEXT}) p
LEFT JOIN prices pa ON pa.category_id = p.ad_category_id
LEFT JOIN prices ps ON ps.category_id = p.category_id
"""


def _stats_sql(keys: str, scores: str, key_col: str, table: str, prefix: str, distinct: bool) -> str:
    d = "DISTINCT " if distinct else ""
    return f"""
WITH sc AS ({scores}),
k AS ({keys}),
st AS (SELECT {key_col}, avg({d}score) AS m, min(score) AS lo, max(score) AS hi
       FROM k JOIN sc ON sc.term = k.term GROUP BY {key_col})
SELECT t.{key_col}, coalesce(st.m, 0.0) AS {prefix}_mean, coalesce(st.lo, 0.0) AS {prefix}_min,
       coalesce(st.hi, 0.0) AS {prefix}_max
FROM {table} t LEFT JOIN st ON st.{key_col} = t.{key_col}
"""


def _top_sql(scores: str, k: int = 1000) -> str:
    return f"SELECT term, score FROM ({scores}) ORDER BY {sql_text.score_order(descending=True)} LIMIT {k}"


PARAM_SCORE_STATS_SQL = _stats_sql(
    f"SELECT search_id, unnest({_PK('search_params')}) AS term FROM searches",
    PARAM_KEY_SELECTION_SQL, "search_id", "searches", "key_score", True,
)

QUERY_SCORE_STATS_SQL = _stats_sql(
    f"SELECT search_id, unnest({_QT('search_query')}) AS term FROM searches",
    _top_sql(QUERY_TERM_SELECTION_SQL), "search_id", "searches", "query_score", True,
)

TITLE_SCORE_STATS_SQL = _stats_sql(
    "SELECT ad_id, unnest(string_split(title, ' ')) AS term FROM ads",
    _top_sql(TITLE_TERM_SELECTION_SQL), "ad_id", "ads", "title_score", False,
)

TERM_SCORES_ROUNDTRIP_SQL = f"""
SELECT replace(replace(term, '(', ''), ')', '') AS term, score FROM ({QUERY_TERM_SELECTION_SQL})
WHERE NOT contains(term, ',')
"""

LABELED_POINTS_ROUNDTRIP_SQL = """
SELECT CAST(isClick AS DOUBLE) AS label,
       [CAST(searchID AS DOUBLE), CAST(adID AS DOUBLE), CAST(position AS DOUBLE), histctr] AS features
FROM train_sample
WHERE objectType = 3 AND isClick IS NOT NULL AND searchID IS NOT NULL AND adID IS NOT NULL
  AND position IS NOT NULL AND histctr IS NOT NULL
"""


# ------------------------------------------------------------- batch runs


def land_typed_tables(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Load every click table through its guard and land rows and quarantine.

    Each table goes to ``<out_dir>/<table>/rows`` and ``.../quarantine``.
    """
    t = cf.ClickTables.read(spark, base_dir)
    loaded = {
        "impressions": tb.load_impressions(t.impressions),
        "searches": tb.load_searches(t.searches),
        "ads": tb.load_ads(t.ads),
        "users": tb.load_users(t.users),
        "categories": tb.load_categories(t.categories),
        "locations": tb.load_locations(t.locations),
        "contacts": tb.load_contacts(t.visits, t.phone_requests),
    }
    for name, table in loaded.items():
        table.write(f"{out_dir.rstrip('/')}/{name}")


def run_term_selection(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Score query terms, title tokens and parameter keys against clicks and
    write each as ``(term,score)`` lines in ascending score; the feature job
    reads these score sets."""
    root = out_dir.rstrip("/")
    tio.write_term_scores(query_term_selection(spark, base_dir), f"{root}/query_terms")
    tio.write_term_scores(title_term_selection(spark, base_dir), f"{root}/title_terms")
    tio.write_term_scores(param_key_selection(spark, base_dir), f"{root}/param_keys")
