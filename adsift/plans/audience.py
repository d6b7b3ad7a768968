"""Audience jobs: nested profiles -> gender-labeled ad histories -> ad
vocabulary by chi-square -> sparse vectors -> naive Bayes and its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.operators import chi_square as chi
from adsift.operators import metrics as mt
from adsift.operators import models as md
from adsift.operators import profiles as pf
from adsift.operators import vectors as vc
from adsift.operators.ranking import vocabulary_index as number_best
from adsift.plans import sql_text
from adsift.sources import tables as tb
from adsift.sources import text_io as tio
from adsift.workspace import fresh_dir, materialize

AD_MIN_SUPPORT = 1
VOCABULARY_SIZE = 3000
TEST_FRACTION = 0.2


def scan_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return tb.scan_profiles(spark, base_dir)


def activity_gender_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.activity_gender_ads(scan_profiles(spark, base_dir))


def latest_demographic(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_profiles(spark, base_dir).select(
        pf.user_key().alias("user_key"), pf.latest_demographic(F.col("demographics")).alias("gender")
    )


def resolve_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.resolve_gender(scan_profiles(spark, base_dir))


def merged_ad_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.merged_ad_history(scan_profiles(spark, base_dir))


def user_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.user_histories(scan_profiles(spark, base_dir))


def user_ad_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.user_ad_counts(user_histories(spark, base_dir))


def _histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histories computed once and checkpointed: ad selection and vectorising
    both read them, and the profile folds are the costly part."""
    return materialize(user_histories(spark, base_dir))


def _ad_scores(histories: DataFrame) -> DataFrame:
    return chi.chi_square_scores(pf.history_corpus_tokens(histories), AD_MIN_SUPPORT)


def ad_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square of each ad against gender over the histories (support above 1)."""
    return _ad_scores(user_histories(spark, base_dir))


def vocabulary_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return number_best(ad_selection(spark, base_dir), VOCABULARY_SIZE)


def _bags(histories: DataFrame) -> tuple[DataFrame, DataFrame]:
    vocabulary = materialize(number_best(_ad_scores(histories), VOCABULARY_SIZE))
    return vc.bag_of_ads(histories, vocabulary), vocabulary


def bag_of_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bags(_histories(spark, base_dir))[0]


def min_active_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return vc.min_active_features(bag_of_ads(spark, base_dir))


def user_histories_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return tio.user_history_lines(user_histories(spark, base_dir))


def audience_libsvm_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return tio.libsvm_lines(bag_of_ads(spark, base_dir))


def _split(spark: SparkSession, base_dir: str) -> DataFrame:
    return md.stratified_split(min_active_features(spark, base_dir), test_fraction=TEST_FRACTION)


def _fitted_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The split examples (checkpointed: the model and its test both read them)
    and the vocabulary they were built on."""
    bags, vocabulary = _bags(_histories(spark, base_dir))
    split = md.stratified_split(vc.min_active_features(bags), test_fraction=TEST_FRACTION)
    return materialize(split), vocabulary


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return _split(spark, base_dir).select("user_key", "label", "split")


def audience_split_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """``split, line``: the LIBSVM line of every split example, by side."""
    split = _split(spark, base_dir)
    return split.select("split", vc.to_libsvm_line(F.col("label"), F.col("indices"), F.col("values")).alias("line"))


def _model(split: DataFrame, vocabulary: DataFrame) -> DataFrame:
    size = vocabulary.agg(F.count(F.lit(1))).scalar()
    return md.naive_bayes_table(split.filter(F.col("split") == "train"), size)


def naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    split, vocabulary = _fitted_split(spark, base_dir)
    return _model(split, vocabulary)


def held_out_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """``user_key, label, prediction`` of the test side, by the model fitted on the training side."""
    split, vocabulary = _fitted_split(spark, base_dir)
    model = materialize(_model(split, vocabulary))
    test = split.filter(F.col("split") == "test")
    return md.naive_bayes_predict(test, model).select("user_key", "label", "prediction")


def audience_model_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out predictions, with precision, recall and F1 per label written to ``<out_dir>/per_label_metrics``.

    ``out_dir`` is a new folder, by default one under the shared checkpoint folder.
    """
    predicted = materialize(held_out_predictions(spark, base_dir))
    mt.per_label_metrics(predicted).write.parquet(f"{out_dir or fresh_dir(spark, 'audience-report')}/per_label_metrics")
    return predicted


def per_label_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.per_label_metrics(materialize(held_out_predictions(spark, base_dir)))


def false_positive_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.false_positive_rate(materialize(held_out_predictions(spark, base_dir)))


def _completed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``row_id, user_key, gender, source, probability`` of every profile, and ``row_id`` with the ad ids of each activity.

    A known gender stays (``source`` is ``known``).  For the others the audience model predicts it
    from all ads in the profile's activities; without such ads the class priors decide.
    """
    shown = [F.col(f"{k}.impression.adId").alias(f"{k}_shown") for k in pf.ACTIVITY_KINDS]
    profiles = scan_profiles(spark, base_dir).select("*", pf.all_ads().alias("all_ads"), F.monotonically_increasing_id().alias("row_id"), *shown)
    kept = ["row_id", *[f"{k}_shown" for k in pf.ACTIVITY_KINDS]]
    summary = pf.profile_summary(profiles, ["all_ads", *kept])
    gender = pf.resolved_gender(summary)
    genders = materialize(summary.select(*kept, "user_key", gender.alias("gender"), pf.merged_ads(summary).alias("ads"), F.when(gender == "unknown", F.col("all_ads")).alias("all_ads")))
    known = genders.filter(F.col("gender") != "unknown")

    bags, vocabulary = _bags(known.filter(F.size("ads") > 0).select("user_key", "gender", "ads"))
    split = md.stratified_split(vc.min_active_features(bags), test_fraction=TEST_FRACTION)
    model = materialize(_model(materialize(split), vocabulary))
    key = F.struct("row_id", "user_key").alias("user_key")
    unknown = genders.filter(F.col("gender") == "unknown").select(key, F.lit(None).cast("string").alias("gender"), F.col("all_ads").alias("ads"))
    scored = md.naive_bayes_scores(vc.bag_of_ads(unknown, vocabulary), model)
    first, second = F.col("scores")[0], F.col("scores")[1]
    predicted = scored.select(
        "user_key.row_id",
        "user_key.user_key",
        F.when(first >= second, "1").otherwise("2").alias("gender"),
        F.lit("predicted").alias("source"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(first - second)))).alias("probability"),
    )
    kept_known = known.select("row_id", "user_key", "gender", F.lit("known").alias("source"), F.lit(None).cast("double").alias("probability"))
    return kept_known.unionByName(predicted), genders.select(*kept)


def audience_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """``user_key, gender, source, probability``: a known or predicted gender for every profile."""
    return _completed(spark, base_dir)[0].drop("row_id")


def campaign_audience_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whom each campaign ad reaches: its profiles and their activity by gender, known or predicted."""
    completed, activity = _completed(spark, base_dir)
    names = dict(zip(pf.ACTIVITY_KINDS, ("clicks", "actions", "tap_actions")))
    entries = F.expr("concat(" + ", ".join(f"transform(coalesce({k}_shown, array()), ad -> struct(ad AS ad_id, '{n}' AS kind))" for k, n in names.items()) + ")")
    seen = activity.select("row_id", F.inline(entries)).filter("ad_id IS NOT NULL")
    per_profile = seen.groupBy("row_id", "ad_id").agg(*[F.count_if(F.col("kind") == n).alias(n) for n in names.values()])
    return per_profile.join(completed, "row_id").groupBy("ad_id", "gender").agg(
        F.count(F.lit(1)).alias("profiles"), F.count_if(F.col("source") == "known").alias("known_profiles"), *[F.sum(n).alias(n) for n in names.values()]
    )


# ----------------------------------------------------------- reference SQL

SCAN_PROFILES_SQL = "SELECT userId, clicks, actions, tapActions, demographics FROM profiles"

_SUMMARY = f"""
SELECT {sql_text.user_key()} AS user_key, {sql_text.latest_demographic()} AS demo,
       {sql_text.activity_fold('clicks')} AS c, {sql_text.activity_fold('actions')} AS a,
       {sql_text.activity_fold('tapActions')} AS t
FROM profiles
"""

ACTIVITY_GENDER_ADS_SQL = f"""
WITH s AS ({_SUMMARY})
SELECT user_key, 'clicks' AS kind, c.gender AS gender, c.ads AS ads FROM s
UNION ALL SELECT user_key, 'actions', a.gender, a.ads FROM s
UNION ALL SELECT user_key, 'tapActions', t.gender, t.ads FROM s
"""

LATEST_DEMOGRAPHIC_SQL = f"SELECT {sql_text.user_key()} AS user_key, {sql_text.latest_demographic()} AS gender FROM profiles"

RESOLVE_GENDER_SQL = f"""
SELECT user_key, coalesce(CAST(coalesce(demo, c.gender, a.gender, t.gender) AS VARCHAR), 'unknown') AS gender
FROM ({_SUMMARY})
"""

MERGED_AD_HISTORY_SQL = f"SELECT user_key, list_concat(list_concat(c.ads, a.ads), t.ads) AS ads FROM ({_SUMMARY})"

USER_HISTORIES_SQL = f"""
SELECT user_key, gender, ads FROM (
  SELECT user_key, coalesce(CAST(coalesce(demo, c.gender, a.gender, t.gender) AS VARCHAR), 'unknown') AS gender,
         list_concat(list_concat(c.ads, a.ads), t.ads) AS ads
  FROM ({_SUMMARY}))
WHERE gender <> 'unknown' AND len(ads) > 0
"""

USER_AD_COUNTS_SQL = f"""
SELECT user_key, ad_id, count(*) AS count
FROM (SELECT user_key, unnest(ads) AS ad_id FROM ({USER_HISTORIES_SQL})) GROUP BY user_key, ad_id
"""

USER_HISTORIES_EXPORT_SQL = f"""
SELECT user_key, user_key || '|' || gender || '|' || array_to_string(ads, ' ') AS line FROM ({USER_HISTORIES_SQL})
"""

AD_SELECTION_SQL = sql_text.chi_square(
    f"SELECT gender AS label, list_transform(ads, lambda a: CAST(a AS VARCHAR)) AS tokens FROM ({USER_HISTORIES_SQL})",
    AD_MIN_SUPPORT,
)

VOCABULARY_INDEX_SQL = f"""
SELECT term, idx FROM (
  SELECT term, CAST(row_number() OVER (ORDER BY {sql_text.score_order(descending=True)}) AS INTEGER) AS idx
  FROM ({AD_SELECTION_SQL})) WHERE idx <= {VOCABULARY_SIZE}
"""

BAG_OF_ADS_SQL = f"""
WITH h AS MATERIALIZED (SELECT row_number() OVER () AS rid, user_key, gender, ads FROM ({USER_HISTORIES_SQL})),
cells AS (
  SELECT x.rid, v.idx, count(*) AS n
  FROM (SELECT rid, unnest(ads) AS ad FROM h) x JOIN ({VOCABULARY_INDEX_SQL}) v ON v.term = CAST(x.ad AS VARCHAR)
  GROUP BY x.rid, v.idx),
per AS (SELECT rid, list(idx ORDER BY idx) AS indices, list(CAST(n AS DOUBLE) ORDER BY idx) AS vals FROM cells GROUP BY rid)
SELECT h.user_key, CAST(CAST(h.gender AS INTEGER) - 1 AS DOUBLE) AS label,
       coalesce(per.indices, CAST([] AS INTEGER[])) AS indices, coalesce(per.vals, CAST([] AS DOUBLE[])) AS "values"
FROM h LEFT JOIN per ON per.rid = h.rid
"""

MIN_ACTIVE_FEATURES_SQL = f"SELECT * FROM ({BAG_OF_ADS_SQL}) WHERE len(indices) > 1"

STRATIFIED_SPLIT_SQL = f"""
SELECT user_key, label,
       CASE WHEN ('0x' || substr(md5('11:' || user_key), 1, 8))::BIGINT / 4294967296.0 >= 0.8 THEN 'test' ELSE 'train' END
         AS split
FROM ({MIN_ACTIVE_FEATURES_SQL}) WHERE label IN (0.0, 1.0)
"""

AUDIENCE_LIBSVM_EXPORT_SQL = f"""
SELECT user_key, CAST(CAST(label AS BIGINT) AS VARCHAR) ||
       coalesce(list_aggregate(list_transform(list_zip(indices, "values"),
                lambda p: ' ' || CAST(p[1] AS VARCHAR) || ':' || CAST(CAST(p[2] AS BIGINT) AS VARCHAR)), 'string_agg', ''), '')
       AS line
FROM ({BAG_OF_ADS_SQL})
"""

_SPLIT_EXAMPLES = f"""
SELECT *, CASE WHEN ('0x' || substr(md5('11:' || user_key), 1, 8))::BIGINT / 4294967296.0 >= 0.8
               THEN 'test' ELSE 'train' END AS split
FROM ({MIN_ACTIVE_FEATURES_SQL}) WHERE label IN (0.0, 1.0)
"""

AUDIENCE_SPLIT_EXPORT_SQL = f"""
SELECT split, CAST(CAST(label AS BIGINT) AS VARCHAR) ||
       coalesce(list_aggregate(list_transform(list_zip(indices, "values"),
                lambda p: ' ' || CAST(p[1] AS VARCHAR) || ':' || CAST(CAST(p[2] AS BIGINT) AS VARCHAR)), 'string_agg', ''), '')
       AS line
FROM ({_SPLIT_EXAMPLES})
"""

NAIVE_BAYES_SQL = f"""
WITH tr AS MATERIALIZED (SELECT * FROM ({_SPLIT_EXAMPLES}) WHERE split = 'train'),
vs AS (SELECT count(*) AS v FROM ({VOCABULARY_INDEX_SQL})),
tot AS (SELECT count(*) AS n FROM tr),
cls AS (SELECT CAST(unnest([0, 1]) AS DOUBLE) AS label),
nc AS (SELECT label, count(*) AS n_c FROM tr GROUP BY label),
cells AS (SELECT label, unnest(indices) AS feature, unnest("values") AS value FROM tr),
scj AS (SELECT label, feature, sum(value) AS s FROM cells GROUP BY label, feature),
sc AS (SELECT label, sum(s) AS s_c FROM scj GROUP BY label),
grid AS (SELECT cls.label, CAST(f.feature AS INTEGER) AS feature
         FROM cls CROSS JOIN (SELECT unnest(range(1, (SELECT v FROM vs) + 1)) AS feature) f)
SELECT g.label, g.feature,
       (coalesce(nc.n_c, 0) + 1.0) / ((SELECT n FROM tot) + 2.0) AS prior,
       (coalesce(scj.s, 0.0) + 1.0) / (coalesce(sc.s_c, 0.0) + (SELECT v FROM vs)) AS likelihood
FROM grid g LEFT JOIN nc ON nc.label = g.label LEFT JOIN sc ON sc.label = g.label
LEFT JOIN scj ON scj.label = g.label AND scj.feature = g.feature
"""

AUDIENCE_MODEL_REPORT_SQL = f"""
WITH model AS MATERIALIZED ({NAIVE_BAYES_SQL}),
te AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({_SPLIT_EXAMPLES}) WHERE split = 'test'),
cells AS (SELECT rid, unnest(indices) AS feature, unnest("values") AS value FROM te),
lp AS (SELECT label, max(ln(prior)) AS lp FROM model GROUP BY label),
sums AS (SELECT c.rid, m.label, sum(c.value * ln(m.likelihood)) AS s FROM cells c JOIN model m ON m.feature = c.feature
         GROUP BY c.rid, m.label),
scores AS (SELECT te.rid, lp.label, lp.lp + coalesce(sums.s, 0.0) AS score
           FROM te CROSS JOIN lp LEFT JOIN sums ON sums.rid = te.rid AND sums.label = lp.label),
best AS (SELECT rid, max(score) FILTER (WHERE label = 0) AS s0, max(score) FILTER (WHERE label = 1) AS s1
         FROM scores GROUP BY rid)
SELECT te.user_key, te.label, CASE WHEN b.s1 > b.s0 THEN 1.0 ELSE 0.0 END AS prediction
FROM te JOIN best b ON b.rid = te.rid
"""

_CONFUSION = f"""
WITH r AS MATERIALIZED ({AUDIENCE_MODEL_REPORT_SQL}),
labels AS (SELECT DISTINCT label FROM r),
c AS (SELECT l.label,
             (SELECT count(*) FROM r WHERE r.label = l.label AND r.prediction = l.label) AS tp,
             (SELECT count(*) FROM r WHERE r.prediction = l.label) AS n_pred,
             (SELECT count(*) FROM r WHERE r.label = l.label) AS n_label,
             (SELECT count(*) FROM r) AS total
      FROM labels l)
"""

PER_LABEL_METRICS_SQL = _CONFUSION + """,
m AS (SELECT label, CASE WHEN n_pred = 0 THEN 0.0 ELSE tp / n_pred END AS precision,
             CASE WHEN n_label = 0 THEN 0.0 ELSE tp / n_label END AS recall FROM c)
SELECT label, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""

FALSE_POSITIVE_RATE_SQL = _CONFUSION + """
SELECT label, CASE WHEN total - n_label = 0 THEN 0.0 ELSE (n_pred - tp) / (total - n_label) END AS fpr FROM c
"""

_COMPLETED = f"""
WITH model AS MATERIALIZED ({NAIVE_BAYES_SQL}),
vocabulary AS MATERIALIZED ({VOCABULARY_INDEX_SQL}),
p AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, {sql_text.user_key()} AS user_key,
         coalesce(CAST(coalesce({sql_text.latest_demographic()}, {sql_text.activity_fold('clicks')}.gender,
                  {sql_text.activity_fold('actions')}.gender, {sql_text.activity_fold('tapActions')}.gender) AS VARCHAR), 'unknown') AS gender,
         list_concat(coalesce(clicks, []), list_concat(coalesce(actions, []), coalesce(tapActions, []))) AS events,
         {{'clicks': clicks, 'actions': actions, 'tap_actions': tapActions}} AS activities
  FROM profiles),
ads AS (SELECT rid, e.impression.adId AS ad FROM (SELECT rid, unnest(events) AS e FROM p WHERE gender = 'unknown')),
sums AS (SELECT a.rid, m.label, sum(ln(m.likelihood)) AS s
         FROM ads a JOIN vocabulary v ON v.term = CAST(a.ad AS VARCHAR) JOIN model m ON m.feature = v.idx GROUP BY a.rid, m.label),
priors AS (SELECT label, ln(max(prior)) AS lp FROM model GROUP BY label),
s AS (SELECT p.rid, max(lp + coalesce(s, 0)) FILTER (WHERE priors.label = 0) AS s0,
             max(lp + coalesce(s, 0)) FILTER (WHERE priors.label = 1) AS s1
      FROM p CROSS JOIN priors LEFT JOIN sums ON sums.rid = p.rid AND sums.label = priors.label
      WHERE p.gender = 'unknown' GROUP BY p.rid)
SELECT p.rid, activities, user_key, CASE WHEN gender <> 'unknown' THEN gender WHEN s0 >= s1 THEN '1' ELSE '2' END AS gender,
       CASE WHEN gender <> 'unknown' THEN 'known' ELSE 'predicted' END AS source,
       CASE WHEN gender = 'unknown' THEN 1 / (1 + exp(-abs(s0 - s1))) END AS probability
FROM p LEFT JOIN s ON s.rid = p.rid
"""

AUDIENCE_COMPLETION_SQL = f"SELECT user_key, gender, source, probability FROM ({_COMPLETED})"

CAMPAIGN_AUDIENCE_REPORT_SQL = f"""
WITH c AS MATERIALIZED ({_COMPLETED}),
seen AS (
  SELECT rid, gender, source, unnest(activities.clicks).impression.adId AS ad_id, 1 AS clicks, 0 AS actions, 0 AS tap_actions FROM c
  UNION ALL SELECT rid, gender, source, unnest(activities.actions).impression.adId, 0, 1, 0 FROM c
  UNION ALL SELECT rid, gender, source, unnest(activities.tap_actions).impression.adId, 0, 0, 1 FROM c)
SELECT ad_id, gender, count(DISTINCT rid) AS profiles, count(DISTINCT rid) FILTER (WHERE source = 'known') AS known_profiles,
       sum(clicks)::BIGINT AS clicks, sum(actions)::BIGINT AS actions, sum(tap_actions)::BIGINT AS tap_actions
FROM seen WHERE ad_id IS NOT NULL GROUP BY ad_id, gender
"""
