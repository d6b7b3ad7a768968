"""Click probabilities of later impressions, learned from earlier data only.

Everything before the cutoff may teach, nothing after it: labels at or after the cutoff
are hidden before any feature or model is computed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import parse_click_time
from adsift.operators import clicks as ck
from adsift.plans import click_features as cf
from adsift.workspace import fresh_dir, materialize

CUTOFF = "2015-05-14 00:00:00"
MIN_PROBABILITY = 1e-6

# Slots that mean the same before and after the cutoff.  Ids would only name rows, and the ad's click
# total would hold the label of the very row it describes.
COUNTS_AND_AMOUNTS = [
    "query_term_count", "ad_title_length", "ad_price", "shared_keys",
    "ad_cat_price", "search_cat_price", "prior_visits", "prior_phone_requests",
]
PLAIN = ["position", "is_user_logged_on", "query_title_dice", "ad_cat_higher", "search_cat_level", "ad_cat_level"]


def _inputs(features: Column) -> Column:
    """The model's inputs: amounts on a log scale, the historical click rate as log odds, and the first position."""
    slot = {name: features[i] for i, name in enumerate(cf.FEATURE_NAMES)}
    rate = F.least(F.greatest(slot["hist_ctr"], F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.array(
        F.log(rate / (F.lit(1.0) - rate)),
        (slot["hist_ctr"] == 0).cast("double"),
        (slot["position"] == 1).cast("double"),
        *[F.log1p(F.greatest(slot[name], F.lit(0.0))) for name in COUNTS_AND_AMOUNTS],
        *[slot[name] for name in PLAIN],
    )


def _examples(t: cf.ClickTables, cutoff: str) -> DataFrame:
    """Examples of all timed impressions that train (``later`` false) or await a forecast (``later`` true)."""
    times = t.searches.select("search_id", parse_click_time("search_date").alias("ts")).filter(F.col("ts").isNotNull())
    later = F.unix_micros("ts") >= F.unix_micros(F.lit(f"{cutoff}+00:00").cast("timestamp"))
    timed = ck.contextual_impressions(t.impressions).join(times.select("search_id", later.alias("later")), "search_id")
    hidden = timed.withColumn("observed", F.col("is_click")).withColumn("is_click", F.when(F.col("later"), 0).otherwise(F.col("is_click")))
    # No input of the model rests on term scores.
    none = hidden.select(F.lit("").alias("term"), F.lit(0.0).alias("score")).limit(0)
    return cf.click_feature_table(
        cf.ClickTables(hidden, t.searches, t.ads, t.users, t.categories, t.locations, t.visits, t.phone_requests),
        cf.TermScores(none, none, none),
        keep=("later", "observed"),
    )


def log_loss(probability: Column) -> Column:
    """Mean log loss of ``probability`` over the rows with a label, as an aggregate."""
    hit = F.when(F.col("is_click") == 1, probability).when(F.col("is_click").isNotNull(), F.lit(1.0) - probability)
    return F.avg(-F.log(hit))


def click_probability_forecast(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """``search_id, ad_id, position, is_click, probability`` of every contextual impression from ``cutoff`` (UTC) on.

    ``out_dir/report`` receives the log loss over the labeled rows, and that of the earlier click rate predicted everywhere.
    """
    out_dir = out_dir or fresh_dir(spark, "click-forecast")
    examples = _examples(cf.ClickTables.read(spark, base_dir), cutoff)
    examples = materialize(examples.select("search_id", "ad_id", "position", "observed", "label", "later", _inputs(F.col("features")).alias("inputs")))
    vectors = examples.withColumn("x", array_to_vector("inputs"))
    model = LogisticRegression(featuresCol="x", labelCol="label", regParam=1e-4, maxIter=100).fit(vectors.filter(~F.col("later")).select("x", "label"))

    p = vector_to_array("probability")[1]
    forecast = model.transform(vectors.filter("later")).select(
        "search_id",
        "ad_id",
        "position",
        F.col("observed").alias("is_click"),
        F.least(F.greatest(p, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)).alias("probability"),
    )
    forecast = materialize(forecast)
    rate = F.least(F.greatest(examples.filter(~F.col("later")).agg(F.avg("label")).scalar(), F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY))
    report = forecast.withColumn("rate", rate).agg(
        F.count("is_click").alias("labeled"), log_loss(F.col("probability")).alias("log_loss"), log_loss(F.col("rate")).alias("log_loss_of_rate")
    )
    report.write.parquet(f"{out_dir}/report")
    return forecast
