"""Nested audience profiles: gender resolution and ad histories.

Every operator here is row-local: the folds run as higher-order functions
over a profile's own arrays, so flattening profiles needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIVITY_KINDS = ["clicks", "actions", "tapActions"]


def user_key(user_id: Column | str = "userId") -> Column:
    """The profile id as decimal text, ``'unknown'`` when NULL."""
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.coalesce(c.cast("string"), F.lit("unknown"))


def activity_fold(activities: Column) -> Column:
    """Fold an activity array in stored order into ``struct(gender, ads)``.

    Start with ``last = 0``, no gender and no ads.  An element (NULL elements
    and NULL impressions skipped; a NULL time read as 0) is accepted when its
    time is after ``last`` and it has a gender, or when it has an external
    gender.  Accepting sets the gender (the external one when the own gender is
    NULL), records a non-NULL ad id and moves ``last`` to its time, even
    backwards.  Ads come out newest accepted first.
    """
    events = F.filter(
        F.coalesce(activities, F.array()),
        lambda e: e.isNotNull() & e["impression"].isNotNull(),
    )
    start = F.struct(
        F.lit(0).cast("long").alias("last"),
        F.lit(None).cast("int").alias("gender"),
        F.array().cast("array<bigint>").alias("ads"),
    )

    def step(acc: Column, e: Column) -> Column:
        imp = e["impression"]
        ts = F.coalesce(imp["timeStampInSeconds"].cast("long"), F.lit(0).cast("long"))
        accept = ((ts > acc["last"]) & imp["gender"].isNotNull()) | imp["extGender"].isNotNull()
        return F.when(
            accept,
            F.struct(
                ts.alias("last"),
                F.coalesce(imp["gender"], imp["extGender"]).alias("gender"),
                F.when(imp["adId"].isNotNull(), F.concat(acc["ads"], F.array(imp["adId"]))).otherwise(acc["ads"]).alias("ads"),
            ),
        ).otherwise(acc)

    folded = F.aggregate(events, start, step)
    return F.struct(folded["gender"].alias("gender"), F.reverse(folded["ads"]).alias("ads"))


def latest_demographic(demographics: Column) -> Column:
    """Gender of the latest demographic record with a gender and a time above 0.

    A NULL time counts as 0; among equal latest times the first stored wins.
    """
    usable = F.filter(
        F.coalesce(demographics, F.array()),
        lambda d: d.isNotNull()
        & d["genderId"].isNotNull()
        & (F.coalesce(d["lastModifiedTimeInSeconds"], F.lit(0)) > 0),
    )
    start = F.struct(F.lit(0).cast("long").alias("ts"), F.lit(None).cast("int").alias("gender"))

    def step(acc: Column, d: Column) -> Column:
        ts = d["lastModifiedTimeInSeconds"].cast("long")
        return F.when(ts > acc["ts"], F.struct(ts.alias("ts"), d["genderId"].alias("gender"))).otherwise(acc)

    return F.aggregate(usable, start, step)["gender"]


def activity_gender_ads(profiles: DataFrame) -> DataFrame:
    """``user_key, kind, gender, ads``: one row per profile and activity kind."""
    per_kind = F.array(
        *[F.struct(F.lit(k).alias("kind"), activity_fold(F.col(k)).alias("fold")) for k in ACTIVITY_KINDS]
    )
    return profiles.select(user_key().alias("user_key"), F.inline(per_kind)).select(
        "user_key", "kind", F.col("fold.gender").alias("gender"), F.col("fold.ads").alias("ads")
    )


def profile_summary(profiles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``user_key, demographic_gender, <kind>_gender, <kind>_ads`` per profile row, and the columns ``keep``."""
    keep = keep or []
    cols = [user_key().alias("user_key"), latest_demographic(F.col("demographics")).alias("demographic_gender")]
    for k in ACTIVITY_KINDS:
        cols.append(activity_fold(F.col(k)).alias(f"_{k}"))
    folded = profiles.select(*cols, *keep)
    out = [*keep, F.col("user_key"), F.col("demographic_gender")]
    for k in ACTIVITY_KINDS:
        out += [F.col(f"_{k}.gender").alias(f"{k}_gender"), F.col(f"_{k}.ads").alias(f"{k}_ads")]
    return folded.select(*out)


def resolved_gender(summary: DataFrame) -> Column:
    """First known of demographics, clicks, actions, tap actions, as text."""
    first = F.coalesce(
        F.col("demographic_gender"), *[F.col(f"{k}_gender") for k in ACTIVITY_KINDS]
    )
    return F.coalesce(first.cast("string"), F.lit("unknown"))


def merged_ads(summary: DataFrame) -> Column:
    """Click, action and tap ads concatenated in that order, repeats kept."""
    return F.concat(*[F.col(f"{k}_ads") for k in ACTIVITY_KINDS])


def resolve_gender(profiles: DataFrame) -> DataFrame:
    s = profile_summary(profiles)
    return s.select("user_key", resolved_gender(s).alias("gender"))


def merged_ad_history(profiles: DataFrame) -> DataFrame:
    s = profile_summary(profiles)
    return s.select("user_key", merged_ads(s).alias("ads"))


def user_histories(profiles: DataFrame) -> DataFrame:
    """``user_key, gender, ads`` for profiles with a known gender and at least one ad.

    Profile rows sharing an id stay separate rows.
    """
    s = profile_summary(profiles)
    rows = s.select("user_key", resolved_gender(s).alias("gender"), merged_ads(s).alias("ads"))
    return rows.filter((F.col("gender") != "unknown") & (F.size("ads") > 0))


def all_ads() -> Column:
    """Every non-NULL ad id in a profile's activities, accepted or not, repeats kept."""
    kinds = [F.coalesce(F.col(f"{k}.impression.adId"), F.array().cast("array<bigint>")) for k in ACTIVITY_KINDS]
    return F.array_compact(F.concat(*kinds))


def user_ad_counts(histories: DataFrame) -> DataFrame:
    """``user_key, ad_id, count`` over all histories of a user key (partial sums)."""
    return (
        histories.select("user_key", F.explode("ads").alias("ad_id"))
        .groupBy("user_key", "ad_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def history_corpus_tokens(histories: DataFrame) -> DataFrame:
    """Histories as a chi-square corpus: label gender, tokens the ads as text."""
    return histories.select(
        F.col("gender").alias("label"),
        F.transform("ads", lambda a: a.cast("string")).alias("tokens"),
        F.lit(1).cast("long").alias("weight"),
    )
