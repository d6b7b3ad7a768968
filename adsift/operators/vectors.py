"""Sparse count vectors over a bounded vocabulary (at most a few thousand
entries, broadcast as a hash table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bag_of_ads(histories: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``user_key, label, indices, values`` per history row.

    ``label`` is the gender code minus one; for each distinct ad with an index,
    ``indices`` holds the index (ascending) and ``values`` how often the ad
    occurs in the history.  Ads outside the vocabulary are skipped.

    The vocabulary is bounded (the top-k ads), so it is broadcast as a hash
    table; each row's ads are looked up once and regrouped by a row id, since
    history rows have no key of their own.
    """
    keyed = histories.withColumn("_row", F.monotonically_increasing_id())
    ads = keyed.select("_row", "user_key", "gender", F.explode_outer("ads").alias("_ad"))
    vocab = F.broadcast(vocabulary.select(F.col("term").alias("_term"), F.col("idx").alias("_idx")))
    matched = ads.join(vocab, F.col("_ad").cast("string") == F.col("_term"), "left")
    row = ["_row", "user_key", "gender"]
    counts = matched.groupBy(*row, "_idx").agg(F.count(F.lit(1)).cast("double").alias("n"))
    found = counts.groupBy(*row).agg(F.array_sort(F.collect_list(F.when(F.col("_idx").isNotNull(), F.struct("_idx", "n")))).alias("_found"))
    return found.select(
        "user_key",
        (F.col("gender").cast("int") - F.lit(1)).cast("double").alias("label"),
        F.col("_found._idx").alias("indices"),
        F.col("_found.n").alias("values"),
    )


def min_active_features(examples: DataFrame, minimum: int = 2) -> DataFrame:
    """Examples with at least ``minimum`` stored features (more than one by default)."""
    return examples.filter(F.size("indices") >= minimum)


def to_libsvm_line(label: Column, indices: Column, values: Column) -> Column:
    """``label idx:value ...`` with integer label and counts; indices as given (1-based)."""
    pairs = F.transform(
        F.arrays_zip(indices.alias("i"), values.alias("v")),
        lambda p: F.concat(p["i"].cast("string"), F.lit(":"), p["v"].cast("long").cast("string")),
    )
    return F.concat_ws(" ", label.cast("long").cast("string"), pairs)
