"""Total orders, top-k and vocabulary numbering of scored terms.

Ties are always broken by the term itself in code-point order (Spark compares
strings by their UTF-8 bytes, which is code-point order), so results never
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsift.workspace import materialize

_IN_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def score_order(score: str = "score", descending: bool = False, term: str = "term") -> list[Column]:
    """Order columns for scores, then terms ascending."""
    s = F.col(score)
    return [s.desc() if descending else s.asc(), F.col(term).asc()]


def earlier_totals(sizes: DataFrame, cols: list[str]) -> DataFrame:
    """``_part, _before_<c>``: the sums of ``cols`` over all earlier partitions.

    ``sizes`` has one row for each partition, so one task can order it.
    """
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in cols])


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without funnelling them through one task.

    Rows are range-partitioned on the order and sorted inside each partition;
    the partition index and in-partition position come from
    ``monotonically_increasing_id``.  The positioned rows are checkpointed, so that
    the row counts of the partitions and the ranks rest on the same ranges.  ``order`` must
    be a total order (end with a unique key).
    """
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    positioned = materialize(ranged.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright("_mid", _IN_PARTITION_BITS)
    positioned = positioned.withColumn("_part", part).withColumn("_pos", F.col("_mid") - F.shiftleft(part, _IN_PARTITION_BITS))
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("rows"))
    numbered = positioned.join(F.broadcast(earlier_totals(sizes, ["rows"])), "_part")
    return numbered.withColumn(rank_col, (F.col("_before_rows") + F.col("_pos") + F.lit(1)).cast("long")).drop(
        "_mid", "_part", "_pos", "_before_rows"
    )


def ranked_terms(scores: DataFrame) -> DataFrame:
    """``term, score, rank``: rank 1 is the lowest score, ties by term."""
    return global_rank(scores, score_order()).select("term", "score", "rank")


def top_terms(scores: DataFrame, k: int = 1000) -> DataFrame:
    """``term, score, rank``: the best ``k`` by descending score, ties by term.

    ``k = -1`` keeps every term (and ranks them with :func:`global_rank`).  For
    a positive ``k`` the result is at most ``k`` rows, produced by Spark's
    bounded top-k operator, so numbering it in one task is cheap.
    """
    order = score_order(descending=True)
    if k < 0:
        return global_rank(scores, order).select("term", "score", F.col("rank").cast("int").alias("rank"))
    best = scores.orderBy(*order).limit(k)
    return best.select(
        "term",
        "score",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def vocabulary_index(scores: DataFrame, size: int = 3000) -> DataFrame:
    """``term, idx``: the ``size`` best terms numbered 1..size in descending score."""
    return top_terms(scores, size).select("term", F.col("rank").alias("idx"))
