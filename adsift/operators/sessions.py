"""Sessions: runs of a user's events without a long pause.

Events shrink to one row per user and time first.  A time's session starts at the latest time before it that
follows a pause.  Both the previous time and that start are looked up within buckets of time, so a busy
user's events spread over many tasks (see :mod:`adsift.operators.history`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsift.operators.history import DEFAULT_BUCKET_SECONDS, latest_until
from adsift.workspace import materialize


def sessions(events: DataFrame, counts: list[str], pause_seconds: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``user_id, session_start, session_end`` and the sums of ``counts`` over each session.

    ``events`` carries ``user_id, ts`` and the columns ``counts``; those without a user or time are left out.  Times at
    most ``pause_seconds`` apart, to the microsecond, share a session.
    """
    moments = events.filter("user_id IS NOT NULL AND ts IS NOT NULL").groupBy("user_id", "ts").agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    moments = materialize(moments.withColumn("_b", F.floor(F.unix_micros("ts") / (bucket_seconds * 1_000_000))))
    last = moments.groupBy("user_id", "_b").agg(F.max("ts").alias("_last"))
    last = last.select("user_id", "_b", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_b")).alias("_before"))
    inside = F.lag("ts").over(Window.partitionBy("user_id", "_b").orderBy("ts"))
    previous = moments.select("user_id", "ts", "_b", inside.alias("_inside")).join(last, ["user_id", "_b"])
    gap = F.unix_micros("ts") - F.unix_micros(F.coalesce("_inside", "_before"))
    starts = previous.filter(gap.isNull() | (gap > pause_seconds * 1_000_000)).select("user_id", "ts")
    placed = latest_until(moments.drop("_b"), starts, ["user_id"], F.lit(1), "_start", bucket_seconds)
    return placed.groupBy("user_id", F.col("_start.ts").alias("session_start")).agg(
        F.max("ts").alias("session_end"), *[F.sum(c).cast("long").alias(c) for c in counts]
    )
