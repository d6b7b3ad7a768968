"""Exact deduplication by sorting whole texts.

Spark samples the texts for splitters, range-partitions the rows by them
and sorts each partition, which puts equal texts next to each other.
Neighbours are then compared in full, and the row with the largest id of each
run of equal texts stays.

A text with very many copies would fill one range, so such groups are settled
first: a pre-aggregated count per SHA-256 finds them, and their rows take the
group's size and surviving id from a small table and are spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift.llm.common import packed, read_table, stored, text_of

# At most this many groups are settled ahead of the sort, so their table
# (about 50 bytes a row) can always be broadcast.
MAX_HOT_GROUPS = 100_000
SPLITTER_CHARS = 32


def _hot_groups(docs: DataFrame, id_col: str, text_col: str, hot_rows: int) -> DataFrame:
    """``hot_sha, hot_id, hot_size`` of the groups with more than ``hot_rows`` copies."""
    least = max(hot_rows, docs.count() // MAX_HOT_GROUPS)
    groups = docs.groupBy(F.unhex(F.sha2(text_of(text_col), 256)).alias("hot_sha")).agg(
        F.max(id_col).alias("hot_id"), F.count(F.lit(1)).alias("hot_size")
    )
    return stored(groups.where(F.col("hot_size") > least), "hot-texts")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hot_rows: int = 5_000) -> DataFrame:
    """Every row of ``docs`` with what exact deduplication decides about it.

    Returns ``row`` (a struct of the input's columns, so any input names are
    fine), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are; NULL counts as the empty text.  One
    row of each group is kept: that with the largest id.  NULL ids rank below
    all others; of rows that share both text and id, one stays.  An empty
    table gives an empty result.
    """
    text = text_of(F.col("row")[text_col])
    hot = _hot_groups(docs, id_col, text_col, hot_rows)
    rows = packed(docs).withColumn("sha", F.unhex(F.sha2(text, 256)))
    rows = rows.join(F.broadcast(hot), F.col("sha") == F.col("hot_sha"), "left").drop("hot_sha")
    is_hot = F.col("hot_size").isNotNull()
    # The splitters are sampled on the driver, so they take the text's beginning and a hash, not
    # all of it.  Rows of settled groups leave the text order and spread out by their id.
    rows = rows.select(
        "*",
        F.when(~is_hot, text).alias("sort_text"),
        F.when(~is_hot, F.substring(text, 1, SPLITTER_CHARS)).alias("beginning"),
        F.xxhash64("sha", F.when(is_hot, F.col("row")[id_col])).alias("spread"),
    )
    ranged = rows.repartitionByRange("beginning", "spread")
    run = Window.partitionBy("beginning", "spread", "sort_text")
    newest = run.orderBy(F.col("row")[id_col].desc_nulls_last())
    place = F.row_number().over(newest)
    return ranged.select(
        "row",
        F.when(is_hot, F.col("hot_id")).otherwise(F.first(F.col("row")[id_col]).over(newest)).alias("keep_id"),
        F.when(is_hot, F.col("hot_size")).otherwise(F.count(F.lit(1)).over(run)).alias("group_size"),
        ((place == 1) & (~is_hot | F.col("row")[id_col].eqNullSafe(F.col("hot_id")))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with the same columns."""
    return mark_copies(docs, id_col, text_col).where("kept").select("row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays.

    One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return mark_copies(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
