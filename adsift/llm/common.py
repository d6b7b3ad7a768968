"""Helpers that the text-preparation operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.workspace import fresh_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts lineage, so lost executors re-read files instead of recomputing.
    The file sizes also tell Spark how large the table is: later joins
    broadcast it only when it is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def packed(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in one struct, ``row``, so an operator's own names can't clash with them."""
    return docs.select(F.struct("*").alias("row"))


def text_of(column: str | Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def same_key(left: Column, right: Column) -> Column:
    """Join condition under which NULL keys match each other."""
    return left.eqNullSafe(right)
