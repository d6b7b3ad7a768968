"""Paged, restartable ingestion of contextual training rows.

A page is the next ``page_size`` rows with object type 3 in ascending id, above
the cursor.  One distributed pass numbers all waiting rows, so many pages land
together: the number of Spark jobs doesn't depend on the number of pages.  The
rows and the cursor after each page land in one step (:class:`Landing`).  A stop at any
point is harmless: a restart goes on from the last cursor that landed, and no
row is lost or landed twice.

The source is any DataFrame over the table — ``spark.read.jdbc(...)`` for a
database (the id predicate is pushed into the database query) or a Parquet
scan (the predicate prunes row groups).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.operators.ranking import global_rank
from adsift.workspace import Landing

CONTEXTUAL = 3
LANDED_COLUMNS = ["id", "isClick", "searchID", "adID", "position", "histctr"]
LANDED_SCHEMA = "id bigint, isClick int, searchID bigint, adID bigint, position int, histctr double, page int"
CURSOR_SCHEMA = "page int, last_id bigint, rows bigint"


@dataclass(frozen=True)
class Cursor:
    page: int
    last_id: int


def read_cursor(landing: Landing) -> Cursor:
    """The last landed page and id; page 0 and id 0 before the first page."""
    row = landing.read("cursors", CURSOR_SCHEMA).orderBy(F.col("page").desc()).first()
    return Cursor(row["page"], row["last_id"]) if row else Cursor(0, 0)


def jdbc_source(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The training table read from a database over JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {})


def ingest_pages(source: DataFrame, landing: Landing, page_size: int = 100, max_pages: int | None = None) -> Cursor:
    """Land all pages after the stored cursor (or the next ``max_pages``); return the new cursor.

    Without new rows nothing lands and the cursor stays.
    """
    cursor = read_cursor(landing)
    waiting = source.filter((F.col("objectType") == CONTEXTUAL) & (F.col("id") > cursor.last_id)).select(*LANDED_COLUMNS)
    if max_pages is not None:
        waiting = waiting.orderBy("id").limit(max_pages * page_size)
    page = F.lit(cursor.page) + F.ceil(F.col("place") / page_size)
    pages = global_rank(waiting, [F.col("id").asc()], "place").select(*LANDED_COLUMNS, page.cast("int").alias("page"))

    folder = landing.new_folder()
    pages.write.parquet(f"{folder}/rows")
    landed = landing.spark.read.schema(LANDED_SCHEMA).parquet(f"{folder}/rows")
    landed.groupBy("page").agg(F.max("id").alias("last_id"), F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/cursors")
    last = landing.spark.read.schema(CURSOR_SCHEMA).parquet(f"{folder}/cursors").orderBy(F.col("page").desc()).first()
    if last is None:
        return cursor
    landing.record(last["page"], folder)
    return Cursor(last["page"], last["last_id"])


def landed_rows(landing: Landing) -> DataFrame:
    """Every landed row with its ``page``."""
    return landing.read("rows", LANDED_SCHEMA)
