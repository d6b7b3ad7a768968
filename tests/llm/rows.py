"""Small document tables made up for the tests, with the odd rows that real ones have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The extra columns have names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id long, kept string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "a", len(r[1] or ""), "x", 7, "y") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def pairs(docs: DataFrame) -> list[tuple]:
    """``(doc_id, text)`` of all rows, sorted."""
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=repr)
