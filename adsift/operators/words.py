"""Word frequencies of a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.functions import text_lines, trailing_trimmed_pieces


def word_count(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, count`` over every line of every text, in ascending count.

    Texts are cut into lines at any line break, as a text-file reader does;
    each line is split on single spaces with trailing empty pieces dropped, so
    an empty line is one empty word and a line of spaces is none.  Counting is
    a partial (map-side) aggregate, and the final order is a range-partitioned
    sort, so no step gathers the vocabulary in one task.
    """
    lines = texts.select(F.explode(text_lines(text_col)).alias("line"))
    words = lines.select(F.explode(trailing_trimmed_pieces("line")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy("count", "word")


def format_word_counts(counts: DataFrame) -> DataFrame:
    """One ``(word,count)`` text line per word, keeping the ascending order."""
    return counts.select(F.format_string("(%s,%d)", "word", "count").alias("value"))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write the counts as text lines in ascending count."""
    format_word_counts(counts).write.mode("errorifexists").text(path)
