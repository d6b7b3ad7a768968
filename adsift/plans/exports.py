"""Jobs that hand their rows on as files.

Each job computes its rows once, writes them as text into a new folder under the
shared checkpoint folder, in the format that the next stage reads, and returns
the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.operators.words import write_word_counts
from adsift.plans import audience, clicks, documents
from adsift.sources import text_io as tio
from adsift.workspace import fresh_dir, materialize


def _scores(spark: SparkSession, scores: DataFrame, name: str) -> DataFrame:
    """Write ``(term,score)`` lines in ascending score."""
    scores = materialize(scores)
    tio.write_term_scores(scores, fresh_dir(spark, name))
    return scores


def query_term_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scores(spark, clicks.query_term_selection(spark, base_dir), "query-terms")


def title_term_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scores(spark, clicks.title_term_selection(spark, base_dir), "title-terms")


def param_key_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scores(spark, clicks.param_key_selection(spark, base_dir), "param-keys")


def ad_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scores(spark, audience.ad_selection(spark, base_dir), "ads")


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies, also as ``(word,count)`` lines in ascending count."""
    counts = materialize(documents.word_count(spark, base_dir))
    write_word_counts(counts, fresh_dir(spark, "word-counts"))
    return counts


def user_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """User histories, also as ``user|gender|ads`` lines."""
    histories = materialize(audience.user_histories(spark, base_dir))
    tio.write_lines(tio.user_history_lines(histories).select("line"), fresh_dir(spark, "user-histories"))
    return histories


def user_history_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = materialize(audience.user_histories_export(spark, base_dir))
    tio.write_lines(lines.select("line"), fresh_dir(spark, "user-history-lines"))
    return lines


def libsvm_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = materialize(audience.audience_libsvm_export(spark, base_dir))
    tio.write_lines(lines.select("line"), fresh_dir(spark, "libsvm"))
    return lines


def libsvm_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The split examples as LIBSVM lines, training and test sets in folders of their own."""
    lines = materialize(audience.audience_split_export(spark, base_dir))
    folder = fresh_dir(spark, "libsvm-split")
    for side in ("train", "test"):
        tio.write_lines(lines.where(F.col("split") == side).select("line"), f"{folder}/{side}")
    return lines


def language_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of language-relevant words with the ``(term,score)`` line written for each, in ascending score.

    Line breaks inside a term are written as ``\\n`` and ``\\r``, so each term takes one line.
    """
    term = F.replace(F.replace("term", F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    line = F.concat(F.lit("("), term, F.lit(","), F.col("score").cast("string"), F.lit(")"))
    scores = materialize(documents.chi_square_terms(spark, base_dir).select("term", "score", line.alias("line")))
    lines = scores.orderBy("score")
    tio.write_lines(lines.select("line"), fresh_dir(spark, "language-vocabulary"))
    return lines
