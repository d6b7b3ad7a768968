"""Term selection over a labeled document collection.

The collection holds documents in several languages; ``lang`` is the class
label.  These jobs pick the words that best separate the languages (or, with
quality labels, good documents from bad ones) by chi-square relevance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import space_pieces
from adsift.operators import chi_square as chi
from adsift.plans import sql_text
from adsift.operators.ranking import ranked_terms as rank_ascending
from adsift.operators.ranking import top_terms as best_terms
from adsift.operators.words import word_count as count_words
from adsift.sources.tables import read_table

MIN_SUPPORT = 5


def language_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per row with both text and language; tokens keep empty pieces."""
    docs = read_table(spark, base_dir, "documents").filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    return chi.corpus(docs, "lang", space_pieces("text"))


def corpus_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return chi.corpus_totals(language_corpus(spark, base_dir))


def term_support(spark: SparkSession, base_dir: str) -> DataFrame:
    return chi.term_support(language_corpus(spark, base_dir), MIN_SUPPORT)


def term_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return chi.term_class_counts(language_corpus(spark, base_dir))


def chi_square_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square of every word against the document language (support above 5)."""
    return chi.chi_square_scores(language_corpus(spark, base_dir), MIN_SUPPORT)


def chi_square_doc_freq(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document-frequency form of the statistic over the same corpus."""
    return chi.chi_square_doc_freq(language_corpus(spark, base_dir), MIN_SUPPORT)


def ranked_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """All language-relevance scores in ascending order with their rank."""
    return rank_ascending(chi_square_terms(spark, base_dir))


def top_terms(spark: SparkSession, base_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` most language-relevant words."""
    return best_terms(chi_square_terms(spark, base_dir), k)


def quality_term_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square of words against the binary quality label of labeled documents."""
    docs = read_table(spark, base_dir, "documents").filter(F.col("text").isNotNull())
    labels = read_table(spark, base_dir, "labels").filter(F.col("quality").isNotNull())
    labeled = docs.join(labels.select("doc_id", "quality"), "doc_id")
    return chi.chi_square_scores(chi.corpus(labeled, "quality", space_pieces("text")), MIN_SUPPORT)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies over all document texts, ascending."""
    return count_words(read_table(spark, base_dir, "documents"), "text")


# ----------------------------------------------------------- reference SQL

_LANGUAGE_DOCS = (
    "SELECT lang AS label, string_split(text, ' ') AS tokens FROM documents "
    "WHERE lang IS NOT NULL AND text IS NOT NULL"
)

CHI_SQUARE_TERMS_SQL = sql_text.chi_square(_LANGUAGE_DOCS, MIN_SUPPORT)

CHI_SQUARE_DOC_FREQ_SQL = sql_text.chi_square_doc_freq(_LANGUAGE_DOCS, MIN_SUPPORT)

CORPUS_TOTALS_SQL = f"""
SELECT label, count(*) AS documents, CAST(sum(len(tokens) + 1) AS BIGINT) AS elements
FROM ({_LANGUAGE_DOCS}) GROUP BY label
"""

TERM_SUPPORT_SQL = f"""
WITH docs AS ({_LANGUAGE_DOCS}),
elems AS (SELECT unnest(tokens) AS term FROM docs UNION ALL SELECT label FROM docs)
SELECT term, count(*) AS support FROM elems GROUP BY term HAVING count(*) > {MIN_SUPPORT}
"""

TERM_CLASS_COUNTS_SQL = f"""
WITH pieces AS (SELECT label, unnest(tokens) AS term FROM ({_LANGUAGE_DOCS}))
SELECT term, label, count(*) AS count FROM pieces WHERE term <> '' GROUP BY term, label
"""

RANKED_TERMS_SQL = f"""
SELECT term, score, row_number() OVER (ORDER BY {sql_text.score_order()}) AS rank
FROM ({CHI_SQUARE_TERMS_SQL})
"""

TOP_TERMS_SQL = f"""
SELECT term, score, rank FROM (
  SELECT term, score, CAST(row_number() OVER (ORDER BY {sql_text.score_order(descending=True)}) AS INTEGER) AS rank
  FROM ({CHI_SQUARE_TERMS_SQL})) WHERE rank <= 1000
"""

QUALITY_TERM_SELECTION_SQL = sql_text.chi_square(
    "SELECT CAST(l.quality AS VARCHAR) AS label, string_split(d.text, ' ') AS tokens "
    "FROM documents d JOIN labels l ON l.doc_id = d.doc_id "
    "WHERE d.text IS NOT NULL AND l.quality IS NOT NULL",
    MIN_SUPPORT,
)

WORD_COUNT_SQL = r"""
WITH lines AS (
  SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents WHERE text IS NOT NULL),
words AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM lines)
SELECT word, count(*) AS count FROM words GROUP BY word
"""


def run_word_count(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the word counts of all document texts as lines in ascending count."""
    from adsift.operators.words import write_word_counts

    write_word_counts(word_count(spark, base_dir), out_dir)


def run_language_term_selection(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write language-relevance scores as ``(term,score)`` lines in ascending score."""
    from adsift.sources.text_io import write_term_scores

    write_term_scores(chi_square_terms(spark, base_dir), out_dir)
