"""Document term-selection jobs against their reference SQL and small goldens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adsift.operators import chi_square as chi
from adsift.plans import documents as d
from tests.oracle import assert_matches

CASES = [
    ("chi_square_terms", d.chi_square_terms, d.CHI_SQUARE_TERMS_SQL),
    ("chi_square_doc_freq", d.chi_square_doc_freq, d.CHI_SQUARE_DOC_FREQ_SQL),
    ("corpus_totals", d.corpus_totals, d.CORPUS_TOTALS_SQL),
    ("term_support", d.term_support, d.TERM_SUPPORT_SQL),
    ("term_class_counts", d.term_class_counts, d.TERM_CLASS_COUNTS_SQL),
    ("ranked_terms", d.ranked_terms, d.RANKED_TERMS_SQL),
    ("top_terms", d.top_terms, d.TOP_TERMS_SQL),
    ("quality_term_selection", d.quality_term_selection, d.QUALITY_TERM_SELECTION_SQL),
    ("word_count", d.word_count, d.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_matches(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def _toy(spark):
    rows = [("w", ["rain", "water"]), ("w", ["rain", "rain", "sun"]), ("s", ["ball", "water"]), ("s", ["ball"])]
    return chi.corpus(spark.createDataFrame(rows, "label string, tokens array<string>"), "label", "tokens")


def test_element_count_golden(spark):
    got = {r.term: r.score for r in chi.chi_square_scores(_toy(spark), 0).collect()}
    assert got == pytest.approx({"rain": 20.8, "ball": 12.48, "sun": 5.672727, "water": 3.84}, abs=1e-6)


def test_doc_freq_golden(spark):
    got = {r.term: r.score for r in chi.chi_square_doc_freq(_toy(spark), 0).collect()}
    assert got == pytest.approx({"rain": 4.2, "ball": 7.466667, "sun": 1.75, "water": 0.116667}, abs=1e-6)


def test_support_one_drops_sun_only(spark):
    got = {r.term: r.score for r in chi.chi_square_scores(_toy(spark), 1).collect()}
    assert set(got) == {"rain", "ball", "water"}
    assert got["rain"] == pytest.approx(20.8)


def test_weighted_documents_equal_repeated_ones(spark):
    rows = [("w", ["a", "b"]), ("w", ["a", "b"]), ("s", ["b"])]
    plain = chi.corpus(spark.createDataFrame(rows, "label string, tokens array<string>"), "label", "tokens")
    weighted = chi.corpus(
        spark.createDataFrame([("w", ["a", "b"], 2), ("s", ["b"], 1)], "label string, tokens array<string>, n long"),
        "label",
        "tokens",
        "n",
    )
    a = {r.term: r.score for r in chi.chi_square_scores(plain, 0).collect()}
    b = {r.term: r.score for r in chi.chi_square_scores(weighted, 0).collect()}
    assert a == pytest.approx(b)


def test_flagship_leaders(spark, sf001):
    top = d.top_terms(spark, sf001, 3).orderBy("rank").collect()
    assert [r.term for r in top] == ["the", "der", "de"]
    assert top[0].score == pytest.approx(7343391.068868, rel=1e-9)
    assert d.chi_square_terms(spark, sf001).count() == 7181


def test_word_count_line_rules(spark):
    # Made-up texts exercising line breaks, doubled, leading and trailing spaces.
    texts = spark.createDataFrame([("a  b\n\n   \r\nx ",), (" a",), (None,)], "text string")
    from adsift.operators.words import word_count

    got = {r.word: r["count"] for r in word_count(texts).collect()}
    assert got == {"a": 2, "": 3, "b": 1, "x": 1}


def test_ranked_terms_is_dense_and_ordered(spark, sf001):
    ranked = d.ranked_terms(spark, sf001)
    stats = ranked.agg(F.min("rank"), F.max("rank"), F.count("*"), F.countDistinct("rank")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
