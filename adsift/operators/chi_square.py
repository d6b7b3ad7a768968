"""Chi-square relevance of terms to class labels.

Input is a *corpus*: one row per document with ``label string``,
``tokens array<string>`` and an optional ``weight bigint`` (a document that
stands for ``weight`` identical documents; pre-aggregating repeated documents
this way shrinks the exploded token stream without changing any count).

Two statistics share one scoring core::

    score(t) = sum over every class c of N (a N - C T)^2 / (C (N - C) T (N - T))

with a zero denominator adding 0.

* :func:`chi_square_scores` uses the project's own element counts: every
  document contributes its tokens *and its label* as elements, so ``N`` counts
  tokens plus one per document, ``T(t)`` counts elements equal to ``t``
  (labels included), ``C(c)`` counts documents and ``a(t, c)`` counts token
  occurrences.
* :func:`chi_square_doc_freq` uses document-frequency margins: ``N`` is the
  number of distinct (document, term) pairs, ``C(c)`` the pairs in class
  ``c``, ``T(t)`` and ``a(t, c)`` documents containing ``t``.

Plan shape.  Tokens are exploded once and counted per (term, label) with
map-side partial aggregation, so a very frequent term never concentrates raw
rows in one task.  Classes in which a term never occurs contribute
``N C T / ((N - C)(N - T))`` each; their sum is written in closed form from
three corpus-wide scalars, so scoring touches only the (term, class) cells that
occur and needs no product of terms and classes.  The scalars are scalar
subqueries evaluated once by Spark, not values collected by the caller.  The
(term, label) count table is checkpointed, so the corpus is read only once
even though the class margins and the scores both derive from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsift.workspace import materialize


def corpus(df: DataFrame, label: Column | str, tokens: Column | str, weight: Column | str | None = None) -> DataFrame:
    """Normalise a table into ``label, tokens, weight`` corpus rows."""
    lab = F.col(label) if isinstance(label, str) else label
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    if weight is None:
        w = F.lit(1).cast("long")
    else:
        w = (F.col(weight) if isinstance(weight, str) else weight).cast("long")
    return df.select(
        lab.cast("string").alias("label"),
        F.coalesce(tok, F.array().cast("array<string>")).alias("tokens"),
        w.alias("weight"),
    )


def element_counts(docs: DataFrame) -> DataFrame:
    """``term, label, a, as_label``: token occurrences and label occurrences.

    Each document's label element is appended to its tokens as a NULL marker
    (tokens never contain NULL), so one explode and one partial aggregate
    count both; the marker rows are then renamed to the label.  A string that
    is both a token and a label of the same class keeps two rows, which every
    consumer sums.  Counts of parts of a corpus add up to those of the whole (see :func:`merge_counts`).
    """
    elements = docs.select(
        "label", "weight", F.explode(F.concat("tokens", F.array(F.lit(None).cast("string")))).alias("term")
    )
    counted = elements.groupBy("term", "label").agg(F.sum("weight").alias("n"))
    is_label = F.col("term").isNull()
    return counted.select(
        F.coalesce(F.col("term"), F.col("label")).alias("term"),
        "label",
        F.when(is_label, F.lit(0)).otherwise(F.col("n")).alias("a"),
        F.when(is_label, F.col("n")).otherwise(F.lit(0)).alias("as_label"),
    )


def corpus_totals(docs: DataFrame) -> DataFrame:
    """Per label: ``documents`` (C) and ``elements`` (tokens plus one per document).

    The sum of ``elements`` over labels is ``N``.  Computed per document, before
    any explode, so it is one narrow pass plus a tiny aggregate.
    """
    return docs.groupBy("label").agg(
        F.sum("weight").alias("documents"),
        F.sum((F.size("tokens") + F.lit(1)) * F.col("weight")).alias("elements"),
    )


def term_support(docs: DataFrame, min_support: int = 5) -> DataFrame:
    """Occurrences ``support`` of every element string (labels and the empty token
    included), kept when strictly above ``min_support``."""
    counts = element_counts(docs)
    return (
        counts.groupBy("term")
        .agg(F.sum(F.col("a") + F.col("as_label")).alias("support"))
        .filter(F.col("support") > F.lit(min_support))
    )


def term_class_counts(docs: DataFrame) -> DataFrame:
    """Sparse contingency table: token occurrences per (term, label); no empty token."""
    exploded = docs.select("label", "weight", F.explode("tokens").alias("term")).filter(F.col("term") != "")
    return exploded.groupBy("term", "label").agg(F.sum("weight").alias("count"))


def chi_square_scores(docs: DataFrame, min_support: int = 5) -> DataFrame:
    """``term, score`` with the project's own element counts.

    Only strings that occur as non-empty tokens get a row; ``T`` (labels
    included) must be strictly above ``min_support``.  ``N`` and ``C`` are taken
    over the whole corpus, before the support filter.
    """
    return scores_from_counts(element_counts(docs), min_support)


def merge_counts(counts: DataFrame) -> DataFrame:
    """One table of :func:`element_counts` from those of several parts of a corpus."""
    return counts.groupBy("term", "label").agg(F.sum("a").alias("a"), F.sum("as_label").alias("as_label"))


def scores_from_counts(counts: DataFrame, min_support: int = 5) -> DataFrame:
    """The scores of :func:`chi_square_scores` from a corpus's :func:`element_counts`."""
    counts = materialize(counts)
    classes = materialize(
        counts.groupBy("label").agg(
            F.sum("as_label").alias("size"), F.sum(F.col("a") + F.col("as_label")).alias("elements")
        )
    )
    n_total = classes.agg(F.sum("elements")).scalar()
    # C(c) counts documents while N counts elements, so N is passed on its own.
    return _score_with_n(
        counts.select("term", "label", "a", (F.col("a") + F.col("as_label")).alias("t_part")).filter(F.col("term") != ""),
        classes,
        n_total,
        min_support,
    )


def _score_with_n(cells: DataFrame, classes: DataFrame, n: Column, min_support: int) -> DataFrame:
    """Shared scoring core.

    ``cells``: ``term, label, a, t_part`` where ``t_part`` sums to ``T(t)`` over a
    term's rows and ``a > 0`` marks a cell where the term occurs as a token.
    ``classes``: ``label, size`` with ``size`` = C(c); ``n`` is the scalar N.
    """
    classes = classes.select("label", F.col("size").cast("double").alias("size"))
    n = n.cast("double")
    eligible = (F.col("size") > 0) & (F.col("size") < n)
    k_const = classes.agg(F.sum(F.when(eligible, F.col("size") / (n - F.col("size"))))).scalar()
    m_const = classes.agg(F.count(F.when(eligible, F.lit(1)))).scalar()

    # Each term's cells are summed by class size and count: terms with the same counts then
    # get the same score to the last bit, and tie.
    occurring = cells.join(classes, "label", "left")
    per_term = occurring.groupBy("term").agg(
        F.sum("t_part").cast("double").alias("t"),
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("a") > 0,
                    F.struct(F.col("size"), F.col("a").cast("double").alias("a")),
                )
            )
        ).alias("hits"),
    )
    # Scalar subqueries cannot appear inside higher-order functions, so the
    # corpus-wide values are attached as columns first.
    per_term = (
        per_term.filter((F.col("t") > F.lit(min_support)) & (F.size("hits") > 0))
        .withColumn("_n", n)
        .withColumn("_k", F.coalesce(k_const, F.lit(0.0)))
        .withColumn("_m", m_const)
    )
    t, n_col = F.col("t"), F.col("_n")

    def contribution(cell: Column) -> Column:
        a, c = cell["a"], cell["size"]
        return F.when(
            (c > 0) & (c < n_col) & (t < n_col),
            n_col * F.pow(a * n_col - c * t, 2) / (c * (n_col - c) * t * (n_col - t)),
        ).otherwise(F.lit(0.0))

    live = F.filter("hits", lambda h: (h["size"] > 0) & (h["size"] < n_col))
    direct = F.aggregate("hits", F.lit(0.0), lambda acc, h: acc + contribution(h))
    seen_share = F.aggregate(live, F.lit(0.0), lambda acc, h: acc + h["size"] / (n_col - h["size"]))
    unseen_share = F.when(F.size(live) >= F.col("_m"), F.lit(0.0)).otherwise(F.col("_k") - seen_share)
    absent = F.when(t < n_col, n_col * t / (n_col - t) * unseen_share).otherwise(F.lit(0.0))
    return per_term.select("term", (direct + absent).alias("score"))


def chi_square_doc_freq(docs: DataFrame, min_support: int = 5) -> DataFrame:
    """``term, score`` with document-frequency margins; labels are not terms.

    Repeating a token inside a document changes nothing: each document's terms
    are its distinct non-empty tokens.
    """
    distinct_docs = docs.select(
        "label",
        "weight",
        F.array_distinct(F.filter("tokens", lambda x: x != "")).alias("tokens"),
    )
    exploded = distinct_docs.select("label", "weight", F.explode("tokens").alias("term"))
    cells = materialize(exploded.groupBy("term", "label").agg(F.sum("weight").alias("a")))
    classes = materialize(cells.groupBy("label").agg(F.sum("a").alias("size")))
    n_total = cells.agg(F.sum("a")).scalar()
    return _score_with_n(
        cells.select("term", "label", "a", F.col("a").alias("t_part")),
        classes,
        n_total,
        min_support,
    )
