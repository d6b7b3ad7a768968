"""Document quality by pairwise ranking.

A Bradley-Terry model gives each document a strength, here a weighted sum of features of its text, so that
the chance that document a is better than document b is the logistic function of the difference of their
strengths.  The weights are learned from preference pairs, each a document labelled good
against one labelled bad, by logistic loss on the differences of their features.  The cut between good and
bad is the quantile of strengths that agrees best with the labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import packed, read_table, stored, text_of
from adsift.operators.ranking import global_rank

PAIRS_PER_TEXT = 8
QUANTILES = 200
CUT_SCORE = 0.3  # the score of a document whose strength is right at the cut

_WORDS = "split(trim(BOTH ' ' FROM regexp_replace(text, '[\\\\x20\\\\x09-\\\\x0D]+', ' ')), ' ')"
# Of each text: shares of its characters, shares of its words, and their usual length.  All are damped in
# short texts, where one full stop or one repeated word means little.
FEATURES = {
    "upper_case": "length(regexp_replace(text, '\\\\P{Lu}+', '')) / (40 + length(text))",
    "symbols": "length(regexp_replace(text, '[\\\\p{L}\\\\p{M}\\\\p{N}\\\\x20\\\\x09-\\\\x0D]+', '')) / (40 + length(text))",
    "digits": "length(regexp_replace(text, '\\\\P{N}+', '')) / (40 + length(text))",
    "repeated_words": "(size(words) - size(array_distinct(words))) / (10 + size(words))",
    "echoed_words": "size(filter(words, (w, i) -> i > 0 AND w = words[greatest(i, 1) - 1])) / (10 + size(words))",
    "word_length": "(240 + length(text)) / (40 + size(words))",
}


def with_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``row``, with its ``features`` as an array of doubles in the order of ``FEATURES``.

    A NULL text counts as empty, and an empty text as one empty word.
    """
    texts = packed(docs).withColumn("text", text_of(F.col("row")[text_col])).withColumn("words", F.expr(_WORDS))
    return texts.select("row", F.array(*[F.expr(f).cast("double") for f in FEATURES.values()]).alias("features"))


@dataclass
class QualityModel:
    """Weights of the features and the strength at which documents start to count as good."""

    weights: list[float]
    cut: float

    def strength(self, features: str = "features") -> Column:
        return sum((F.get(features, F.lit(i)) * w for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self, features: str = "features") -> Column:
        """0 to 1, higher for better texts, and ``CUT_SCORE`` right at the cut."""
        shift = math.log(CUT_SCORE / (1 - CUT_SCORE)) - self.cut
        return 1 / (1 + F.exp(-(self.strength(features) + shift)))


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``place`` in ``order``, from 0; equal rows are numbered in any order, so that many of them spread over tasks."""
    ranked = global_rank(rows.withColumn("copy", F.monotonically_increasing_id()), [*order, F.col("copy")], "place")
    return ranked.withColumn("place", F.col("place") - 1).drop("copy")


def preference_pairs(examples: DataFrame, pairs_per_text: int = PAIRS_PER_TEXT) -> DataFrame:
    """``better, worse``: features of a good and a bad text, for ``examples`` (``label, features``).

    Each bad text meets ``pairs_per_text`` good ones, spread evenly over those, or more where good texts would be left over.
    """
    sizes = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_good, n_bad = sizes.get(1, 0), sizes.get(0, 0)
    if not n_good or not n_bad:
        return examples.select(F.col("features").alias("better"), F.col("features").alias("worse")).limit(0)
    good, bad = (_numbered(examples.where(F.col("label") == label).select("features"), F.xxhash64("features"), F.col("features")) for label in (1, 0))
    turns = F.explode(F.sequence(F.lit(0), F.lit(max(pairs_per_text, -(-n_good // n_bad)) - 1))).alias("turn")
    meets = (F.col("place") + F.col("turn") * n_bad) % n_good
    rounds = bad.select("place", F.col("features").alias("worse"), turns).select("worse", meets.alias("place"))
    return rounds.join(good.select("place", F.col("features").alias("better")), "place").select("better", "worse")


def fit(examples: DataFrame) -> QualityModel:
    """Learn from ``examples`` (``label`` 0 or 1, ``features``), which are read several times.

    Without examples of both labels all texts score the same, above the cut.
    """
    n = len(FEATURES)
    spread = examples.agg(*[F.stddev(F.get("features", F.lit(i))).alias(str(i)) for i in range(n)]).first()
    scale = [1 / s if s else 0.0 for s in spread]
    difference = F.zip_with("better", "worse", lambda a, b: a - b)
    scaled = F.zip_with(difference, F.array(*map(F.lit, scale)), lambda d, s: d * s)
    pairs = stored(preference_pairs(examples).select(scaled.alias("d")), "preference-pairs")
    if pairs.isEmpty():
        return QualityModel([0.0] * n, -1.0)
    # Each pair counts in both directions, so the model needs no intercept.
    both = pairs.select(F.lit(1.0).alias("label"), array_to_vector("d").alias("features")).unionByName(
        pairs.select(F.lit(0.0).alias("label"), array_to_vector(F.transform("d", lambda x: -x)).alias("features"))
    )
    fitted = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-4, maxIter=100).fit(both)
    model = QualityModel([float(w * s) for w, s in zip(fitted.coefficients, scale)], 0.0)
    return QualityModel(model.weights, _best_cut(examples.select("label", model.strength().alias("strength"))))


def _quantiles(strengths: DataFrame) -> list[float]:
    """The exact quantiles of ``strength``, from the rows at their places; between two places, their values are interpolated."""
    ranked = _numbered(strengths, F.col("strength"))
    last = ranked.count() - 1
    places = [i * last / QUANTILES for i in range(QUANTILES + 1)]
    near = sorted({f(p) for p in places for f in (math.floor, math.ceil)})
    at = {r["place"]: r["strength"] for r in ranked.where(F.col("place").isin(near)).collect()}
    return [at[math.floor(p)] + (at[math.ceil(p)] - at[math.floor(p)]) * (p % 1) for p in places]


def _best_cut(strengths: DataFrame) -> float:
    """Of the quantiles of ``strength``, that which parts the labels best, both labels counting the same.

    Where several neighbouring quantiles do equally well, the middle of their values is taken.
    """
    cuts = sorted(set(_quantiles(strengths.select("strength"))))
    passed = [F.avg((F.col("strength") >= cut).cast("double")).alias(str(i)) for i, cut in enumerate(cuts)]
    passes = {r["label"]: r for r in strengths.groupBy("label").agg(*passed).collect()}
    gains = [passes[1][str(i)] - passes[0][str(i)] for i in range(len(cuts))]
    best = [cut for cut, gain in zip(cuts, gains) if gain >= max(gains) - 1e-9]
    return (best[0] + best[-1]) / 2


def held_out(id_column: Column) -> Column:
    """A fifth of the documents, by id, whose labels no model learns from."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` of all documents, stored."""
    return stored(with_features(docs.select("doc_id", "text")).select("row.doc_id", "features"), "quality-features")


def with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """``label, features`` of all documents with a label in ``labels`` (``doc_id, quality``) that a model may learn from."""
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label"))
    known = known.where(~held_out(F.col("doc_id"))).distinct()
    return stored(features.join(known, "doc_id").select("label", "features"), "quality-examples")


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The examples of :func:`with_labels` from the texts themselves."""
    return with_labels(text_features(docs), labels)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of each document, from its text alone.

    One row per document: ``doc_id``, ``held_out`` (its label was not learned from), ``score`` (0 to 1) and
    ``predicted`` (1 for good texts).
    """
    features = text_features(read_table(spark, base_dir, "documents"))
    model = fit(with_labels(features, read_table(spark, base_dir, "labels")))
    scored = features.select("doc_id", model.score().alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"))
