"""Language identification with a bit-sliced Bloom filter over character n-grams.

All languages share one filter.  Each of its places holds a bitmask with one bit
per language, so a single look-up of an n-gram returns every language whose
training text is rich in it.  A text's n-grams are counted per language, the
count expected from false positives is taken off, and the highest rest decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift.llm.common import packed, read_table, stored

UNKNOWN = "und"
GRAM = 4
HASHES = 3
GRAMS_PER_LANGUAGE = 50_000
CLOSE_SHARE = 0.5  # an n-gram belongs to a language where it is at least this common, against its most common language
_AT_ONCE = 1 << 20  # characters hashed at a time
_HELD_GRAMS = 2_000_000  # n-grams whose counts a task keeps before it hands them on


def gram_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the text's n-grams, lower-cased, all non-letters read as a space."""
    codes = np.frombuffer(f" {re.sub(r'[\W\d_]+', ' ', text.lower())} ".encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    if len(codes) < GRAM:
        codes = np.pad(codes, (0, GRAM - len(codes)), constant_values=32)
    mixed = codes[: len(codes) - GRAM + 1].copy()
    for i in range(1, GRAM):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i : len(codes) - GRAM + 1 + i]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _pieces(text: str):
    """A very long text in parts, which overlap so that no n-gram is lost."""
    for start in range(0, max(1, len(text)), _AT_ONCE):
        yield text[start : start + _AT_ONCE + GRAM - 1]


def _gathered(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The arrays joined into fewer, each of a bounded size."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= 4 * _AT_ONCE:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


@dataclass
class LanguageFilter:
    """``masks`` has one row of bytes per place; bit l of a row belongs to ``languages[l]``."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        """From the n-gram hashes of each language; the commonest language comes first."""
        most = max((len(g) for g in grams.values()), default=0)
        places = 1 << max(10, int(np.ceil(np.log2(8 * HASHES * max(1, most)))))
        masks = np.zeros((places, max(1, -(-len(grams) // 8))), dtype=np.uint8)
        for bit, hashes in enumerate(grams.values()):
            for places_of in cls._places(hashes, places):
                masks[places_of, bit // 8] |= np.uint8(1 << bit % 8)
        return cls(list(grams), masks)

    @staticmethod
    def _places(hashes: np.ndarray, places: int) -> list[np.ndarray]:
        return [(hashes >> np.uint64(21 * i)) & np.uint64(places - 1) for i in range(HASHES)]

    def __post_init__(self) -> None:
        filled = np.unpackbits(self.masks, axis=1, bitorder="little")[:, : len(self.languages)].mean(axis=0)
        self.false_positive = np.minimum(filled**HASHES, 0.99)

    def counts(self, text: str) -> tuple[np.ndarray, int]:
        """N-grams found per language, corrected for false positives, and n-grams in all."""
        found, total = np.zeros(len(self.languages)), 0
        for piece in _pieces(text):
            hashes = gram_hashes(piece)
            first, *others = self._places(hashes, len(self.masks))
            hit = self.masks[first]
            for places in others:
                hit &= self.masks[places]
            found += np.unpackbits(hit, axis=1, bitorder="little")[:, : len(self.languages)].sum(axis=0, dtype=np.int64)
            total += len(hashes)
        return np.maximum(found - total * self.false_positive, 0) / (1 - self.false_positive), total

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its share of all corrected counts, and the share of n-grams that it holds."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        found, total = self.counts(text)
        best = int(found.argmax())
        return self.languages[best], float(found[best] / found.sum()) if found.any() else 0.0, min(1.0, float(found[best] / total))


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several ``(n-grams, counts)`` as one, each n-gram once."""
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``lang, gram, n`` of a task's texts (``lang, text``); counts are merged for as long as they fit in memory."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def let_go() -> Iterator[pd.DataFrame]:
        for lang, found in held.items():
            grams, n = _merged(found)
            yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})
        held.clear()

    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for hashes in _gathered(gram_hashes(piece) for text in texts for piece in _pieces(text)):
                held[lang] = [_merged([*held.get(lang, []), np.unique(hashes, return_counts=True)])]
        if sum(len(found[0][0]) for found in held.values()) > _HELD_GRAMS:
            yield from let_go()
    yield from let_go()


def fit(docs: DataFrame) -> LanguageFilter:
    """Fit the filter on ``text`` and ``lang`` of all rows that have both."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = labelled.mapInPandas(_gram_counts, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = stored(counts, "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("all"))
    shares = counts.join(totals, "lang").withColumn("share", F.col("n") / F.col("all"))
    top = F.max("share").over(Window.partitionBy("gram"))
    close = shares.withColumn("top", top).where(F.col("share") >= CLOSE_SHARE * F.col("top"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    chosen = close.withColumn("place", place).where(F.col("place") <= GRAMS_PER_LANGUAGE).select("lang", "gram").toPandas()
    order = [r["lang"] for r in totals.orderBy(F.desc("all"), "lang").collect()]
    by_language = dict(iter(chosen.groupby("lang")["gram"]))
    return LanguageFilter.build({lang: by_language[lang].to_numpy().view(np.uint64) for lang in order})


def detector(languages: LanguageFilter):
    """A column function: text to ``lang, score, known``, as :meth:`LanguageFilter.predict` gives them."""

    @F.pandas_udf("lang string, score double, known double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([languages.predict(t) for t in texts], columns=["lang", "score", "known"])

    return detect


def held_out(id_column: Column) -> Column:
    """A quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def _training(docs: DataFrame) -> DataFrame:
    """``lang, text`` of the documents that a model may learn from."""
    row = F.col("row")
    return packed(docs).where(~held_out(row["doc_id"])).select(row["lang"].alias("lang"), row["text"].alias("text"))


def usual_known(docs: DataFrame, languages: LanguageFilter) -> dict[str, float]:
    """For each language, the share of known n-grams that all but the lowest hundredth of its labelled texts reach.

    Texts that the filter did not learn from count too, as their shares are lower.
    """
    found = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", detector(languages)("text").alias("found"))
    right = found.where("found.lang = lang").groupBy("lang").agg(F.percentile_approx("found.known", 0.01).alias("known"))
    return {r["lang"]: r["known"] for r in right.collect()}


def keep_known_languages(docs: DataFrame, least_of_usual: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language, with the same columns.

    Rejected are NULL texts, texts without a letter, and those whose share of n-grams
    known in the best language is below ``least_of_usual`` of what is usual there (see
    :func:`usual_known`; short texts vary more, hence the margin).  The languages are
    learned from the labelled rows of ``docs``; without any, nothing is rejected.
    """
    languages = fit(_training(docs))
    if not languages.languages:
        return docs
    found = packed(docs).withColumn("found", detector(languages)(F.col("row")["text"]))
    least = F.lit(0.0)
    for lang, known in usual_known(docs, languages).items():
        least = F.when(F.col("found.lang") == lang, least_of_usual * known).otherwise(least)
    return found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.known") >= least)).select("row.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, from its text alone.

    One row per document: ``doc_id``, ``held_out`` (not learned from),
    ``lang_pred`` (``und`` if the text is NULL or has no letter) and ``score``.
    """
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", detector(fit(_training(docs)))("text").alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
