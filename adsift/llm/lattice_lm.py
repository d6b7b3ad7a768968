"""Scoring texts by the likelihood of their subword lattice.

A word can be cut into pieces of a vocabulary in many ways.  Its probability
is the sum over all of them, computed by a forward recursion in log space, not
that of the best one.  The vocabulary's own scores give the first weights; one
pass over the corpus's distinct words re-estimates them from how often each piece
is expected.  No tokenizer is trained: the pieces stay as they are.

A word seen in training is one more way through its lattice: a single edge from
its start to its end.  That edge weighs the word's share of all tokens, less a
discount, and the discounts of all words together weigh the ways through pieces.

Scores depend on the word alone, so each distinct word is scored once.  Words
that make up most of all texts travel to the tasks in a table of bounded size;
only the rare rest is joined.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import packed, read_table, stored, text_of

VOCABULARY = "piece_bpe_32k.model"
END = b""  # closes every text; no word is empty
FREQUENT_WORDS = 200_000
_COUNTED_AT_ONCE = 500_000
_START = "▁"  # marks where a word begins
_PRIOR = 1_000.0  # how many expected pieces the vocabulary's own weights count as


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return text.lower().split()


@dataclass
class PieceModel:
    """``weights``: natural log probability of each piece; None for mere beginnings of pieces."""

    weights: dict[str, float | None]
    end: float

    @classmethod
    def of(cls, probability: dict[str, float], end: float) -> PieceModel:
        total = sum(probability.values()) + end
        weights: dict[str, float | None] = {piece: math.log(p / total) for piece, p in probability.items()}
        for piece in probability:
            for stop in range(len(piece) - 1, 0, -1):
                weights.setdefault(piece[:stop], None)
        return cls(weights, math.log(end / total))

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """First weights from a sentencepiece file, whose scores rank the pieces: the n-th weighs 1/n."""
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(vocabulary)) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))]
        names = {i: chr(0xF0000 + int(vocabulary.id_to_piece(i)[3:5], 16)) if vocabulary.is_byte(i) else vocabulary.id_to_piece(i) for i in ids}
        return cls.of({names[i]: 1.0 / (2.0 + abs(vocabulary.get_score(i))) for i in ids}, 0.1)

    def symbols(self, word: bytes) -> str:
        """The word with its start mark; characters without a piece become bytes, which have private code points."""
        text = _START + word.decode("utf-8", "surrogateescape")
        if all(c in self.weights for c in text):
            return text
        return "".join(
            c if self.weights.get(c) is not None else "".join(chr(0xF0000 + b) for b in c.encode("utf-8", "surrogateescape")) for c in text
        )

    def edges(self, text: str) -> list[list[tuple[int, float]]]:
        """For each place the pieces that start there, as (end, weight)."""
        found, weights, size = [], self.weights, len(text)
        for start in range(size):
            own = []
            for stop in range(start + 1, size + 1):
                piece = text[start:stop]
                if piece not in weights:
                    break
                if (weight := weights[piece]) is not None:
                    own.append((stop, weight))
            found.append(own)
        return found

    @staticmethod
    def forward(edges: list[list[tuple[int, float]]]) -> list[float]:
        """Log probability of reaching each place, over all ways to cut up the text before it."""
        terms: list[list[float]] = [[] for _ in range(len(edges) + 1)]
        terms[0].append(0.0)
        reached = []
        for at, own in enumerate(chain(edges, [[]])):
            reached.append(here := _log_sum(terms[at]))
            for stop, weight in own:
                terms[stop].append(here + weight)
        return reached

    def log_probability(self, word: bytes) -> float:
        return self.end if word == END else self.forward(self.edges(self.symbols(word)))[-1]

    def expected_pieces(self, word: bytes) -> Iterator[tuple[str, float]]:
        """How often each piece is expected in the word, given all ways to cut it up."""
        text = self.symbols(word)
        edges = self.edges(text)
        before = self.forward(edges)
        after = [-math.inf] * len(edges) + [0.0]
        for at in range(len(edges) - 1, -1, -1):
            after[at] = _log_sum([weight + after[stop] for stop, weight in edges[at]])
        for at, own in enumerate(edges):
            for stop, weight in own:
                if (share := before[at] + weight + after[stop] - before[-1]) > -30:
                    yield text[at:stop], math.exp(share)

    def refit(self, words: DataFrame) -> PieceModel:
        """Weights from the pieces expected in the distinct ``words``, with some of the present weights mixed in.

        Each word counts once: the pieces stand in for words that training has hardly seen.
        """

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: Counter[str] = Counter()
            for batch in batches:
                for word in batch["word"].to_pylist():
                    for piece, times in self.expected_pieces(word):
                        totals[piece] += times
            yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.float64())], names=["piece", "n"])

        found = words.where(F.octet_length("word") > 0).mapInArrow(expect, "piece string, n double")
        counts = dict(found.groupBy("piece").agg(F.sum("n")).collect())  # at most one row per piece of the vocabulary
        mixed = {p: counts.get(p, 0.0) + _PRIOR * math.exp(w) for p, w in self.weights.items() if w is not None}
        return self.of(mixed, 1 + _PRIOR * math.exp(self.end))


def _log_sum(terms: list[float]) -> float:
    if len(terms) == 1:
        return terms[0]
    most = max(terms, default=-math.inf)
    return most if most == -math.inf else most + math.log(sum([math.exp(t - most) for t in terms]))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n, n_all``: how often each word, and the end of a text, occurs in training texts and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every: Counter[bytes] = Counter()
        training: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = list(every)
            columns = [pa.array(words, pa.binary()), pa.array([training[w] for w in words], pa.int64()), pa.array(every.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n", "n_all"])

        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"].to_pylist()):
                words = words_of(text.as_py())
                words.append(END)
                every.update(words)
                if not held_out:
                    training.update(words)
                if len(every) > _COUNTED_AT_ONCE:
                    yield rows()
                    every.clear()
                    training.clear()
        yield rows()

    counted = texts.select("text", "held_out").mapInArrow(count, "word binary, n long, n_all long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))


def _frequent(words: DataFrame, most: int) -> Column:
    """Whether a word is among the at most ``most`` commonest, by a threshold on its count."""
    level = F.floor(F.log2("n_all") * 16)
    levels = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # at most 1,024 rows
    total, least = 0, math.inf
    for row in levels:
        if (total := total + row["count"]) > most:
            break
        least = row["level"]
    return level >= F.lit(float(least))


def score_texts(
    docs: DataFrame,
    held_out: Column,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Score all texts by models learned from those that are not ``held_out``.

    Returns one row per text: ``id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``.  Tokens are the words and one end per text.  ``score`` is
    the text's log10 probability by its subword lattice, ``base_score`` that by
    counts of whole words, with one added to each.  NULL and empty texts have
    only an end.  An empty table gives an empty result.
    """
    row = F.col("row")
    texts = packed(docs.withColumn("__held_out", held_out)).select(
        F.monotonically_increasing_id().alias("place"),
        row[id_col].alias("id"),
        row["__held_out"].alias("held_out"),
        text_of(row[text_col]).cast("binary").alias("text"),
    )
    words = stored(count_words(texts), "word-counts")
    model = PieceModel.read(vocabulary).refit(words.where("n > 0").select("word"))
    tokens, distinct, once, two = words.where("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    # The usual estimate of how much a count exceeds what new text will show.
    discount = min(0.95, max(0.05, once / (once + 2 * two))) if once else 0.5
    unseen = discount * distinct / tokens if tokens else 1.0

    @F.pandas_udf("double")
    def lattice(words: pd.Series, counts: pd.Series) -> pd.Series:
        pieces = words.map(model.log_probability) + math.log(unseen)
        whole = np.log(np.where(counts > 0, (counts - discount) / max(tokens, 1), 1e-300))
        return np.logaddexp(pieces, whole) / math.log(10)

    base = F.log10((F.col("n") + 1) / F.lit(float(tokens + distinct + 1)))
    scored = words.select("word", F.col("n") > 0, base, lattice("word", "n"), "n_all").toDF("word", "known", "base", "lattice", "n_all")
    scored = stored(scored, "word-scores")
    is_frequent = _frequent(scored, frequent_words)
    table = scored.where(is_frequent).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        # The last row is for words that are not in the table.
        ({w: i for i, w in enumerate(table["word"].map(bytes))}, np.vstack([table[["known", "base", "lattice"]].to_numpy(dtype=float), np.zeros((1, 3))]))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text one row with the sums of its frequent words, then a row for each of its rare words."""
        places, values = shared.value
        for batch in batches:
            sums, owners, rare, times = [], [], [], []
            for i, text in enumerate(batch["text"]):
                tokens = words_of(text.as_py())
                tokens.append(END)
                at = np.fromiter(map(places.get, tokens, repeat(-1)), np.int64, len(tokens))
                sums.append((len(tokens), *values[at].sum(axis=0)))
                others = Counter(compress(tokens, at < 0))
                owners += [i] * len(others)
                rare += others
                times += others.values()
            n, known, base, lattice = (pa.array(c, pa.float64()) for c in zip(*sums))
            # No word holds a line end, so these keys match nothing and spread evenly.
            keys = pa.array([b"\n%d" % p for p in batch["place"].to_pylist()], pa.binary())
            columns = [batch["place"], keys, n, known, base, lattice, batch["id"], batch["held_out"]]
            names = ["place", "word", "times", "known_sum", "base_sum", "lattice_sum", "id", "held_out"]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            own = pa.array(owners, pa.int64())
            nothing = [pa.nulls(len(rare), pa.float64())] * 3 + [pa.nulls(len(rare), batch["id"].type), pa.nulls(len(rare), pa.bool_())]
            columns = [batch["place"].take(own), pa.array(rare, pa.binary()), pa.array(times, pa.float64()), *nothing]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"place long, word binary, times double, known_sum double, base_sum double, lattice_sum double, id {id_type}, held_out boolean"
    rows = texts.mapInArrow(look_up, schema)
    joined = rows.join(scored.where(~is_frequent).drop("n_all"), "word", "left")

    def total(sums: str, value: Column) -> Column:
        return F.sum(F.coalesce(F.col(sums), F.col("times") * value))

    return (
        joined.groupBy("place")
        .agg(
            F.max("id").alias("id"),
            F.max("held_out").alias("held_out"),
            F.sum(F.when(F.col("known_sum").isNotNull(), F.col("times"))).cast("long").alias("n_tokens"),
            total("known_sum", F.col("known").cast("double")).cast("long").alias("n_known"),
            total("base_sum", F.col("base")).alias("base_score"),
            total("lattice_sum", F.col("lattice")).alias("score"),
        )
        .select("id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_likelihoods(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The log10 probability of each document, by a subword lattice and by whole words.

    Learns from six sevenths of the documents and scores all.  ``tokenizer_dir``
    holds the vocabulary and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return score_texts(docs, held_out, vocabulary).withColumnRenamed("id", "doc_id")
