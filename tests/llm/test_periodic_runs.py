"""Periodic runs, against a plain search over all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from adsift.llm import periodic_runs as module
from adsift.llm.periodic_runs import periodic_runs, run_report, runs
from tests.llm.rows import documents


def plain_runs(words: list, min_words: int = 12) -> list[tuple]:
    """All runs ``start, length, period``, by comparing every word with those after it."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = any(period % p == 0 and s <= start and s + n >= start + length for s, n, p in found)
            if length >= max(min_words, 2 * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_words(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(80))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randrange(1, 15)
        words = [w if i < start else words[min(len(words) - 1, start + (i - start) % period)] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_equal_a_plain_search(min_words, monkeypatch):
    monkeypatch.setattr(module, "_TESTS_AT_ONCE", 7)  # so that the tests of one text come in several parts
    rng = random.Random(min_words)
    for _ in range(400):
        words = looping_words(rng)
        assert [tuple(r) for r in runs(np.array(words, dtype=np.int64), min_words).tolist()] == plain_runs(words, min_words)


def test_a_long_loop_is_one_run():
    assert runs(np.arange(300_000) % 1_000).tolist() == [[0, 300_000, 1_000]]
    assert runs(np.zeros(100_000, dtype=np.int64)).tolist() == [[0, 100_000, 1]]


def test_report_over_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "_BYTES_AT_ONCE", 300)
    rng = random.Random(4)
    texts = [" ".join(f"w{w}" for w in looping_words(rng)) for _ in range(60)]
    texts += [None, "", " \n ", " lead and trail\t", "a b " * 12, "x\ty\n" * 9, "x\ty\n" * 9, "tick " * 12 + "tock " * 12]
    docs = documents(spark, list(enumerate(texts)) + [(None, "again " * 20)])
    found = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert len(found) == len(texts) + 1 and found[None]["length"] == 20
    for doc_id, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = plain_runs(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        best = min(expected, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        milli = 1000 * best[1] // best[2] if expected else None
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in expected)
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept)]
        assert tuple(found[doc_id]) == (doc_id, len(expected), *best, milli, *digests)


def test_rows_pass_through_with_their_columns(spark):
    docs = documents(spark, [(1, "again " * 20), (1, "again " * 20), (2, None)])
    found = periodic_runs(docs)
    assert found.select("row.*").columns == docs.columns and found.count() == 3
    assert sorted(r["collapsed"] for r in found.collect()) == ["", "again", "again"]
    assert periodic_runs(docs.limit(0)).count() == 0
