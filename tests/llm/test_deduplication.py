"""Exact copies, near copies and repeated lines against plain-Python versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from adsift.llm.exact_dedup import drop_copies, mark_copies
from adsift.llm.line_dedup import _bits, _seen, drop_repeated_lines, seen_twice
from adsift.llm.simhash import drop_near_copies, fingerprint, fingerprints, near_groups, near_links
from tests.llm.rows import documents, pairs

ROWS = [(1, "b"), (2, "b"), (3, "B"), (4, None), (5, ""), (None, "b"), (6, "long " * 30_000), (7, "long " * 30_000), (2, "b"), (8, "b "), (2, "c")]


@pytest.mark.parametrize("hot_rows", [1, 5_000])
def test_the_largest_id_of_equal_texts_stays(spark, hot_rows):
    marked = mark_copies(documents(spark, ROWS), hot_rows=hot_rows).collect()
    groups = defaultdict(list)
    for m in marked:
        groups[m["row"]["text"] or ""].append(m)
    assert len(marked) == len(ROWS) and len(groups) == 6
    for group in groups.values():
        largest = max(m["row"]["doc_id"] or 0 for m in group)
        assert {(m["keep_id"], m["group_size"]) for m in group} == {(largest, len(group))}
        assert [m["row"]["doc_id"] for m in group if m["kept"]] == [largest]


def test_dropping_copies_keeps_columns_and_empty_tables(spark):
    docs = documents(spark, ROWS)
    assert drop_copies(docs).columns == docs.columns
    assert drop_copies(docs.limit(0)).count() == 0
    assert pairs(drop_copies(docs)) == pairs(documents(spark, [(2, "b"), (3, "B"), (5, ""), (7, "long " * 30_000), (8, "b "), (2, "c")]))


def test_fingerprint_follows_its_definition():
    words = "The cat  SAT on\tthe mat the cat sat".encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(b"The cat  SAT on\tthe mat the cat sat") == expected
    assert fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(b" \n") == 0


def test_linked_groups_equal_brute_force(spark):
    """A chain of near fingerprints, one large group around a centre, and unrelated ones."""
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(200)]
    centre = rng.getrandbits(64)
    values += [centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)]
    chain = rng.getrandbits(64)
    for _ in range(10):
        values.append(chain := chain ^ sum(1 << b for b in rng.sample(range(64), 3)))
    values = sorted(set(values))
    arr = np.array(values, dtype=np.uint64)
    group = list(range(len(arr)))
    changed = True
    while changed:
        lowest = [min(group[j] for j in np.flatnonzero(np.bitwise_count(arr ^ v) <= 3)) for v in arr]
        changed, group = lowest != group, lowest
    prints = spark.createDataFrame([(i, 0, int(v)) for i, v in enumerate(arr.view(np.int64))], "id long, text_hash long, fp long").repartition(4)
    found = {r["fp"]: r["first"]["id"] for r in near_groups(prints).collect()}
    assert [found[int(v)] for v in arr.view(np.int64)] == group


def test_large_buckets_are_split_without_losing_links(spark):
    """All fingerprints share half of their bits, as those of a filled-in template may."""
    rng = np.random.default_rng(4)
    shared = int(rng.integers(0, 2**63)) >> 32 << 32

    def linked(values: np.ndarray, large: int) -> set[tuple[int, int]]:
        prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long").repartition(8)
        return {(r["a"], r["b"]) for r in near_links(prints, large=large).collect()}

    def roots(values: np.ndarray, links) -> list[int]:
        group = {int(v): int(v) for v in values.view(np.int64)}

        def root(v: int) -> int:
            while group[v] != v:
                v = group[v]
            return v

        for a, b in links:
            low, high = sorted((root(a), root(b)))
            group[high] = low
        return [root(v) for v in group]

    values = np.unique(rng.integers(0, 2**32, 3_000, dtype=np.uint64) & np.uint64(0x0FFFFFF) | np.uint64(shared))
    near = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :][np.bitwise_count(values[i + 1 :] ^ a) <= 3]]
    near = [tuple(np.array(pair, dtype=np.uint64).view(np.int64).tolist()) for pair in near]
    assert near and roots(values, linked(values, large=100)) == roots(values, near)
    many = np.unique(rng.integers(0, 2**32, 60_000, dtype=np.uint64) | np.uint64(shared))
    assert len(linked(many, large=4_000)) > 0


def test_one_near_copy_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    docs = documents(spark, [(5, text), (3, text + " end"), (9, text), (4, "something else entirely here"), (None, None), (8, "")])
    assert [r[0] for r in pairs(drop_near_copies(docs))] == [3, 4, 8]
    assert drop_near_copies(docs).columns == docs.columns
    assert drop_near_copies(docs.limit(0)).count() == 0
    assert fingerprints(docs).where("fp = 0").count() == 2


def test_shared_lines_stay_in_the_largest_document(spark):
    shared, short = "This line is shared by many", "short line"
    rows = [(i, f"own line number {i} of this text\n  {shared.upper() if i % 2 else shared}\t\n{short}") for i in range(1, 6)]
    rows += [(6, None), (7, f"{shared}\n{shared}\n"), (8, "twice seen line, long enough"), (9, "twice seen line, long enough"), (None, shared)]
    found = {r["row"]["doc_id"]: r for r in drop_repeated_lines(documents(spark, rows)).collect()}
    for i in range(1, 6):
        assert (found[i]["n_lines"], found[i]["n_dropped"]) == (3, 1)
        assert found[i]["kept_text"] == f"own line number {i} of this text\n{short}"
    assert (found[6]["n_lines"], found[6]["kept_text"]) == (1, "")
    assert found[7]["n_dropped"] == found[8]["n_dropped"] == found[9]["n_dropped"] == 0
    assert found[None]["kept_text"] == "" and found[None]["n_dropped"] == 1
    assert drop_repeated_lines(documents(spark, rows).limit(0)).count() == 0


def test_a_full_filter_only_adds_suspects():
    """However small the filter, no repeat is missed."""
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 500, dtype=np.uint64)
    for bits in (64, 1 << 14):
        for most in (64, 1 << 14):
            twice = seen_twice(iter([hashes, hashes[:50]]), bits, most)
            assert _seen(twice, _bits(hashes[:50], len(twice))).all() and len(twice) <= most
    assert _seen(twice, _bits(hashes[50:], len(twice))).mean() < 0.1  # most lines seen once are no suspects


@pytest.mark.parametrize("most_bits", [64, 1 << 27])
def test_dropped_lines_equal_brute_force(spark, monkeypatch, most_bits):
    """Also with filters so small that every line is a suspect."""
    monkeypatch.setattr("adsift.llm.line_dedup.MAX_SLOT_BITS", most_bits)
    rng = random.Random(8)
    lines = ["", " ", "short", "É" * 19, "é" * 20, *[f"  Line {i} that some texts share \x0b" for i in range(60)]]
    rows = [(i, "\n".join(rng.choice([rng.choice(lines), rng.choice(lines).upper(), f"line of text {i} alone {rng.random()}"]) for _ in range(rng.randrange(12)))) for i in range(150)]
    rows += [(200, None), (201, lines[-1] * 3_000), (3, lines[-1])]

    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    dropped = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    expected = []
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [line for line in own if dropped.get(key(line), i) == i]
        expected.append((i, len(own), len(own) - len(kept), "\n".join(kept)))
    found = [(r["row"]["doc_id"], r["n_lines"], r["n_dropped"], r["kept_text"]) for r in drop_repeated_lines(documents(spark, rows)).collect()]
    assert len(dropped) > 40 and sorted(found) == sorted(expected)
