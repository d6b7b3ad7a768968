"""Stretches of text that repeat themselves with a fixed period, such as a looping crawl or a stuck generator.

A run is a stretch of consecutive words in which words ``period`` apart are the same, for
the smallest such period, that no neighbouring word extends.  Runs are found with an
enhanced suffix array over the words: suffix array, its inverse, and the common-prefix
lengths (LCP) of neighbours.  An LCP interval of depth d holds all suffixes that share
their first d words.  If suffixes i and i + d both lie in it but part after d words, the words from i are a
square (the same d words twice) that ends its run.  So for each interval, every suffix outside the largest
child looks d to the left and to the right in the inverse array.  Rotating a square to the left gives the
start of its run.  No tree is built; the intervals come straight from the LCP array.

Many texts go through the arrays at once: each word is paired with its text's number, so suffixes of
different texts never share a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.llm.common import packed, text_of

MIN_WORDS = 12
_BYTES_AT_ONCE = 1 << 20  # texts whose suffixes are sorted together; a longer text goes alone
_TESTS_AT_ONCE = 1 << 22


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array, and for each k the ranks of all suffixes by their first 2**k words.

    Each round doubles the words compared and sorts only the suffixes that still tie.
    Ranks have one more place at the end, for the empty suffix.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.concatenate([[True], words[order[1:]] != words[order[:-1]]])
    rank = np.full(n + 1, -1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, tied = [rank], np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        width = 1 << (len(ranks) - 1)
        some, rank = order[tied], rank.copy()
        first, second = rank[some], rank[some + width]
        by = np.lexsort((second, first))
        some, first, second = some[by], first[by], second[by]
        same_first = np.concatenate([[False], first[1:] == first[:-1]])
        new = ~(same_first & np.concatenate([[False], second[1:] == second[:-1]]))
        at = np.arange(len(some))
        group_start = np.maximum.accumulate(np.where(same_first, 0, at))
        rank[some] = first + np.maximum.accumulate(np.where(new, at, 0)) - group_start
        order[first + at - group_start] = some
        tied = (first + at - group_start)[~(new & np.append(new[1:], True))]
        ranks.append(rank)
    return order, ranks


def _common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """``lcp[k]``: words that suffixes ``order[k - 1]`` and ``order[k]`` share; 0 at both ends."""
    lcp = np.zeros(len(order) + 1, dtype=np.int64)
    at = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    left, right = order[at - 1], order[at]
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][left] == ranks[k][right]
        left, right = left + (same << k), right + (same << k)
    lcp[at] = right - order[at]
    return lcp


def _intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places k with a common prefix, and the LCP interval (first suffix, end) that each splits.

    A table of minima over 2**j places lets all places search at once for the nearest smaller value.
    """
    at = np.flatnonzero(lcp)
    value, first, end = lcp[at], at.copy(), at + 1
    zeros = np.flatnonzero(lcp == 0)
    minima = [lcp]
    while 1 << len(minima) <= np.diff(zeros).max(initial=0):
        half = 1 << (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    for j in range(len(minima) - 1, -1, -1):
        step = 1 << j
        ahead = (end + step <= len(lcp)) & (minima[j][np.minimum(end, len(minima[j]) - 1)] >= value)
        end = end + step * ahead
        behind = (first >= step) & (minima[j][np.maximum(first - step, 0)] >= value)
        first = first - step * behind
    return at, first - 1, end


def _smaller_children(lcp: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of every LCP interval all children but the largest: their first suffix and end, and the interval's depth, first suffix and end."""
    at, first, end = _intervals(lcp)
    by = np.argsort(first * len(lcp) + end, kind="stable")
    at, first, end = at[by], first[by], end[by]
    opens = np.concatenate([[True], (first[1:] != first[:-1]) | (end[1:] != end[:-1])])
    # The places of one interval cut it into one child more than there are places.
    child_first = np.concatenate([np.where(opens, first, np.concatenate([[0], at[:-1]])), at[np.append(opens[1:], True)]])
    closes = np.append(opens[1:], True)
    child_end = np.concatenate([at, end[closes]])
    number = np.cumsum(opens) - 1
    owner = np.concatenate([number, number[closes]])
    size = child_end - child_first
    by = np.lexsort((size, owner))
    rest = by[np.append(owner[by][1:] == owner[by][:-1], False)]
    starts = np.flatnonzero(opens)[owner[rest]]
    return child_first[rest], child_end[rest], lcp[at[starts]], first[starts], end[starts]


def _last_squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End and period of each square that the next word does not continue, by end and then period."""
    n = len(words)
    order, ranks = _sorted_suffixes(words)
    lcp, place = _common_prefixes(order, ranks), ranks[-1]
    del ranks
    none = np.empty(0, dtype=np.int64)
    if not lcp.any():
        return none, none
    child_first, child_end, depth, first, end = _smaller_children(lcp)
    sizes = child_end - child_first
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(_TESTS_AT_ONCE, sizes.sum() + _TESTS_AT_ONCE, _TESTS_AT_ONCE), side="right")
    next_word, ends, periods = np.append(words, -1), [none], [none]
    for start, stop in zip(np.concatenate([[0], cuts[:-1]]), [*cuts[:-1], len(sizes)]):
        size = sizes[start:stop]
        which = np.repeat(np.arange(start, stop), size)
        suffix = order[np.arange(len(which)) + np.repeat(child_first[start:stop] - np.cumsum(size) + size, size)]
        d, low, high = depth[which], first[which], end[which]
        for left, other in ((suffix, suffix + d), (suffix - d, suffix - d)):  # the suffix is a square's first or second half
            fits = (other >= 0) & (other < n)
            at = place[np.where(fits, other, 0)]
            fits &= (at >= low) & (at < high)
            square, period = left[fits], d[fits]
            parts = next_word[square + period] != next_word[square + 2 * period]
            ends.append(square[parts] + 2 * period[parts])
            periods.append(period[parts])
    found = np.unique(np.concatenate(ends) * (n + 1) + np.concatenate(periods))
    return found // (n + 1), found % (n + 1)


def _run_start(words: np.ndarray, square: int, period: int) -> int:
    """Rotate the square at ``square`` to the left as far as words ``period`` apart are the same."""
    size = 16
    while square:
        low = max(0, square - size)
        differ = np.flatnonzero(words[low:square] != words[low + period : square + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        square, size = low, 2 * size
    return 0


def runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in ``words`` (numbers), by start and then period.

    A run has at least ``min_words`` words and at least twice its period.
    """
    if len(words) < 2:
        return np.empty((0, 3), dtype=np.int64)
    ends, periods = _last_squares(words)
    # Short periods must go on for longer than their square.  Check that first, for all at once.
    for back in range(1, min_words - 1):
        at = ends - 2 * periods - back
        needed = 2 * periods + back <= min_words
        kept = ~needed | ((at >= 0) & (words[np.maximum(at, 0)] == words[np.maximum(at, 0) + periods]))
        ends, periods = ends[kept], periods[kept]
    found, here, last_end = [], [], -1
    for end, period in zip(ends.tolist(), periods.tolist()):
        if end != last_end:
            here, last_end = [], end
        # A square inside a run of a shorter period that divides its own is that run again.
        if any(period % shorter == 0 and end - 2 * period >= start for start, shorter in here):
            continue
        start = _run_start(words, end - 2 * period, period)
        here.append((start, period))
        found.append((start, end - start, period))
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3)


def _pieces(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """``texts`` in order, so many at a time that their words fit the arrays; a longer text goes alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _BYTES_AT_ONCE, side="right")))
        yield texts[start:stop]
        start = stop


def _find(texts: pa.StringArray) -> pa.StructArray:
    """``runs`` and ``collapsed`` of each text."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # white space at an end leaves an empty word
    words, owner = words.filter(pa.array(real)), owner[real]
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    found = runs(codes + owner * (codes.max(initial=0) + 1))
    changes = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(changes, found[:, 0] + found[:, 2], 1)
    np.add.at(changes, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(changes[:-1]) == 0
    kept_starts = np.concatenate([[0], np.cumsum(kept)])[starts]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_starts, pa.int32()), words.filter(pa.array(kept))), " ")
    run_starts = np.searchsorted(found[:, 0], starts)
    columns = [found[:, 0] - starts[owner[found[:, 0]]], found[:, 1], found[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(run_starts, pa.int32()), rows), collapsed], ["runs", "collapsed"])


def _find_all(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_find(piece) for piece in _pieces(texts)])


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``runs`` (start, length, period) and ``collapsed``.

    ``runs`` are ordered by start and then period and count words from 0.  ``collapsed`` is the text with
    only the first period of every run, its words joined by one space.  NULL and empty texts have no runs
    and collapse to an empty text.  Repeated rows stay; an empty table gives an empty one.
    """
    find = F.arrow_udf(_find_all, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    found = packed(docs).withColumn("found", find(text_of(F.col("row")[text_col])))
    return found.select("row", "found.runs", "found.collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (``doc_id, text``): its number of runs, its longest run, and digests.

    The longest run has ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousandth of a period);
    ties go to the smallest start, then period.  They are NULL without a run.  ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the text without its repeats.
    """
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS shorter, r.start AS start, r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = periodic_runs(docs).withColumn("longest", longest)
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * -longest.shorter div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
