"""Error ranges of ranking quality by resampling.

Drawing as many rows as there are, with replacement, gives each row a count that is nearly Poisson distributed with mean
1, independently of all others.  So all draws are made in one pass, row by row, and exact repeats of a row draw
together.  The seed follows from the row's key: two measures of the same rows see the same draws, and their difference
can be judged too.

The area under the ROC curve needs the negatives below each positive.  Rows are range-partitioned by score.  Each
range sends a few blocks of sums, one number per draw, however many rows it has, and these are put together in order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.workspace import materialize

# Functions of this module travel to executors whole, so the package needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DRAWS = 1000
_BLOCK = "low double, high double, pos array<double>, neg array<double>, won array<double>"


def _block_sums(draws: int):
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The range's lowest score, its highest, and all between, each with its sums over every draw."""
        first, inner, last = None, None, None
        for batch in batches:
            for value, seed, n_pos, n_neg in batch.itertuples(index=False):
                drawn = np.random.default_rng(seed & 0xFFFFFFFFFFFFFFFF)
                # The rows themselves come before the draws.
                pos, neg = (np.append(float(n), drawn.poisson(n, draws)) for n in (n_pos, n_neg))
                if last is not None and last[0] == value:
                    last[2] += pos
                    last[3] += neg
                    continue
                if last is not None and first is None:
                    first = last
                elif last is not None:
                    inner = _joined(inner, last)
                last = [value, value, pos, neg, None]
        found = [_with_ties(b) if b[4] is None else b for b in (first, inner, last) if b is not None]
        yield pd.DataFrame(found, columns=["low", "high", "pos", "neg", "won"])

    return blocks


def _with_ties(block: list) -> list:
    """A block of one score: each positive ties with each negative and earns half."""
    return [*block[:4], block[2] * block[3] / 2]


def _joined(below: list | None, above: list) -> list:
    """Two neighbouring blocks as one; positives above win against negatives below."""
    above = _with_ties(above) if above[4] is None else above
    if below is None:
        return above
    return [below[0], above[1], below[2] + above[2], below[3] + above[3], below[4] + above[4] + above[2] * below[3]]


def _areas(cells: DataFrame, score: str, draws: int) -> np.ndarray:
    """The area under the curve of ``score`` over the rows themselves and then over each draw; NaN without both labels."""
    # Many rows may share a score, so the seed helps to split them.
    ranged = cells.select(score, "seed", "pos", "neg").repartitionByRange(score, "seed").sortWithinPartitions(score, "seed")
    merged: list[list] = []
    for row in sorted(ranged.mapInPandas(_block_sums(draws), _BLOCK).collect(), key=lambda r: (r["low"], r["high"])):
        block = [row["low"], row["high"], *(np.array(row[c]) for c in ("pos", "neg", "won"))]
        if merged and merged[-1][0] == merged[-1][1] == block[0] == block[1]:
            merged[-1] = _with_ties([*block[:2], merged[-1][2] + block[2], merged[-1][3] + block[3]])
        else:
            merged.append(block)
    total = None
    for block in merged:
        total = _joined(total, block)
    if total is None:
        return np.full(draws + 1, np.nan)
    pairs = total[2] * total[3]
    return np.divide(total[4], pairs, out=np.full(draws + 1, np.nan), where=pairs > 0)


def compare_auc(rows: DataFrame, keys: list[str], model: str, history: str, label: str, draws: int = DRAWS) -> DataFrame:
    """``measure, value, low, high``: the ROC AUC of the scores ``model`` and ``history``, and their ``difference``.

    ``low`` and ``high`` hold 95% of the values over ``draws`` resamples of the rows, which ``keys`` tell apart.  Only
    the ranks of the scores matter.  Without both labels all three are NULL.
    """
    positive = F.coalesce(F.col(label) == 1, F.lit(False)).cast("long")
    scores = [(F.col(c).cast("double") + F.lit(0.0)).alias(c) for c in (model, history)]
    seeded = rows.select(*scores, positive.alias("_pos"), F.xxhash64(*keys, history).alias("seed"))
    cells = materialize(seeded.groupBy(model, history, "seed").agg(F.sum("_pos").alias("pos"), F.sum(1 - F.col("_pos")).alias("neg")))
    areas = {"model": _areas(cells, model, draws), "history": _areas(cells, history, draws)}
    areas["difference"] = areas["model"] - areas["history"]
    found = []
    for measure, values in areas.items():
        drawn = values[1:][~np.isnan(values[1:])]
        known = not np.isnan(values[0]) and len(drawn) > 0
        found.append((measure, *(map(float, (values[0], *np.quantile(drawn, [0.025, 0.975]))) if known else (None, None, None))))
    return rows.sparkSession.createDataFrame(found, "measure string, value double, low double, high double")
