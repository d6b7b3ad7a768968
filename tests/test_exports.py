"""Each hand-off job writes what it returns."""

from __future__ import annotations

import glob
import os

import pytest

from adsift.plans import exports
from adsift.workspace import shared_dir


def _written(spark, name: str) -> str:
    root = shared_dir(spark).removeprefix("file:")
    return max(glob.glob(f"{root}/{name}-????????????????????????????????"), key=os.path.getmtime)


@pytest.mark.parametrize(
    ("job", "folder"),
    [(exports.user_history_lines, "user-history-lines"), (exports.libsvm_lines, "libsvm"), (exports.libsvm_split, "libsvm-split")],
)
def test_lines_are_written_as_returned(spark, odd, job, folder):
    returned = job(spark, odd)
    path = _written(spark, folder)
    for side in ("train", "test") if "split" in returned.columns else (None,):
        own = returned.where(returned["split"] == side) if side else returned
        written = spark.read.text(f"{path}/{side}" if side else path)
        assert sorted(r[0] for r in written.collect()) == sorted(r["line"] for r in own.collect())


def test_word_counts_and_histories_are_written(spark, odd):
    assert exports.word_counts(spark, odd).count() == spark.read.text(_written(spark, "word-counts")).count()
    assert exports.user_histories(spark, odd).count() == spark.read.text(_written(spark, "user-histories")).count()


def test_language_vocabulary_lines_give_back_their_scores(spark, odd):
    rows = exports.language_vocabulary(spark, odd).collect()
    written = [r[0] for r in spark.read.text(_written(spark, "language-vocabulary")).collect()]
    assert sorted(written) == sorted(r["line"] for r in rows) and rows
    assert [r["score"] for r in rows] == sorted(r["score"] for r in rows)
    for r in rows:
        term, score = r["line"][1:-1].rsplit(",", 1)
        assert float(score) == r["score"] and term == r["term"].replace("\n", "\\n").replace("\r", "\\r")
