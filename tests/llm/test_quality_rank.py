"""Pairwise quality ranking: preference pairs, held-out accuracy, odd tables."""

from __future__ import annotations

import pytest

from adsift.llm.quality_rank import FEATURES, document_quality, fit, held_out, labelled_examples, preference_pairs, with_features
from tests.llm.rows import documents


def test_held_out_documents_get_their_label(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    rows = found.select("quality", "predicted", "score").collect()
    for quality in (0, 1):
        own = [r["predicted"] == quality for r in rows if r["quality"] == quality]
        assert sum(own) >= 0.9 * len(own) > 0
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_each_rare_text_meets_several_others(spark):
    examples = spark.createDataFrame([(1, [float(i)]) for i in range(20)] + [(0, [100.0]), (0, [200.0])], "label int, features array<double>")
    pairs = [(r["better"][0], r["worse"][0]) for r in preference_pairs(examples, 8).collect()]
    assert len(pairs) == len(set(pairs)) == 20 and {b for _, b in pairs} == {100.0, 200.0}
    assert {good for good, _ in pairs} == set(range(20))


def test_features_of_odd_texts(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, " \n "), (4, "AB ab ab\nab!"), (4, "AB ab ab\nab!"), (None, "x" * 100_000)])
    found = with_features(docs)
    assert found.select("row.*").columns == docs.columns
    by_id = {}
    for r in found.collect():
        by_id.setdefault(r["row"]["doc_id"], []).append(dict(zip(FEATURES, r["features"])))
    assert by_id[1] == by_id[2] and len(by_id[4]) == 2
    assert by_id[3][0]["repeated_words"] == 0 and by_id[3][0]["symbols"] == 0
    n = len("AB ab ab\nab!")
    assert by_id[4][0]["upper_case"] == pytest.approx(2 / (40 + n)) and by_id[4][0]["symbols"] == pytest.approx(1 / (40 + n))
    assert by_id[4][0]["repeated_words"] == by_id[4][0]["echoed_words"] == pytest.approx(1 / 14)


def test_without_both_labels_all_texts_pass(spark):
    docs = documents(spark, [(i, "some text") for i in range(9)])
    labels = spark.createDataFrame([(i, 1) for i in range(9)] + [(3, None), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = fit(labelled_examples(docs, known))
        assert with_features(docs).where(model.score() >= 0.3).count() == 9
    assert with_features(docs.limit(0)).count() == 0


def test_every_label_is_learned_from(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality")
    found = {r["label"]: r["count"] for r in labelled_examples(docs, labels).groupBy("label").count().collect()}
    taught = {r["quality"]: r["count"] for r in labels.where(~held_out(labels["doc_id"])).groupBy("quality").count().collect()}
    assert found == taught and min(found.values()) > 20_000
