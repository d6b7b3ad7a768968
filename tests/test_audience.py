"""Audience jobs against a plain-Python statement of their rules and small goldens."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from adsift.operators import profiles as pf
from adsift.operators import vectors as vc
from adsift.plans import audience as au
from tests import brute_audience as brute

PROFILE_SCHEMA = (
    "userId bigint, clicks array<struct<impression:struct<timeStampInSeconds:int,gender:int,extGender:int,adId:bigint>>>, "
    "actions array<struct<impression:struct<timeStampInSeconds:int,gender:int,extGender:int,adId:bigint>>>, "
    "tapActions array<struct<impression:struct<timeStampInSeconds:int,gender:int,extGender:int,adId:bigint>>>, "
    "demographics array<struct<lastModifiedTimeInSeconds:int,genderId:int>>"
)


def _acts(*items):
    return [{"impression": {"timeStampInSeconds": t, "gender": g, "extGender": e, "adId": a}} for t, g, e, a in items]


def _demo(*items):
    return [{"lastModifiedTimeInSeconds": t, "genderId": g} for t, g in items]


@pytest.fixture(scope="module")
def toy_profiles(spark):
    # Made-up profiles covering late, gender-less and external-gender events.
    rows = [
        (1, _acts((100, 1, None, 11), (90, 2, None, 12), (50, None, 2, 13), (60, 1, None, 14), (200, None, None, 15)), None, None, None),
        (2, _acts((10, 1, None, 11)), None, None, _demo((5, 2), (5, 1), (9, None))),
        (3, None, _acts((10, 2, None, 12)), _acts((20, 1, None, 12)), None),
        (4, None, None, None, _demo((5, 1))),
        (5, _acts((10, None, None, 11)), None, None, None),
    ]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def test_profile_goldens(toy_profiles):
    got = {r.user_key: (r.gender, list(r.ads)) for r in pf.user_histories(toy_profiles).collect()}
    assert got == {"1": ("1", [14, 13, 11]), "2": ("2", [11]), "3": ("2", [12, 12])}


def test_bag_of_ads_golden(spark, toy_profiles):
    vocab = spark.createDataFrame([("11", 1), ("12", 2), ("13", 3)], "term string, idx int")
    bags = {r.user_key: (r.label, list(r.indices), list(r.values)) for r in vc.bag_of_ads(pf.user_histories(toy_profiles), vocab).collect()}
    assert bags == {"1": (0.0, [1, 3], [1.0, 1.0]), "2": (1.0, [1], [1.0]), "3": (1.0, [2], [2.0])}
    kept = vc.min_active_features(vc.bag_of_ads(pf.user_histories(toy_profiles), vocab))
    assert [r.user_key for r in kept.collect()] == ["1"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_histories_match_brute_force(spark, folder):
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), folder)
    profiles = brute.load_profiles(base)
    want = Counter((k, g, tuple(a)) for k, g, a in brute.histories(profiles))
    got = Counter((r.user_key, r.gender, tuple(r.ads)) for r in au.user_histories(spark, base).collect())
    assert got == want

    want_kinds = Counter()
    for p in profiles:
        for k in brute.KINDS:
            g, ads = brute.fold(p[k])
            want_kinds[(brute.key(p), k, g, tuple(ads))] += 1
    got_kinds = Counter((r.user_key, r.kind, r.gender, tuple(r.ads)) for r in au.activity_gender_ads(spark, base).collect())
    assert got_kinds == want_kinds

    want_demo = Counter((brute.key(p), brute.demographic(p["demographics"])) for p in profiles)
    got_demo = Counter((r.user_key, r.gender) for r in au.latest_demographic(spark, base).collect())
    assert got_demo == want_demo

    want_gender = Counter(brute.summary(p)[:2] for p in profiles)
    assert Counter((r.user_key, r.gender) for r in au.resolve_gender(spark, base).collect()) == want_gender

    counts = Counter()
    for k, _, ads in brute.histories(profiles):
        for a in ads:
            counts[(k, a)] += 1
    assert {(r.user_key, r.ad_id): r["count"] for r in au.user_ad_counts(spark, base).collect()} == dict(counts)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ad_selection_and_vectors_match_brute_force(spark, folder):
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), folder)
    hist = brute.histories(brute.load_profiles(base))
    scores = brute.chi_square([(g, [str(a) for a in ads]) for _, g, ads in hist], 1)
    got = {r.term: r.score for r in au.ad_selection(spark, base).collect()}
    assert set(got) == set(scores)
    for t, s in scores.items():
        assert got[t] == pytest.approx(s, rel=1e-9, abs=1e-9)

    vocab = brute.vocabulary(scores, 3000)
    assert {r.term: r.idx for r in au.vocabulary_index(spark, base).collect()} == vocab

    want = Counter()
    for k, g, ads in hist:
        c = Counter(vocab[str(a)] for a in ads if str(a) in vocab)
        idx = sorted(c)
        want[(k, float(int(g) - 1), tuple(idx), tuple(float(c[i]) for i in idx))] += 1
    got_bags = Counter(
        (r.user_key, r.label, tuple(r.indices), tuple(r.values)) for r in au.bag_of_ads(spark, base).collect()
    )
    assert got_bags == want


def test_split_is_stable_and_complete(spark, sf001):
    a = au.stratified_split(spark, sf001)
    b = au.stratified_split(spark, sf001).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    kept = au.min_active_features(spark, sf001).filter(F.col("label").isin(0.0, 1.0)).count()
    assert a.count() == kept
    share = a.filter(F.col("split") == "train").count() / kept
    assert 0.7 < share < 0.9


def test_model_report_predicts_held_out_rows(spark, sf001, scratch):
    report = au.audience_model_report(spark, sf001, f"{scratch}/report")
    stored = {r["label"]: r for r in spark.read.parquet(f"{scratch}/report/per_label_metrics").collect()}
    rows = [(r["label"], r["prediction"]) for r in report.collect()]
    for label in (0.0, 1.0):
        right = sum(row == (label, label) for row in rows)
        precision, recall = right / max(1, sum(p == label for _, p in rows)), right / sum(y == label for y, _ in rows)
        f1 = 2 * precision * recall / (precision + recall) if right else 0.0
        assert [stored[label][c] for c in ("precision", "recall", "f1")] == pytest.approx([precision, recall, f1])
    held_out = au.stratified_split(spark, sf001).filter(F.col("split") == "test").count()
    assert report.count() == held_out
    assert {r.prediction for r in report.select("prediction").distinct().collect()} <= {0.0, 1.0}
