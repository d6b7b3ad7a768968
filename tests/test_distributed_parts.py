"""The distributed building blocks against brute force on made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from adsift.operators import history, ranking


def test_count_earlier_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    start = datetime(2015, 5, 1)
    # One hot key holds most events; times fall in many 60-second buckets and tie often.
    events = []
    for _ in range(3000):
        key = 1 if rng.random() < 0.7 else rng.randint(2, 20)
        ts = None if rng.random() < 0.02 else start + timedelta(seconds=rng.randint(0, 1800))
        events.append((key, ts, rng.randint(0, 3)))
    points = []
    for i in range(500):
        key = None if i % 97 == 0 else (1 if rng.random() < 0.6 else rng.randint(2, 25))
        ts = None if i % 89 == 0 else start + timedelta(seconds=rng.randint(0, 1900))
        points.append((i, key, ts))
    ev = spark.createDataFrame(events, "k bigint, ts timestamp, v bigint")
    pt = spark.createDataFrame(points, "pid bigint, k bigint, ts timestamp")
    got = {
        r.pid: (r.n, r.total)
        for r in history.count_earlier(pt, ev, ["k"], {"n": F.lit(1), "total": F.col("v")}, bucket_seconds=60).collect()
    }
    assert len(got) == len(points)
    for pid, key, ts in points:
        if key is None or ts is None:
            want = (0, 0)
        else:
            earlier = [v for k, t, v in events if k == key and t is not None and t < ts]
            want = (len(earlier), sum(earlier))
        assert got[pid] == want, pid


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_rank_equals_a_single_sort(spark, parts):
    rng = random.Random(parts)
    rows = [(f"t{i:04d}", float(rng.randint(0, 50))) for i in range(700)]
    df = spark.createDataFrame(rows, "term string, score double")
    got = {r.term: r["rank"] for r in ranking.global_rank(df, ranking.score_order(), num_partitions=parts).collect()}
    want = {t: i + 1 for i, (t, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_counting_earlier_events_shuffles_points_once(spark):
    rows = spark.createDataFrame([(1, "2015-05-01 10:00:00", "a"), (1, "2015-05-01 12:00:00", "b"), (None, "2015-05-01 12:00:00", "c")], "k int, ts string, note string")
    rows = rows.withColumn("ts", F.col("ts").cast("timestamp"))
    counted = history.count_earlier(rows, rows, ["k"])
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 4
    assert {r["note"]: r["earlier"] for r in counted.collect()} == {"a": 0, "b": 1, "c": 0}


def _contacts(spark):
    """Made-up contacts: user 1 saw ads 10 and 11 in search 5, but contacted ads 10 and 12."""
    rows = [("visit", 1, 10, "2015-05-01 10:00:00"), ("phone", 1, 12, "2015-05-01 10:00:00")]
    contacts = spark.createDataFrame(rows, "kind string, user_id long, ad_id long, ts string").withColumn("ts", F.col("ts").cast("timestamp"))

    def searches(time):
        rows = spark.createDataFrame([(5, 1, time)], "search_id long, user_id long, search_ts string")
        return rows.withColumn("search_ts", F.col("search_ts").cast("timestamp"))

    shown = spark.createDataFrame([(5, 10, 1), (5, 11, 2)], "search_id long, ad_id long, position int")
    return contacts, searches, shown


def test_earlier_contacts_can_leave_out_pairs_that_never_met(spark):
    contacts, searches, shown = _contacts(spark)
    users = spark.createDataFrame([(1,)], "user_id long")
    args = (shown, searches("2015-05-01 11:00:00"), users, contacts)
    assert [tuple(r) for r in history.prior_contacts(*args, found_only=True).collect()] == [(5, 10, 1, 0)]
    assert sorted(tuple(r) for r in history.prior_contacts(*args).collect()) == [(5, 10, 1, 0), (5, 11, 0, 0)]


def test_contacts_are_counted_apart_from_the_joins_that_find_them(spark, monkeypatch):
    """Joins and counts in one stage would each hold their rows in every task at the same time."""
    contacts, searches, shown = _contacts(spark)
    counted = []
    count = history.count_earlier

    def watched(points, events, *rest, **named):
        counted.extend([points, events])
        return count(points, events, *rest, **named)

    monkeypatch.setattr(history, "count_earlier", watched)
    users = spark.createDataFrame([(1,)], "user_id long")
    found = history.prior_contacts(shown, searches("2015-05-01 11:00:00"), users, contacts.union(contacts))
    assert sorted(tuple(r) for r in found.collect()) == [(5, 10, 1, 0), (5, 11, 0, 0)]
    assert [rows.count() for rows in counted] == [1, 1]
    for rows in counted:
        assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_attribution_orders_only_contacts_with_a_shown_ad(spark, monkeypatch):
    contacts, searches, shown = _contacts(spark)
    ordered = []
    latest = history.latest_until

    def watched(points, events, *rest):
        ordered.extend([points.count(), events.count()])
        return latest(points, events, *rest)

    monkeypatch.setattr(history, "latest_until", watched)
    found = history.contact_attribution(contacts, searches("2015-05-01 09:00:00"), shown)
    assert sorted((r["ad_id"], r["search_id"], r["position"]) for r in found.collect()) == [(10, 5, 1), (12, None, None)]
    assert ordered == [1, 1]
