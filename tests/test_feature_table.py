"""The 54-slot feature table on a small hand-made set of click tables."""

from __future__ import annotations

import pytest

from adsift.plans import click_features as cf
from adsift.sources.tables import SCHEMAS

# Made-up rows covering unmatched keys, dropped rows and repeated contacts.
IMPRESSIONS = [
    (1, 10, 1, 3, 0.02, 1),
    (2, 20, 1, 3, 0.05, 0),
    (3, 10, 7, 3, 0.01, 0),
    (9, 99, 1, 3, 0.03, 0),
    (1, 20, 2, 1, None, None),
    (1, 21, 2, 3, 0.04, None),
    (2, 10, 2, 1, 0.04, 1),
]
SEARCHES = [
    (1, "2015-05-17 10:00:00.0", 500, 7, 1, "red bike a red", 30, 5, "{83:'x', 175:'y', 9:'z'}"),
    (2, "2015-05-18 09:00:00.0", 501, 8, 0, "sofa", 31, 5, "{1:'q'}"),
    (3, "2015-05-18 09:30:00.0", 500, 7, 1, "bike", 30, 5, None),
]
ADS = [
    (10, 30, 5, "{83:'x', 5:'z'}", 100.0, "red red bike", 1),
    (20, None, 6, None, 300.0, "sofa", 1),
    (21, 30, 5, None, None, "bike", 0),
]
USERS = [(7, 70, 71, 72, 73)]
CATEGORIES = [(5, 3, 2, 50), (6, 3, 2, 60)]
LOCATIONS = [(30, 3, 4, 300), (31, 2, 4, None)]
VISITS = [
    (7, 500, 10, "2015-05-16 08:00:00.0"),
    (7, 999, 10, "2015-05-16 08:00:00.0"),
    (7, 500, 10, "2015-05-16 08:30:00.0"),
    (7, 500, 10, "2015-05-17 10:00:00.0"),
    (7, 500, 20, "2015-05-16 08:00:00.0"),
    (8, 501, 20, "2015-05-16 08:00:00.0"),
]
PHONES = [(7, 500, 10, "2015-05-17 09:59:59.0"), (7, 500, 10, "2015-05-19 00:00:00.0")]

Z4 = [0, 0, 0, 0]
EXPECTED = {
    (1, 10): [1, 1, 10, 1, 0.02, 17, 1, 500, 7, 1, 2, 30, 5, 70, 73, 71, 72, 10, 5, 12, 100, 1, 1,
              5, 3, 2, 50, 5, 3, 2, 50, 30, 3, 4, 300, 30, 3, 4, 300, 1, 5, 2, 8, 2.5, 1, 4, 5, 3, 6, 0.9,
              50, 50, 0, 2, 1],
    (2, 20): [0, 2, 20, 1, 0.05, 18, 2, 501, 8, 0, 1, 31, 5, *Z4, 20, 6, 4, 300, 1, 0,
              5, 3, 2, 50, 6, 3, 2, 60, *Z4, *Z4, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 300, 50, 1, 0, 0],
    (3, 10): [0, 3, 10, 7, 0.01, 0, 0, 0, 0, 0, 0, 0, 0, *Z4, 10, 5, 12, 100, 1, 1,
              *Z4, 5, 3, 2, 50, *Z4, 30, 3, 4, 300, 0, 0, 0, 0, 0, 0, 0, 5, 3, 6, 0, 50, 0, 1, 0, 0],
    (9, 99): [0, 9, 99, 1, 0.03] + [0] * 50,
}


def test_all_54_slots(spark):
    def frame(rows, name):
        return spark.createDataFrame(rows, SCHEMAS[name])

    tables = cf.ClickTables(
        frame(IMPRESSIONS, "impressions"), frame(SEARCHES, "searches"), frame(ADS, "ads"), frame(USERS, "users"),
        frame(CATEGORIES, "categories"), frame(LOCATIONS, "locations"), frame(VISITS, "visits"),
        frame(PHONES, "phone_requests"),
    )
    scores = cf.TermScores(
        keys=spark.createDataFrame([("83", 2.0), ("175", 2.0), ("9", 8.0)], "term string, score double"),
        queries=spark.createDataFrame([("red", 4.0), ("bike", 1.0)], "term string, score double"),
        titles=spark.createDataFrame([("red", 6.0), ("bike", 3.0)], "term string, score double"),
    )
    rows = cf.click_feature_table(tables, scores, click_history="total", guarded=True).collect()
    assert len(rows) == 4
    got = {(r.search_id, r.ad_id): [r.label, *r.features] for r in rows}
    assert set(got) == set(EXPECTED)
    for pair, want in EXPECTED.items():
        assert len(got[pair]) == 55
        assert got[pair] == pytest.approx([float(v) for v in want]), pair


def test_slots_equal_their_side_tables(spark, sf001):
    """Stored tables need no guard: a slot is zero only where its table has no match."""
    from pyspark.sql import functions as F

    from adsift.plans import clicks as c

    table = c.click_feature_table(spark, sf001).select("search_id", "ad_id", "features").distinct().cache()
    sides = {
        39: (c.param_overlap, "search_id, ad_id"),
        53: (c.prior_visits, "search_id, ad_id"),
        54: (c.prior_phone_requests, "search_id, ad_id"),
    }
    for slot, (job, keys) in sides.items():
        keys = keys.split(", ")
        side = job(spark, sf001)
        value = next(n for n in side.columns if n not in keys)
        joined = table.join(side.distinct(), keys)
        assert joined.count() > 0
        assert joined.where(F.col("features")[slot - 1] != F.col(value)).count() == 0, slot
    users = c.search_users(spark, sf001).where("user_agent_family_id IS NOT NULL").select("search_id", "user_agent_family_id")
    joined = table.join(users, "search_id")
    assert joined.count() > 0
    assert joined.where(~F.array_contains("features", F.col("user_agent_family_id").cast("double"))).count() == 0


def test_times_with_a_trailing_line_end_are_null(spark):
    from adsift.functions.times import parse_click_time

    rows = spark.createDataFrame([("2015-05-17 10:00:00\n",), ("2015-05-17 10:00:00.5\n",), ("2015-05-17 10:00:00.5",)], "t string")
    assert [r[0] is None for r in rows.select(parse_click_time("t")).collect()] == [True, True, False]


def test_impressions_meet_their_ad_before_their_search(spark, sf001):
    """Many impressions share an ad, so these rows must still be narrow when they are sorted by it."""
    import re

    from adsift.plans import clicks as c

    plan = c.base_features(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    joined = re.findall(r"Join LeftOuter, \((search_id|ad_id)#", plan)
    assert joined.index("search_id") < joined.index("ad_id")
