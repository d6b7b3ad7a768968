"""Bucketed logs: the same results, without a shuffle of either log."""

from __future__ import annotations

import re

import pytest

from adsift.operators import clicks as ck
from adsift.plans import clicks
from adsift.plans.search_buckets import SearchBuckets
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return SearchBuckets.store(spark, sf001, buckets=8)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_log_is_shuffled_for_the_join(spark, stored):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # these tables are small; large ones are not broadcast
    try:
        for df in (stored.impression_searches(), stored.labeled_queries(), ck.labeled_searches(stored.impressions, stored.searches)):
            plan = plan_of(df)
            assert re.search("SortMergeJoin|ShuffledHashJoin", plan) and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_results_equal_those_of_the_plain_tables(spark, sf001, stored):
    assert assert_matches(stored.labeled_queries(), clicks.CLICK_LABELED_QUERIES_SQL, sf001, {"query_terms"}) > 0
    for found, sql in zip(stored.term_scores(), (clicks.QUERY_TERM_SELECTION_SQL, clicks.PARAM_KEY_SELECTION_SQL)):
        assert assert_matches(found, sql, sf001) > 0
    assert stored.impression_searches().count() == stored.impressions.count()
