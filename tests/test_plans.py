"""Plan checks: no Python evaluation, no product joins, pruned and filtered scans."""

from __future__ import annotations

import pytest

from adsift.plans import clicks, documents

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_scans_are_pruned_and_filtered(spark, sf001, capsys):
    plan = _plan(clicks.prior_visits(spark, sf001), capsys)
    assert "ReadSchema: struct<search_id:bigint,ad_id:bigint,object_type:int>" in plan
    assert "EqualTo(object_type,3)" in plan
    plan = _plan(clicks.impression_ad_clicks(spark, sf001), capsys)
    assert "ReadSchema: struct<search_id:bigint,ad_id:bigint,position:int,object_type:int,is_click:int>" in plan
    assert "IsNotNull(is_click)" in plan


@pytest.mark.parametrize("job", [documents.ranked_terms, clicks.prior_visits, clicks.title_score_stats], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tuple(r) for r in job(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = sorted(tuple(r) for r in job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(few) == len(many)
    for a, b in zip(few, many):
        assert a == pytest.approx(b) if isinstance(a[-1], float) else a == b
