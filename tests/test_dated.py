"""Tables kept up to date by day: restarts, replaced days, and equality with a full run."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from adsift.plans import ad_history, dated_features
from adsift.plans import click_features as cf
from adsift.sources.dated import DatedTables
from tests.oracle import assert_matches


def test_a_date_taken_in_again_replaces_its_part(spark, scratch):
    tables = DatedTables(spark, f"{scratch}/t")
    assert tables.read("n", "n bigint").count() == 0
    for date, n in (("2015-05-02", 3), ("2015-05-01", 2), ("2015-05-02", 0), ("2015-05-03", 5)):
        tables.take_in(date, {"n": spark.range(n).withColumnRenamed("id", "n")})
    for reader in (tables, DatedTables(spark, f"{scratch}/t")):
        assert list(reader.folders) == ["2015-05-01", "2015-05-02", "2015-05-03"]
        assert reader.read("n", "n bigint").count() == 7 and reader.read("n", "n bigint", ["2015-05-03"]).count() == 5


def test_a_stop_while_writing_changes_nothing(spark, scratch):
    tables = DatedTables(spark, f"{scratch}/t")
    tables.take_in("2015-05-01", {"n": spark.range(2).withColumnRenamed("id", "n")})
    broken = spark.range(2).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("n"))
    with pytest.raises(Exception, match="made to fail"):
        tables.take_in("2015-05-01", {"other": spark.range(1), "n": broken})
    assert tables.read("n", "n bigint").count() == DatedTables(spark, f"{scratch}/t").read("n", "n bigint").count() == 2


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_ad_history_equals_a_full_run(spark, tables, request):
    base_dir = request.getfixturevalue(tables)
    assert assert_matches(ad_history.ad_daily_history(spark, base_dir), ad_history.AD_DAILY_HISTORY_SQL, base_dir) > 0


def test_later_days_follow_a_replaced_day(spark, scratch):
    def counts(*rows):
        return spark.createDataFrame([(ad, n, 0, 0, 0) for ad, n in rows], "ad_id bigint, " + ", ".join(f"{c} bigint" for c in ad_history.COUNTS))

    history = ad_history.AdHistory(spark, f"{scratch}/h")
    history.take_in("2015-05-01", counts((1, 5), (2, 1)))
    history.take_in("2015-05-03", counts((1, 2)))
    history = ad_history.AdHistory(spark, f"{scratch}/h")  # resumed
    history.take_in("2015-05-02", counts((2, 4)))
    history.take_in("2015-05-01", counts((1, 1), (3, 1)))
    found = {(r["ad_id"], r["day"].day): (r["impressions"], r["impressions_to_date"]) for r in history.table().collect()}
    assert found == {(1, 1): (1, 1), (3, 1): (1, 1), (2, 2): (4, 4), (1, 3): (2, 3)}


def test_features_by_day_equal_a_full_run(spark, odd, scratch):
    t = cf.ClickTables.read(spark, odd)
    # Repeated keys multiply rows in one run and not in the other, so each id keeps one row here.
    t = replace(t, **{n: getattr(t, n).dropDuplicates([k]) for n, k in (("searches", "search_id"), ("ads", "ad_id"), ("users", "user_id"), ("categories", "category_id"), ("locations", "location_id"))})
    for name in ("impressions", "searches", "ads", "users", "categories", "locations", "visits", "phone_requests"):
        getattr(t, name).write.parquet(f"{scratch}/{name}.parquet")

    def rows(table):
        return sorted((r["search_id"], r["ad_id"], repr(r["position"]), r["label"], [round(f, 9) for f in r["features"]]) for r in table.collect())

    by_day = dated_features.click_features_by_day(spark, scratch)
    assert not any("/impressions.parquet" in f or "/visits.parquet" in f for f in by_day.inputFiles())  # logs are read once, when taken in
    daily, full = rows(by_day), rows(cf.click_feature_table(cf.ClickTables.read(spark, scratch)))
    assert len(daily) == len(full) > 0
    for one, other in zip(daily, full):
        assert {n: (a, b) for n, a, b in zip(cf.FEATURE_NAMES, one[-1], other[-1]) if a != b} == {} and one == other
    assert any(r[-1][52] for r in full)
