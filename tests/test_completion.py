"""Completed ad categories and the campaign audience report against their reference SQL."""

from __future__ import annotations

import pytest

from adsift.plans import ad_categories, audience
from tests.oracle import assert_matches


@pytest.mark.parametrize("tables", ["odd", "sf001"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (ad_categories.ad_category_completion, ad_categories.AD_CATEGORY_COMPLETION_SQL),
        (audience.campaign_audience_report, audience.CAMPAIGN_AUDIENCE_REPORT_SQL),
        (audience.audience_completion, audience.AUDIENCE_COMPLETION_SQL),
    ],
)
def test_jobs_equal_reference_sql(spark, tables, request, job, sql):
    base_dir = request.getfixturevalue(tables)
    assert assert_matches(job(spark, base_dir), sql, base_dir) > 0


def test_without_known_categories_nothing_is_predicted(spark):
    ads = spark.createDataFrame([(1, 5, "old bike"), (2, None, None)], "ad_id bigint, category_id bigint, title string")
    found = ad_categories.complete_categories(ads, spark.createDataFrame([], "category_id bigint"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, None, "predicted"), (2, None, "predicted")]
