"""Audience jobs against their reference SQL, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from adsift.plans import audience as au
from tests.oracle import assert_matches

CASES = [
    ("scan_profiles", au.scan_profiles, au.SCAN_PROFILES_SQL),
    ("activity_gender_ads", au.activity_gender_ads, au.ACTIVITY_GENDER_ADS_SQL),
    ("latest_demographic", au.latest_demographic, au.LATEST_DEMOGRAPHIC_SQL),
    ("resolve_gender", au.resolve_gender, au.RESOLVE_GENDER_SQL),
    ("merged_ad_history", au.merged_ad_history, au.MERGED_AD_HISTORY_SQL),
    ("user_histories", au.user_histories, au.USER_HISTORIES_SQL),
    ("user_ad_counts", au.user_ad_counts, au.USER_AD_COUNTS_SQL),
    ("user_histories_export", au.user_histories_export, au.USER_HISTORIES_EXPORT_SQL),
    ("ad_selection", au.ad_selection, au.AD_SELECTION_SQL),
    ("vocabulary_index", au.vocabulary_index, au.VOCABULARY_INDEX_SQL),
    ("bag_of_ads", au.bag_of_ads, au.BAG_OF_ADS_SQL),
    ("min_active_features", au.min_active_features, au.MIN_ACTIVE_FEATURES_SQL),
    ("stratified_split", au.stratified_split, au.STRATIFIED_SPLIT_SQL),
    ("audience_libsvm_export", au.audience_libsvm_export, au.AUDIENCE_LIBSVM_EXPORT_SQL),
    ("audience_split_export", au.audience_split_export, au.AUDIENCE_SPLIT_EXPORT_SQL),
    ("naive_bayes", au.naive_bayes, au.NAIVE_BAYES_SQL),
    ("audience_model_report", au.audience_model_report, au.AUDIENCE_MODEL_REPORT_SQL),
    ("per_label_metrics", au.per_label_metrics, au.PER_LABEL_METRICS_SQL),
    ("false_positive_rate", au.false_positive_rate, au.FALSE_POSITIVE_RATE_SQL),
    ("audience_completion", au.audience_completion, au.AUDIENCE_COMPLETION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name, job, sql):
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), folder)
    assert_matches(job(spark, base), sql, base)
