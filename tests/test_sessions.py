"""User sessions against their reference SQL, and with a busy user whose session spans many buckets."""

from __future__ import annotations

import pytest

from adsift.operators.sessions import sessions
from adsift.plans import browsing
from tests.oracle import assert_matches


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_sessions_equal_reference_sql(spark, tables, request):
    base_dir = request.getfixturevalue(tables)
    assert assert_matches(browsing.user_sessions(spark, base_dir), browsing.USER_SESSIONS_SQL, base_dir) > 0


def test_pauses_count_to_the_microsecond(spark):
    times = [0, 0, 1800, 3600.000001, 5400.000002, 7200, *range(20_000, 40_000, 100)]
    rows = spark.createDataFrame([(1, float(t), 1) for t in times] + [(2, 5.0, 1), (None, 5.0, 1), (2, None, 1)], "user_id bigint, t double, n int")
    events = rows.selectExpr("user_id", "timestamp_micros(cast(round(t * 1000000) AS bigint)) AS ts", "n")
    found = sessions(events, ["n"], bucket_seconds=600).selectExpr("user_id", "unix_micros(session_start) s", "unix_micros(session_end) e", "n")
    million = 1_000_000
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 0, 1800 * million, 3),
        (1, 3600_000_001, 3600_000_001, 1),
        (1, 5400_000_002, 7200 * million, 2),
        (1, 20_000 * million, 39_900 * million, 200),
        (2, 5 * million, 5 * million, 1),
    ]
