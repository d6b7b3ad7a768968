"""Paged ingestion, restarts and the online regression."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from adsift.sources import ingest
from adsift.streaming import online
from adsift.workspace import Landing


def _source(spark, n=250):
    # Made-up training rows with ids 1..n, all contextual.
    rows = [(i, 3, i % 2, 1000 + i, 2000 + i, 1 + i % 8, 0.01 * (i % 5)) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "id bigint, objectType int, isClick int, searchID bigint, adID bigint, position int, histctr double")


def test_pages_of_100_until_empty(spark, scratch):
    landing = Landing(spark, scratch)
    assert ingest.ingest_pages(_source(spark), landing) == ingest.Cursor(3, 250)
    sizes = {r.page: r["count"] for r in ingest.landed_rows(landing).groupBy("page").count().collect()}
    assert sizes == {1: 100, 2: 100, 3: 50}
    cursors = landing.read("cursors", ingest.CURSOR_SCHEMA).orderBy("page").collect()
    assert [(c.page, c.last_id, c.rows) for c in cursors] == [(1, 100, 100), (2, 200, 100), (3, 250, 50)]
    assert ingest.ingest_pages(_source(spark), landing) == ingest.Cursor(3, 250)
    assert len(landing.folders()) == 1


def test_source_without_contextual_rows_lands_nothing(spark, scratch):
    landing = Landing(spark, scratch)
    assert ingest.ingest_pages(_source(spark).where("objectType = 1"), landing) == ingest.Cursor(0, 0)
    assert ingest.landed_rows(landing).count() == 0
    results = online.stream_regression(landing, f"{scratch}/out")
    assert results.read("weights", online.WEIGHT_SCHEMA).count() == 0


def test_a_stop_at_any_point_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    src, landing = _source(spark), Landing(spark, scratch)
    assert ingest.ingest_pages(src, landing, max_pages=1) == ingest.Cursor(1, 100)

    def stop(*_args):
        raise KeyboardInterrupt

    # Rows and cursors are written, but the step is not recorded.
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Landing, "record", stop)
        ingest.ingest_pages(src, landing, max_pages=1)
    assert ingest.landed_rows(landing).count() == 100
    # A write that stopped half way leaves files in a folder that no step names.
    src.limit(7).write.parquet(f"{landing.new_folder()}/rows")
    assert ingest.ingest_pages(src, landing) == ingest.Cursor(3, 250)
    landed = ingest.landed_rows(landing)
    assert landed.count() == landed.select("id").distinct().count() == 250
    assert landed.where("page <> ceil(id / 100)").count() == 0


def test_regression_steps_golden():
    settings = online.RegressionSettings(iterations=1)
    x = np.array([[1.0], [2.0]])
    y = np.array([2.0, 4.0])
    w = online.sgd_steps(x.T @ x, x.T @ y, 2.0, np.zeros(1), settings)
    assert w[0] == pytest.approx(0.5)
    assert list(x @ w) == pytest.approx([0.5, 1.0])
    w2 = online.sgd_steps(x.T @ x, x.T @ y, 2.0, w, settings)
    assert w2[0] == pytest.approx(0.875)
    two = online.sgd_steps(x.T @ x, x.T @ y, 2.0, np.zeros(1), online.RegressionSettings(iterations=2))
    assert two[0] == pytest.approx(0.765165, abs=1e-6)


def test_stream_replays_nothing_and_quarantines(spark, scratch):
    src = _source(spark, 230).withColumn("histctr", F.when(F.col("id") == 7, None).otherwise(F.col("histctr")))
    landing = Landing(spark, f"{scratch}/pages")
    ingest.ingest_pages(src, landing, max_pages=2)

    def weights(results):
        return {r.batch: list(r.weights) for r in results.read("weights", online.WEIGHT_SCHEMA).collect()}

    first = weights(online.stream_regression(landing, f"{scratch}/stream"))
    assert sorted(first) == [1, 2]
    # More pages arrive; the restarted stream processes only the new one.
    ingest.ingest_pages(src, landing)
    results = online.stream_regression(landing, f"{scratch}/stream")
    assert len(results.folders()) == 2
    after = weights(results)
    assert sorted(after) == [1, 2, 3]
    assert after[1] == first[1] and after[2] == first[2]
    assert results.read("quarantine", ingest.LANDED_SCHEMA).count() == 1
    assert results.read("predictions", online.PREDICTION_SCHEMA).count() == 229
    # A stream that lost its checkpoint and results gets the same weights from all pages at once or in steps.
    again = weights(online.stream_regression(landing, f"{scratch}/other"))
    assert all(again[page] == pytest.approx(after[page]) for page in after)


def test_weights_stay_bounded_for_ids_of_any_size(spark, scratch):
    # Made-up ids jump from thousands to 1e10 after the first page.
    jump = F.when(F.col("id") > 100, F.lit(10_000_000_000)).otherwise(F.lit(0))
    src = _source(spark, 600).withColumn("searchID", F.col("searchID") + jump).withColumn("adID", F.col("adID") + jump)
    landing = Landing(spark, f"{scratch}/pages")
    ingest.ingest_pages(src, landing)
    rows = online.stream_regression(landing, f"{scratch}/stream").read("weights", online.WEIGHT_SCHEMA).collect()
    assert len(rows) == 6
    assert all(abs(w) < 10 for r in rows for w in r.weights)


def test_regression_jobs_go_on_in_their_run_folder(spark, sf001, scratch):
    from adsift.plans import stream_jobs

    weights = stream_jobs.online_regression(spark, sf001, scratch)
    pages = weights.count()
    assert pages > 1
    predictions = stream_jobs.online_predictions(spark, sf001, scratch)
    assert predictions.select("batch").distinct().count() == pages
    assert predictions.where("prediction IS NULL OR abs(prediction) > 10").count() == 0
    assert len(Landing(spark, f"{scratch}/regression/results").folders()) == 1


def test_jobs_match_reference_sql(spark, sf001):
    from adsift.plans import stream_jobs
    from tests.oracle import assert_matches

    assert assert_matches(stream_jobs.train_sample_ingest(spark, sf001), stream_jobs.TRAIN_SAMPLE_INGEST_SQL, sf001) > 0
    assert assert_matches(stream_jobs.example_stream(spark, sf001), stream_jobs.EXAMPLE_STREAM_SQL, sf001) > 0


def test_click_rates_match_reference_sql(spark, sf001, odd):
    from adsift.plans import stream_jobs
    from tests.oracle import assert_matches

    assert assert_matches(stream_jobs.click_rate_monitor(spark, sf001), stream_jobs.CLICK_RATE_MONITOR_SQL, sf001) > 0
    assert_matches(stream_jobs.click_rate_monitor(spark, odd), stream_jobs.CLICK_RATE_MONITOR_SQL, odd)


def test_click_rates_count_each_row_once_over_stops_and_late_files(spark, scratch, monkeypatch):
    from adsift.plans import stream_jobs

    # Made-up searches: even ids at 10:xx, odd ones an hour later, and every seventh without a readable time.
    times = [(1000 + i, "unknown" if i % 7 == 0 else f"2015-05-01 {10 + i % 2}:{i % 60:02d}:00") for i in range(1, 200)]
    spark.createDataFrame(times, "search_id bigint, search_date string").write.parquet(f"{scratch}/searches.parquet")
    rows = _source(spark)
    rows.where("id <= 150").repartition(3).write.parquet(f"{scratch}/train_sample.parquet")

    record = Landing.record
    landed = []

    def stop_after_first(self, step, folder):
        if landed:
            raise RuntimeError("stopped")
        landed.append(step)
        record(self, step, folder)

    monkeypatch.setattr(Landing, "record", stop_after_first)
    with pytest.raises(Exception, match="stopped"):
        stream_jobs.click_rate_monitor(spark, scratch, f"{scratch}/run", files_per_batch=1)
    monkeypatch.setattr(Landing, "record", record)
    stream_jobs.click_rate_monitor(spark, scratch, f"{scratch}/run", files_per_batch=1)
    rows.where("id > 150").write.mode("append").parquet(f"{scratch}/train_sample.parquet")
    resumed = stream_jobs.click_rate_monitor(spark, scratch, f"{scratch}/run").collect()
    fresh = stream_jobs.click_rate_monitor(spark, scratch, f"{scratch}/fresh").collect()

    assert sum(r["examples"] for r in resumed) == 250 and len(resumed) == 3
    assert {(r["hour"], r["examples"], r["clicks"], round(r["expected_clicks"], 9)) for r in resumed} == {
        (r["hour"], r["examples"], r["clicks"], round(r["expected_clicks"], 9)) for r in fresh
    }


def test_contact_stream_matches_reference_sql(spark, sf001, odd):
    from adsift.plans import stream_jobs
    from tests.oracle import assert_matches

    for base_dir in (sf001, odd):
        assert assert_matches(stream_jobs.contact_stream(spark, base_dir), stream_jobs.CONTACT_STREAM_SQL, base_dir) > 0


def test_repeated_contacts_count_once_over_files_and_stops(spark, scratch):
    from adsift.streaming.contacts import follow_contacts, new_contacts

    def visits(days):
        rows = [(u, ip, 7, f"2015-05-{d:02d} 10:00:00.0") for d in days for u in range(20) for ip in (1, 2)]
        return spark.createDataFrame(rows, "user_id bigint, ip_id bigint, ad_id bigint, view_date string").coalesce(1)

    def logs():
        phone = "user_id bigint, ip_id bigint, ad_id bigint, phone_request_date string"
        return spark.readStream.schema(visits([1]).schema).parquet(f"{scratch}/visits"), spark.readStream.schema(phone).parquet(f"{scratch}/phones")

    spark.createDataFrame([(1, 1, 7, "2015-05-01 10:00:00.0")], "user_id bigint, ip_id bigint, ad_id bigint, phone_request_date string").write.parquet(f"{scratch}/phones")
    for days in ([1, 2], [2, 3], [1, 4]):  # each run sees repeats of an earlier one
        visits(days).write.mode("append").parquet(f"{scratch}/visits")
        found = follow_contacts(*logs(), f"{scratch}/run")
    assert found.count() == found.distinct().count() == 4 * 20 + 1

    # An event is forgotten once the stream is twice the delay of three days ahead of it.
    for day in range(1, 13):
        spark.range(50).selectExpr("'visit' AS kind", "id AS user_id", "7L AS ad_id", f"timestamp'2015-05-{day:02d} 10:00:00' AS ts").coalesce(1).write.mode("append").parquet(f"{scratch}/days")
    events = spark.readStream.schema("kind string, user_id bigint, ad_id bigint, ts timestamp").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/days")
    query = new_contacts(events).writeStream.format("noop").option("checkpointLocation", f"{scratch}/days-state").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 600
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2 * 3 * 50


def test_prior_contact_stream_matches_reference_sql(spark, sf001, odd):
    from adsift.plans import stream_jobs
    from tests.oracle import assert_matches

    for base_dir in (sf001, odd):
        assert assert_matches(stream_jobs.prior_contact_stream(spark, base_dir), stream_jobs.PRIOR_CONTACT_STREAM_SQL, base_dir) > 0


def test_late_contacts_raise_counts_over_restarts(spark, scratch):
    from adsift.streaming.earlier_contacts import follow_earlier_contacts

    # Made-up rows: (search or kind, user, ad, day and hour of arrival's own time), in the order of arrival.
    shown_schema, contact_schema = "search_id bigint, ad_id bigint, user_id bigint, ts timestamp", "kind string, user_id bigint, ad_id bigint, ts timestamp"
    steps = [
        ([(1, 1, 7, "02 10"), (1, 1, 7, "02 10"), (2, 1, 8, "02 10")], [("visit", 1, 7, "01 09"), ("visit", 1, 7, "02 10")]),
        ([(3, 1, 7, "04 00")], [("visit", 1, 7, "01 12"), ("visit", 1, 7, "01 09"), ("phone", 1, 7, "03 00"), ("visit", None, 7, "01 00")]),
        ([(4, 2, 7, "20 00")], []),  # moves the watermark to day 17
        ([(5, 1, 7, "21 00"), (6, 1, 8, "21 00")], [("visit", 1, 7, "01 13"), ("phone", 1, 7, "20 12")]),  # the first contact is too late
    ]

    def at(text):
        return None if text is None else f"2015-05-{text}:00:00"

    def write(rows, schema, folder):
        frame = spark.createDataFrame([(*r[:-1], at(r[-1])) for r in rows], schema.replace("ts timestamp", "ts string"))
        frame.withColumn("ts", F.to_timestamp("ts")).coalesce(1).write.mode("append").parquet(f"{scratch}/{folder}")

    for searches, contacts in steps:
        write([(s, ad, u, t) for s, u, ad, t in searches], shown_schema, "shown")
        write(contacts, contact_schema, "contacts")
        streams = [spark.readStream.schema(c).parquet(f"{scratch}/{f}") for c, f in ((shown_schema, "shown"), (contact_schema, "contacts"))]
        found = {tuple(r) for r in follow_earlier_contacts(*streams, f"{scratch}/run").collect()}
        if searches[0][0] == 3:  # the late visit counts for search 1 as well
            assert found == {(1, 7, 2, 0), (2, 8, 0, 0), (3, 7, 3, 1)}
    assert found == {(1, 7, 2, 0), (2, 8, 0, 0), (3, 7, 3, 1), (4, 7, 0, 0), (5, 7, 3, 2), (6, 8, 0, 0)}


def test_many_pairs_are_counted_together(spark, scratch):
    from adsift.streaming.earlier_contacts import follow_earlier_contacts

    # Made-up rows: each of 300,000 pairs of a user and an ad has one search and an earlier visit.
    pairs = spark.range(300_000).selectExpr("id AS search_id", "id % 1000 AS ad_id", "id AS user_id")
    pairs.selectExpr("*", "timestamp'2015-05-02 10:00:00' AS ts").write.parquet(f"{scratch}/shown")
    pairs.selectExpr("'visit' AS kind", "user_id", "ad_id", "timestamp'2015-05-01 10:00:00' AS ts").write.parquet(f"{scratch}/contacts")
    streams = [spark.readStream.schema(spark.read.parquet(f"{scratch}/{f}").schema).parquet(f"{scratch}/{f}") for f in ("shown", "contacts")]
    started = time.monotonic()
    found = follow_earlier_contacts(*streams, f"{scratch}/run")
    assert found.where("prior_visits = 1 AND prior_phone_requests = 0").count() == found.count() == 300_000
    assert time.monotonic() - started < 60
