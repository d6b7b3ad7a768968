"""Tab-separated sources, guards and text hand-off formats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adsift.functions import parse_click_time
from adsift.sources import tables as tb


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_tsv_header_skipped_in_every_file_and_guard(spark, scratch):
    folder = os.path.join(scratch, "searches")
    os.makedirs(folder)
    header = "\t".join(tb.SCHEMAS["searches"].names)
    # Made-up search lines; the second file's header must be skipped too.
    _write(os.path.join(folder, "a.tsv"), [header, "1\t2015-05-17 10:00:00.0\t500\t7\t1\tred bike\t30\t5\t{83:'x'}"])
    _write(os.path.join(folder, "b.tsv"), [header, "2\t2015-05-18 09:00:00.0\tx\t8\t0\tsofa\t31\t5", "3\tNULL\t1\t2\t0\tbike\t1\t2\t{1:'q'}"])
    raw = tb.read_tsv(spark, folder, "searches")
    assert sorted(r.search_id for r in raw.collect()) == [1, 2, 3]
    assert raw.filter(F.col("search_id") == 2).first().ip_id is None
    kept = tb.load_searches(raw, 9)
    assert sorted(r.search_id for r in kept.rows.collect()) == [1, 3]
    assert [r.search_id for r in kept.quarantine.collect()] == [2]
    assert kept.rows.filter(F.col("search_id") == 3).first().search_ts is None
    assert sorted(r.search_id for r in tb.load_searches(raw, 0).rows.collect()) == [1, 2, 3]


def test_short_tsv_lines_are_set_aside_and_unreadable_numbers_are_not(spark, scratch):
    folder = os.path.join(scratch, "locations")
    os.makedirs(folder)
    # Made-up lines: a full one, one with a trailing empty field, one too short, and one whose last field is no number.
    _write(os.path.join(folder, "a.tsv"), ["\t".join(tb.SCHEMAS["locations"].names), "1\t2\t3\t4", "2\t2\t3\t", "3\t2", "4\t\t3\tx"])
    loaded = tb.load_tsv(spark, folder, "locations")
    assert sorted(tuple(r) for r in loaded.rows.collect()) == [(1, 2, 3, 4), (4, None, 3, None)]
    assert sorted(r["location_id"] for r in loaded.quarantine.collect()) == ["2", "3"]


def test_click_time_rules(spark):
    texts = [
        ("2015-05-17 10:00:00.0", "2015-05-17 10:00:00"),
        ("2015-05-17 10:00:00", "2015-05-17 10:00:00"),
        ("2015-05-17 10:00:00.59", "2015-05-17 10:00:00.59"),
        ("2015-05-17 10:00:00.123456", "2015-05-17 10:00:00.123456"),
        (" 2015-05-17 10:00:00.0", None),
        ("2015-13-17 10:00:00.0", None),
        ("2015-05-32 10:00:00.0", None),
        ("2015/05/17 10:00:00.0", None),
        ("NULL", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(texts, "t string, want string")
    got = df.select(
        "t", F.date_format(parse_click_time("t"), "yyyy-MM-dd HH:mm:ss[.SSSSSS]").alias("g"), F.col("want").cast("timestamp").alias("w"), parse_click_time("t").alias("p")
    ).collect()
    for r in got:
        assert r.p == r.w, r.t


def test_batch_runs_write_their_outputs(spark, sf001, scratch):
    from adsift.plans import clicks, documents

    clicks.land_typed_tables(spark, sf001, f"{scratch}/typed")
    rows = spark.read.parquet(f"{scratch}/typed/impressions/rows").count()
    quarantined = spark.read.parquet(f"{scratch}/typed/impressions/quarantine").count()
    assert rows + quarantined == spark.read.parquet(f"{sf001}/impressions.parquet").count()
    clicks.run_term_selection(spark, sf001, f"{scratch}/scores")
    lines = [r.value for r in spark.read.text(f"{scratch}/scores/query_terms").collect()]
    assert lines and all(x.startswith("(") and x.endswith(")") for x in lines)
    documents.run_word_count(spark, sf001, f"{scratch}/words")
    counts = [int(r.value.rsplit(",", 1)[1][:-1]) for r in spark.read.text(f"{scratch}/words").collect()]
    assert counts == sorted(counts)


def test_calendar_does_not_follow_session_zone(spark):
    from adsift.operators.clicks import search_calendar

    df = spark.createDataFrame([(1, "2015-05-17 23:30:00.0")], "search_id bigint, search_date string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = search_calendar(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.day_of_month, row.day_of_week) == (17, 1)
