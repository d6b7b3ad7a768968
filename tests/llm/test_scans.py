"""Archives, secret scans, personal data and likelihoods."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from adsift.llm.lattice_lm import VOCABULARY, PieceModel, score_texts
from adsift.llm.pii import candidates, example_spans, examples, find_personal_data, luhn, strict_spans
from adsift.llm.secret_scan import scan
from adsift.llm.warc import add_framing, base32_sha1, read_archives, remove_framing, write_archives
from tests.llm.rows import documents


def test_framing_round_trip():
    rng = random.Random(4)
    for payload in (b"", b"a", b"WARC/1.1\r\n" * 5, rng.randbytes(5_000), b"\r\n\r\n0\r\n\r\nWARC/1.0"):
        framed = add_framing(payload, chunk_bytes=700)
        assert remove_framing(framed) == payload and b"WARC/1." not in framed
        assert remove_framing(framed[:-6]) is None


def test_archives_give_back_every_page(spark, scratch):
    big = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 400
    rows = [(1, "u1", "x"), (2, "u 2", big), (3, "u3", big), (4, "u4", None), (5, "u5", ""), (6, None, "y" * 999), (2, "u 2", big), (None, "u", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(pages, f"{scratch}/a", segment_bytes=1_000)
    found = sorted(
        (int(r["record_id"].split(":")[2] or -1), r["record_type"], bytes(r["payload"]).decode() if r["payload"] is not None else None)
        for r in read_archives(spark, f"{scratch}/a").collect()
    )
    assert found == [
        (-1, "response", "z"), (1, "response", "x"), (2, "response", big), (2, "response", big), (3, "revisit", None),
        (4, "response", ""), (5, "revisit", None), (6, "response", "y" * 999),
    ]


def test_base32_digest(spark):
    digest = spark.range(1).select(base32_sha1(F.lit(b"abc"))).first()[0]
    assert digest == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()


def test_widely_held_secrets_are_examples(spark):
    """The credentials are made up for this test."""
    example, own = "AKIA" + "EXAMPLE0KEY0000X", "Zq8" + "xT4mB7nK2vR9wL5yH3cD6f"
    rows = [(i, f"é {example} and more", "en", f"owner{i}") for i in range(4)]
    rows += [(10, f'Token = "{own}" {own}Aa1', "en", "o"), (11, None), (12, ""), (13, "token=short token=token=abcdefgh"), (10, "deadbeef" * 4)]
    found = sorted((r["row"]["doc_id"], s["kind"], s["start"], s["end"], s["live"]) for r in scan(documents(spark, rows)).collect() for s in r["spans"])
    assert [f for f in found if f[0] < 4] == [(i, "access", 2, 22, False) for i in range(4)]
    assert (10, "assign", 0, 9 + len(own), True) in found and (10, "hex", 0, 32, True) in found
    assert [f for f in found if f[0] == 13] == [(13, "assign", 12, 32, True)]
    assert scan(documents(spark, rows)).count() == len(rows) and scan(documents(spark, rows).limit(0)).count() == 0


def test_secrets_in_very_many_repositories_are_examples(spark):
    """The credential is made up for this test."""
    rows = [(i, "key AKIA" + "TEMPLATE0KEY000Z", "en", "one owner") for i in range(60)]
    for repositories, live in ((60, False), (61, True)):
        spans = [s for r in scan(documents(spark, rows), copied_repositories=repositories).collect() for s in r["spans"]]
        assert len(spans) == 60 and {(s["live"], s["repositories"], s["owners"]) for s in spans} == {(live, 60, 1)}


def test_personal_data_in_odd_texts(spark):
    """Addresses and numbers are made up for this test."""
    rows = [(i, f"é mail me: a.b{i}@mail.example.com or 10.0.{i}.999 / 10.0.0.{i}, 4111 1111 1111 1111, +1 (555) 010-99{i:02}") for i in range(30)]
    rows += [(40, None), (41, ""), (42, "@" * 50 + "a" * 50_000), (0, "1" * 50_000)]
    found = find_personal_data(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        base = [s["kind"] for s in r["spans"] if s["base"]]
        assert base == ([] if r["row"]["doc_id"] >= 40 or not r["spans"] else ["email", "ip", "card", "phone"])
    assert find_personal_data(documents(spark, rows).limit(0)).count() == 0
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert list(strict_spans("x@y.z_w@q.r")) == [("email", 0, 5, True), ("email", 5, 11, True)]


def test_prose_with_at_is_no_address(spark):
    """Addresses are made up for this test."""
    prose = ["They were looking at home. The cat slept", "Lunch is at noon. It is free", "Look at example.com for more", "Contact us at example.com today"]
    written = ["ask jo.doe at mail.example.com now", "ask jo (at) example (dot) com now", "e-mail: jo at example dot org"]
    rows = [(i, f"{prose[i % 4]} {i}") for i in range(100)] + [(i, f"write to jo{i}@mail.example.com soon") for i in range(100, 200)]
    rows += [(200 + i, text) for i, text in enumerate(written)]
    found = {r["row"]["doc_id"]: [rows[r["row"]["doc_id"]][1][s["start"] : s["end"]] for s in r["spans"]] for r in find_personal_data(documents(spark, rows)).collect()}
    assert not any(found[i] for i in range(100)) and all(len(found[i]) == 1 for i in range(100, 200))
    assert [found[200 + i] for i in range(3)] == [["jo.doe at mail.example.com"], ["jo (at) example (dot) com"], ["jo at example dot org"]]


def test_the_words_around_a_number_say_what_it_is(spark):
    """Numbers are made up for this test, and none of the sentences is one that the trees learn from."""
    personal = {
        "Please phone 555 123 4567 before noon": "phone",
        "Our office: tel 020 7946 0958, open daily": "phone",
        "If you are late, call (555) 010-9944": "phone",
        "His mobile number is 0161 496 0123": "phone",
        "The router answers on 2001:db8:85a3:8d3:1319:8a2e:370:7348 again": "ip",
        "Traffic came from fe80::1ff:fe23:4567:890a last night": "ip",
    }
    other = [
        "The drought years 1998 1999 2000 were hard", "Your order 555 123 4567 has left our store", "The number 250774262 is large",
        "It sold 120 000 000 copies", "Invoice 020 7946 0958 is overdue", "They met at 12:30:45 and left", "Use std::vector or a::b here", "Built 1914-1918, 2001",
    ]
    texts = [*personal, *other]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r["row"]["doc_id"]]: [s["kind"] for s in r["spans"]] for r in find_personal_data(rows).collect()}
    assert found == {text: [kind] for text, kind in personal.items()} | {text: [] for text in other}


def test_every_address_is_learned_from(spark):
    # Made-up spans: equal ones but for two among 60,000.
    features = F.array(F.lit(1.0), (F.col("id") % 30_000 == 77).cast("double"), *[F.lit(0.0)] * (len(example_spans(1)[0][2]) - 2))
    spans = spark.range(60_000).select(F.col("id").alias("place"), F.lit(0).alias("start"), F.lit("email").alias("kind"), F.lit(True).alias("valid"), features.alias("features"))
    known = examples(spans).where("features[0] = 1 AND features[2] = 0 AND size(features) > 2 AND weight <> 1")
    found = {r["rare"]: r["weight"] for r in known.groupBy((F.col("features")[1] == 1).alias("rare")).agg(F.sum("weight").alias("weight")).collect()}
    assert found[True] == pytest.approx(2 / 3) and found[False] == pytest.approx(20_000 - 2 / 3)


def test_a_long_list_of_addresses_takes_linear_time():
    """Addresses are made up for this test."""
    text = " ".join(f"jo{i}@mail.example.com 555 123 {i % 10_000:04}" for i in range(50_000))
    started = time.monotonic()
    found = candidates(text)
    assert sum(f[0] == "email" for f in found) == sum(f[0] == "phone" for f in found) == 50_000
    assert time.monotonic() - started < 60


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_older_archives_are_read_whole(spark, scratch):
    # Made up for the test: an archive of version 1.0 with plain and chunked responses.
    bodies = [b"HTTP/1.1 200 OK\r\n\r\npage one", add_framing(b"page two"), b"HTTP/1.0 200 OK\r\n\r\n"]
    records = [b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(b), b) for i, b in enumerate(bodies)]
    with open(f"{scratch}/old.warc", "wb") as out:
        out.write(b"".join(records))
    found = {r["record_id"]: bytes(r["payload"]) for r in read_archives(spark, f"{scratch}/old.warc").collect()}
    assert found == {"<urn:0>": b"page one", "<urn:1>": b"page two", "<urn:2>": b""}


def test_archive_dates_are_in_utc(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        write_archives(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), f"{scratch}/dated")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = "".join(r["value"] + "\n" for r in spark.read.text(f"{scratch}/dated").collect())
    written = datetime.strptime(re.search(r"WARC-Date: (\S+)", text)[1], "%Y-%m-%dT%H:%M:%SZ")
    assert abs((datetime.now(timezone.utc).replace(tzinfo=None) - written).total_seconds()) < 600


def test_lattice_sums_over_all_ways_to_cut_a_word():
    model = PieceModel.of({"▁": 1, "a": 2, "b": 3, "ab": 4, "▁a": 5, "bab": 1, "▁ab": 2}, end=1)
    total = 19

    def brute(text: str) -> float:
        ways = [math.exp(model.weights[text[:i]]) * brute(text[i:]) for i in range(1, len(text) + 1) if model.weights.get(text[:i]) is not None]
        return sum(ways) if text else 1.0

    assert math.exp(model.weights["a"]) == pytest.approx(2 / total)
    for word in (b"a", b"ab", b"abab", b"babbab"):
        assert math.exp(model.log_probability(word)) == pytest.approx(brute("▁" + word.decode()))
        pieces = sum(len(p) * n for p, n in model.expected_pieces(word))
        assert pieces == pytest.approx(1 + len(word))  # every way covers each character once


def test_scores_do_not_depend_on_which_words_are_joined(spark, vocabulary):
    rows = [(i, f"The cat number {i} sat on the mat Ж\U0001f600") for i in range(20)] + [(30, None), (31, ""), (None, "word " * 20_000)]
    docs = documents(spark, rows)
    results = []
    for frequent in (0, 5, 10_000):
        found = score_texts(docs, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)), vocabulary, frequent_words=frequent).collect()
        assert len(found) == len(rows) and all(r["score"] < 0 for r in found)
        results.append(sorted([(r["id"] or -1, r["n_tokens"], r["n_known"], round(r["base_score"], 6), round(r["score"], 6)) for r in found]))
    assert results[0] == results[1] == results[2]
    assert {r["train_tokens"] for r in found} == {16 * 10 + 1 + 20_001}
    assert score_texts(docs.limit(0), F.lit(False), vocabulary).count() == 0
