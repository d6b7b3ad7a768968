"""WARC archives: chunked and segmented records, written and put together again.

A page becomes an HTTP response with chunked transfer framing.  A response
longer than a segment is cut up: the first record is followed by ``continuation``
records, which name its id and their own number.  Reading groups these by the
id, orders them by number, checks the total length and takes off the framing.
Only records that were cut up are shuffled.

Pages with the same content are written once, as ``response``; the others are
``revisit`` records, which refer to it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import packed, read_table, same_key, stored, text_of
from adsift.workspace import fresh_dir

VERSION = "WARC/1.1\r\n"
SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 8 * 1024
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_SPLIT_AT = b"WARC/1"


def add_framing(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    """An HTTP response with the payload in chunks.

    A chunk also ends inside every ``WARC/1``, so that the text which starts a
    record occurs nowhere else in an archive, and readers can split files at it.
    """
    parts, start = [_HTTP_HEAD], 0
    while start < len(payload):
        end = min(start + chunk_bytes, len(payload))
        mark = payload.find(_SPLIT_AT, start, end + len(_SPLIT_AT))
        if mark >= 0:
            end = min(end, mark + len(_SPLIT_AT) - 1)
        parts += [b"%x\r\n" % (end - start), payload[start:end], b"\r\n"]
        start = end
    return b"".join([*parts, b"0\r\n\r\n"])


def remove_framing(response: bytes | None) -> bytes | None:
    """The payload of an HTTP response, chunked or not; None if a chunk is cut short or malformed."""
    if response is None:
        return None
    head, _, body = response.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or line + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32.  Five bytes are ten hexadecimal or eight base32 digits."""
    digest = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(fields: dict[str, Column], block: Column) -> Column:
    """A whole record but for the line ends that close it.  Fields with NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.lit(VERSION), F.concat_ws("", *lines), length, block.cast("string"))


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the smallest page id with the same content, NULL where no page repeats it."""
    groups = pages.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count(F.lit(1)).alias("pages")
    )
    repeated = stored(groups.where("pages > 1").select(F.col("digest").alias("of"), "original"), "repeated-pages")
    return pages.join(repeated, F.col("digest") == F.col("of"), "left").drop("of")


def write_archives(
    pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, chunk_bytes: int = CHUNK_BYTES, min_revisit_bytes: int = 0
) -> None:
    """Write each page (``page_id, url, html``) as a record into gzipped archives in ``folder``.

    NULL html is an empty page.  Of pages with equal content of at least
    ``min_revisit_bytes``, that with the smallest id is written in full, and
    the others refer to it.  Rows that repeat the smallest id are written in
    full too; NULL ids count as larger than all others.
    """

    @F.pandas_udf("array<binary>")
    def segments(payloads: pd.Series) -> pd.Series:
        framed = (add_framing(p, chunk_bytes) for p in payloads)
        return pd.Series([[f[i : i + segment_bytes] for i in range(0, len(f), segment_bytes)] for f in framed], dtype=object)

    row = F.col("row")
    rows = packed(pages).select(row["page_id"].alias("page_id"), row["url"].alias("url"), text_of(row["html"]).cast("binary").alias("payload"))
    rows = _with_originals(rows.withColumn("digest", base32_sha1(F.col("payload"))), min_revisit_bytes)
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    name = F.concat(F.lit("<urn:page:"), page, F.lit(":"), F.col("digest"), F.lit(">"))
    first_name = F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(":"), F.col("digest"), F.lit(">"))
    common = {
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"\s", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
    }
    is_revisit = F.col("original").isNotNull() & ~same_key(F.col("page_id"), F.col("original"))
    # A revisit has one empty segment.
    blocks = F.when(is_revisit, F.array(F.lit(b""))).otherwise(segments(F.when(~is_revisit, F.col("payload")).otherwise(F.lit(b""))))
    parts = rows.withColumn("name", name).withColumn("first_name", first_name).withColumn("is_revisit", is_revisit)
    parts = parts.withColumn("blocks", blocks).drop("payload")
    parts = parts.select("*", F.size("blocks").alias("n"), F.aggregate("blocks", F.lit(0).cast("long"), lambda s, b: s + F.octet_length(b)).alias("total"), F.posexplode("blocks").alias("place", "block"))
    number = F.when(F.col("n") > 1, F.col("place") + 1)
    first = {
        "WARC-Type": F.when(F.col("is_revisit"), "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("name"),
        **common,
        "WARC-Refers-To": F.when(F.col("is_revisit"), F.col("first_name")),
        "WARC-Profile": F.when(F.col("is_revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Segment-Number": number,
    }
    following = {
        "WARC-Type": F.lit("continuation"),
        "WARC-Record-ID": F.concat(F.expr("substring(name, 1, length(name) - 1)"), F.lit("/"), number.cast("string"), F.lit(">")),
        **common,
        "WARC-Segment-Origin-ID": F.col("name"),
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": F.when(F.col("place") == F.col("n") - 1, F.col("total")),
    }
    records = parts.select(F.when(F.col("place") == 0, _record(first, F.col("block"))).otherwise(_record(following, F.col("block"))).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _field(name: str) -> Column:
    value = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, put together from their segments.

    Returns ``record_id, record_type, target_uri, refers_to, digest, payload``.
    ``payload`` is NULL for revisits, and where segments are missing, the total
    length is wrong or the framing is broken.  Repeated segments count once.
    Archives of version 1.0 and 1.1 are read.  Files are split where a record starts, so ``WARC/1.``
    may not stand inside one.
    """

    @F.pandas_udf("binary")
    def payload(responses: pd.Series) -> pd.Series:
        return responses.map(remove_framing)

    lines = spark.read.option("lineSep", "WARC/1.").text(path).where(F.col("value").rlike(r"^[0-9]\r\n"))
    lines = lines.select(F.substring_index("value", "\r\n\r\n", 1).alias("head"), F.col("value").cast("binary").alias("data"))
    records = lines.select(
        _field("WARC-Record-ID").alias("record_id"),
        _field("WARC-Type").alias("record_type"),
        _field("WARC-Target-URI").alias("target_uri"),
        _field("WARC-Refers-To").alias("refers_to"),
        _field("WARC-Payload-Digest").alias("digest"),
        _field("WARC-Segment-Origin-ID").alias("origin"),
        _field("WARC-Segment-Number").cast("int").alias("number"),
        _field("WARC-Segment-Total-Length").cast("long").alias("total"),
        F.substr("data", F.octet_length("head") + 5, _field("Content-Length").cast("int")).alias("block"),
        _field("Content-Length").cast("long").alias("length"),
    ).withColumn("block", F.when(F.octet_length("block") == F.col("length"), F.col("block")))
    about = ("record_id", "record_type", "target_uri", "refers_to", "digest")
    whole = records.where("number IS NULL").select(*about, "block")
    first = F.col("number") == 1
    grouped = records.where("number IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("origin")).agg(
        F.max(F.when(first, F.struct(*about))).alias("about"),
        F.count(F.when(first, 1)).cast("int").alias("copies"),
        F.max("total").alias("total"),
        F.sort_array(F.collect_set(F.struct("number", "block"))).alias("segments"),
    )
    joined = F.array_join(F.transform("segments", lambda s: s["block"].cast("string")), "").cast("binary")
    unbroken = (F.octet_length("joined") == F.col("total")) & (F.element_at("segments", -1)["number"] == F.size("segments"))
    # Pages that repeat in full share their record's id; each still gives a row.
    rebuilt = (
        grouped.where("copies > 0")
        .withColumn("joined", joined)
        .select("about.*", F.when(unbroken, F.col("joined")).alias("block"), F.explode(F.sequence(F.lit(1), "copies")))
        .select(*about, "block")
    )
    every = whole.unionByName(rebuilt)
    return every.select(*about, payload(F.when(F.col("record_type") != "revisit", F.col("block"))).alias("payload"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell what each page became.

    One row per page: ``page_id``, ``payload_bytes`` and ``payload_digest`` of its
    full content, ``record_type`` (``response`` or ``revisit``) and ``refers_to``, the
    page that a revisit repeats.
    """
    folder = fresh_dir(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), folder)
    records = read_archives(spark, folder)
    found = records.select(
        "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), base32_sha1(F.col("payload")).alias("digest")
    )
    found = stored(found, "archived-pages")
    page = F.regexp_extract("record_id", r"^<urn:page:(-?\d*):", 1).try_cast("long")
    originals = found.where("record_type = 'response'").groupBy("record_id").agg(F.first("bytes").alias("bytes"), F.first("digest").alias("digest"))
    full = found.where("record_type = 'response'").select(page.alias("page_id"), "bytes", "digest", "record_type", F.lit(None).cast("long").alias("refers_to"))
    again = found.where("record_type = 'revisit'").select(page.alias("page_id"), F.col("refers_to").alias("first"), "record_type")
    again = again.join(originals, F.col("first") == F.col("record_id")).select(
        "page_id", "bytes", "digest", "record_type", F.regexp_extract("first", r"^<urn:page:(-?\d*):", 1).try_cast("long").alias("refers_to")
    )
    return full.unionByName(again).select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
