"""Dropping lines that many documents share, with two Bloom filters.

A first pass puts the hash of every line into the filter of lines seen once and,
if it is there already, into that of lines seen twice.  A second pass looks up
each line in the latter.  Only suspected repeats are then shuffled with their text, counted
exactly and given the document that keeps them.  A false positive costs a row,
never a line.

The filters are built in slots, each from its share of the hashes.  The filter of
lines seen once, which has to hold every line, never leaves its slot's task, so it grows with the
corpus.  Only the filter of lines seen twice is sent to all tasks.  It holds repeats alone
and grows with their number up to ``MAX_FILTER_BYTES``; beyond that, more lines are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import packed, read_table, same_key, stored, text_of

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
SLOTS = 4096
MAX_FILTER_BYTES = 64 << 20
MAX_SLOT_BITS = 1 << 27  # of a slot's filter of lines seen once
_BITS_PER_LINE = 12
_HASHES = 3


def line_key(line: bytes) -> bytes:
    """The line without ASCII white space at its ends, A-Z lower-cased."""
    return line.strip().lower()


def long_keys(text: bytes, least_chars: int) -> set[bytes]:
    """The distinct keys of a text that have at least ``least_chars`` code points."""
    keys = {line_key(line) for line in text.split(b"\n")}
    return {k for k in keys if len(k) >= least_chars and len(k.decode("utf-8", "replace")) >= least_chars}


def _bits(hashes: np.ndarray, bits: int | np.ndarray) -> list[np.ndarray]:
    """The places of each hash in a filter of ``bits`` bits, a power of two."""
    first, step = hashes >> np.uint64(12), (hashes >> np.uint64(36)) | np.uint64(1)
    last = np.asarray(bits - 1, dtype=np.uint64)
    return [((first + np.uint64(i) * step) & last).astype(np.int64) for i in range(_HASHES)]


def filter_bits(lines: int, most: int) -> int:
    """A power of two with room for so many lines, at most ``most``."""
    return min(1 << (max(64, _BITS_PER_LINE * lines) - 1).bit_length(), most)


def _seen(bitmap: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([bitmap[p] for p in places])


def seen_twice(parts: Iterator[np.ndarray], bits: int, most: int = MAX_FILTER_BYTES * 8 // SLOTS) -> np.ndarray:
    """The twice-seen filter of one slot, from its hashes in any number of parts.

    ``bits`` is the size of the once-seen filter.  The result has room for the repeats, up to ``most`` bits.
    """
    once, repeats = np.zeros(bits, dtype=bool), [np.empty(0, dtype=np.uint64)]
    for part in parts:
        hashes, times = np.unique(part, return_counts=True)
        repeats.append(hashes[(times > 1) | _seen(once, _bits(hashes, bits))])
        for places in _bits(hashes, bits):
            once[places] = True
    again = np.unique(np.concatenate(repeats))
    twice = np.zeros(filter_bits(len(again), most), dtype=bool)
    for places in _bits(again, len(twice)):
        twice[places] = True
    return twice


def _repeat_filter(texts: DataFrame, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Twice-seen filters of all slots, packed into bytes; where each slot's starts, and its bits."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (k for t in batch["text"] for k in long_keys(t.as_py(), least_chars))
            hashes, times = np.unique(np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64), return_counts=True)
            hashes = np.repeat(hashes, np.minimum(times, 2))  # two are enough to tell a repeat
            slots = (hashes % np.uint64(SLOTS)).astype(np.int32)
            order = np.argsort(slots, kind="stable")
            used, starts = np.unique(slots[order], return_index=True)
            parts = [p.tobytes() for p in np.split(hashes[order], starts[1:])] if len(used) else []
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(parts, pa.binary())], names=["slot", "hashes"])

    hashed = stored(texts.mapInArrow(hash_lines, "slot int, hashes binary"), "line-hashes")
    lines = (hashed.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0) // 8
    bits = filter_bits(lines // SLOTS, MAX_SLOT_BITS)

    def build_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One filter per slot; a slot's rows come together, perhaps over several batches."""
        rows = ((s.as_py(), np.frombuffer(h.as_py(), dtype=np.uint64)) for b in batches for s, h in zip(b["slot"], b["hashes"]))
        for slot, own in groupby(rows, key=lambda r: r[0]):
            twice = np.packbits(seen_twice((h for _, h in own), bits)).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([slot], pa.int32()), pa.array([twice], pa.binary())], names=["slot", "twice"])

    filters = [bytes(8)] * SLOTS
    built = hashed.repartition("slot").sortWithinPartitions("slot").mapInArrow(build_slots, "slot int, twice binary")
    for slot, twice in built.collect():  # at most MAX_FILTER_BYTES
        filters[slot] = bytes(twice)
    sizes = np.array([len(f) for f in filters])
    return np.frombuffer(b"".join(filters), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes * 8


def _suspects(texts: DataFrame, least_chars: int) -> DataFrame:
    """``id, key`` of the lines that the filter has seen twice, once per text."""
    shared = texts.sparkSession.sparkContext.broadcast(_repeat_filter(texts, least_chars))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, starts, bits = shared.value
        for batch in batches:
            of, keys = [], []
            for i, text in enumerate(batch["text"]):
                own = list(long_keys(text.as_py(), least_chars))
                of += [i] * len(own)
                keys += own
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
            slots = (hashes % np.uint64(SLOTS)).astype(np.int64)
            seen = np.logical_and.reduce([(filters[starts[slots] + (p >> 3)] >> (7 - (p & 7))) & 1 == 1 for p in _bits(hashes, bits[slots])])
            at = np.flatnonzero(seen)
            ids = batch["id"].take(pa.array(np.array(of, dtype=np.int64)[at]))
            yield pa.RecordBatch.from_arrays([ids, pa.array([keys[i] for i in at], pa.binary())], names=["id", "key"])

    id_type = texts.schema["id"].dataType.simpleString()
    return stored(texts.select("id", "text").mapInArrow(look_up, f"id {id_type}, key binary"), "repeated-lines")


def drop_repeated_lines(
    docs: DataFrame,
    least_chars: int = LEAST_CHARS,
    least_documents: int = LEAST_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Take lines out of all but one of the documents that share them.

    A line counts by its key: ends stripped, A-Z lower-cased.  Keys of at least
    ``least_chars`` code points found under at least ``least_documents`` ids stay only under
    the largest of these ids, there with all their lines.  Rows that repeat an id are
    one document; NULL is an id that ranks below all others.

    Returns one row per input row: ``row`` (its columns), ``n_lines``,
    ``n_dropped`` and ``kept_text``.  NULL and empty texts have one empty line.
    """
    row = F.col("row")
    texts = packed(docs).select(row[id_col].alias("id"), text_of(row[text_col]).cast("binary").alias("text"))
    suspects = _suspects(texts, least_chars).distinct()
    shared = suspects.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
    shared = shared.where(F.col("documents") >= least_documents)
    drops = suspects.join(shared, "key").where(~same_key(F.col("id"), F.col("keeper")))
    drops = stored(drops.groupBy("id").agg(F.collect_list("key").alias("keys")), "dropped-lines")

    @F.pandas_udf("n_lines long, n_dropped long, kept_text binary")
    def clean(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, dropped in zip(texts, keys):
            lines = text.split(b"\n")
            if dropped is None:
                rows.append((len(lines), 0, text))
                continue
            dropped = set(dropped)
            kept = [line for line in lines if line_key(line) not in dropped]
            rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept)))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept_text"])

    joined = packed(docs).join(drops, same_key(row[id_col], F.col("id")), "left")
    cleaned = joined.select("row", clean(text_of(row[text_col]).cast("binary"), "keys").alias("clean"))
    return cleaned.select("row", "clean.n_lines", "clean.n_dropped", F.col("clean.kept_text").cast("string").alias("kept_text"))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because others share them.

    One row per document: ``doc_id``, ``n_lines`` (before), ``n_dropped`` and
    ``kept_sha256``, the digest of the text that is left.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
