"""Near-duplicates by SimHash, with pivot distance tables.

Each text gets a 64-bit fingerprint; near copies differ in few bits.  For every
fingerprint the Hamming distances to a set of reference fingerprints (pivots)
are tabled.  By the triangle inequality, two fingerprints within ``max_bits`` of each
other differ by at most ``max_bits`` in every coordinate of that table, so most
pairs are discarded without being compared, and only survivors are verified.

Pivot distances alone don't make a join key.  So that no pair is compared
twice over the whole corpus, fingerprints first meet in buckets: the bits are cut into
``max_bits + 3`` pieces, of which any linked pair shares at least three, and
every choice of three pieces makes one bucket key.  No link is lost.  A large
bucket, such as that of a template filled in many ways, is split once more by the
bits that its key leaves open, in the same manner.

Inside a bucket the search walks from a fingerprint to all it links to, and each
one found leaves the search.  A large group of near copies thus costs about its
own size, and gives a few links that connect it, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import packed, read_table, same_key, stored, text_of
from adsift.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARED_PIECES = 3
HASH_SEED = 42
PIVOTS = np.random.default_rng(20).integers(0, 2**64, 16, dtype=np.uint64)
LARGE_BUCKET = 4_000  # fingerprints; a larger bucket is split
_AT_ONCE = 1 << 16  # shingles whose bits are unpacked at a time


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit b is 1 if it is set in over half of the shingles' XXH64.

    ``bytes.lower`` and ``bytes.split`` know only A-Z and ASCII white space, as intended.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _AT_ONCE):
        some = words[start : start + _AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(some[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text_hash, fp`` of each row; NULL and empty texts have fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text_hash"], pa.array(found.view(np.int64))], names=["id", "text_hash", "fp"])

    row = F.col("row")
    rows = packed(docs).select(
        row[id_col].alias("id"), F.xxhash64(row[text_col]).alias("text_hash"), text_of(row[text_col]).cast("binary").alias("text")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(compute, f"id {id_type}, text_hash long, fp long"), "fingerprints")


def _bucket_masks(max_bits: int, decided: int = 0) -> list[int]:
    """Masks of every choice of shared pieces of the bits not yet ``decided``, together with those that are."""
    places = [b for b in range(64) if not decided >> b & 1]
    pieces = [sum(1 << int(b) for b in piece) for piece in np.array_split(places, max_bits + SHARED_PIECES)]
    return [decided + sum(choice) for choice in combinations(pieces, SHARED_PIECES)]


def _signed(mask: int) -> Column:
    return F.lit(mask - 2**64 if mask >= 2**63 else mask).cast("long")


def _links_in_bucket(values: np.ndarray, table: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all of a bucket's values within ``max_bits`` of each other."""
    links, left = [], np.arange(len(values))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            survivors = left[(np.abs(table[left] - table[at]) <= max_bits).all(axis=1)]
            near = survivors[np.bitwise_count(values[survivors] ^ values[at]) <= max_bits]
            if len(near):
                links.extend((at, other) for other in near)
                reached.extend(near)
                left = np.setdiff1d(left, near, assume_unique=True)
    return links


def _link_buckets(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; the last bucket of a batch may go on in the next."""
        held = np.empty((0, 3), dtype=np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                held = np.concatenate([held, rows]) if len(held) else rows
            if not len(held):
                continue
            starts = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1)) + 1
            starts = np.concatenate([[0], starts, [len(held)]])
            if batch is not None:  # keep the open bucket
                starts = starts[:-1]
            values = np.ascontiguousarray(held[: starts[-1], 2]).view(np.uint64)
            shared = np.flatnonzero(np.diff(starts) > 1)
            pairs = []
            for first, last in zip(starts[shared], starts[shared + 1]):
                own = values[first:last]
                table = np.bitwise_count(own[:, None] ^ PIVOTS).astype(np.int8)
                pairs.extend((first + a, first + b) for a, b in _links_in_bucket(own, table, max_bits))
            held = held[starts[-1] :]
            if pairs:
                ends = values[np.array(pairs)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return link


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _split_large(buckets: DataFrame, max_bits: int, large: int) -> DataFrame:
    """Replace each bucket of over ``large`` fingerprints by buckets that share further pieces.

    With three bits, the new keys leave 16 bits open, so no new bucket has more than 65,536 fingerprints.
    """
    sizes = buckets.groupBy("choice", "bits").count().where(F.col("count") > large).drop("count")
    sizes = stored(sizes, "large-buckets")
    if sizes.isEmpty():
        return buckets
    masks = _bucket_masks(max_bits)
    further = F.array(*[F.array(*[_signed(m) for m in _bucket_masks(max_bits, mask)]) for mask in masks])
    split = buckets.join(sizes, ["choice", "bits"], "left_semi").select("fp", "choice", F.posexplode(F.get(further, F.col("choice").cast("int"))).alias("part", "mask"))
    choice = (F.col("choice") + 1) * len(masks) + F.col("part")
    split = split.select(choice.alias("choice"), F.col("fp").bitwiseAND(F.col("mask")).alias("bits"), "fp")
    return buckets.join(sizes, ["choice", "bits"], "left_anti").unionByName(split)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, large: int = LARGE_BUCKET) -> DataFrame:
    """``a, b``: links that connect all fingerprints (``fp``) at most ``max_bits`` apart."""
    keys = F.array(
        *[F.struct(F.lit(i).cast("long").alias("choice"), F.col("fp").bitwiseAND(_signed(m)).alias("bits")) for i, m in enumerate(_bucket_masks(max_bits))]
    )
    buckets = prints.select("fp").distinct().select("fp", F.explode(keys).alias("key")).select("key.choice", "key.bits", "fp")
    buckets = _split_large(buckets, max_bits, large).repartition("choice", "bits").sortWithinPartitions("choice", "bits")
    return buckets.mapInArrow(_link_buckets(max_bits), "a long, b long")


def near_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp, first``: for each fingerprint the smallest ``(id, text_hash)`` of its linked group.

    NULL ids count as larger than all others.
    """
    roots = connected_components(near_links(prints, max_bits))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    own = prints.groupBy("fp").agg(F.min(order).alias("first"))
    own = own.join(roots, F.col("fp") == F.col("node"), "left").select("fp", F.coalesce("root", "fp").alias("root"), "first")
    own = stored(own, "fingerprint-groups")
    return own.select("fp", "root").join(own.groupBy("root").agg(F.min("first").alias("first")), "root").select("fp", "first")


def drop_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest id.

    Columns stay the same.  Rows equal in both id and text are one document.
    All texts without words are copies of each other.
    """
    prints = fingerprints(docs, shingle_words, id_col, text_col)
    grouped = prints.join(near_groups(prints, max_bits), "fp")
    other = grouped.where(~(same_key(F.col("id"), F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))))
    other = stored(other.select("id", "text_hash").distinct(), "near-copies")
    row = F.col("row")
    dropped = same_key(row[id_col], F.col("id")) & (F.xxhash64(row[text_col]) == F.col("text_hash"))
    return packed(docs).join(other, dropped, "left_anti").select("row.*")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to.

    One row per document: ``doc_id``, ``fingerprint`` (hexadecimal) and
    ``component_id``, the smallest ``doc_id`` that links of at most three
    differing bits reach.
    """
    prints = fingerprints(read_table(spark, base_dir, "documents"))
    return prints.join(near_groups(prints), "fp").select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )
