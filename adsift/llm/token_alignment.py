"""Which tokens of one tokenizer cover the same text as which tokens of another.

Both tokenizers cut the same bytes.  An incidence matrix says which bytes each token covers, held as
compressed sparse rows (CSR).  The product of one tokenizer's matrix with the other's transpose, formed row by row after
Gustavson, has an entry for each pair of tokens that overlap: the overlap links.  Where tokens of both end
at the same byte, the text falls apart into groups; the same product over group membership links all tokens
that share a group.

Neither tokenizer joins a word with the space after it.  So texts are first cut before such spaces, and each distinct
piece of a batch is tokenized and aligned once.  A document's values are then sums over its pieces.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift.llm.common import packed, read_table, stored, text_of

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# How the byte-level vocabulary's texts are cut before its merges apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BROADCAST_PAIRS = 1 << 20  # linked ids up to this number are sent to every task, more are shuffled
_CUT = re.compile(r"(?<=\S) (?=[\s\S])")
_BYTES_AT_ONCE = 1 << 21  # texts aligned together; a longer text goes alone
_BYTES_TOKENIZED = 1 << 16  # pieces tokenized together


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass(frozen=True)
class SparseRows:
    """A sparse 0/1 matrix: row i has ones in ``columns[starts[i]:starts[i + 1]]``, in ascending order."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        return SparseRows(np.searchsorted(self.columns[order], np.arange(self.width + 1)), self.rows[order], len(self.starts) - 1)

    def terms(self, other: SparseRows) -> np.ndarray:
        """For each entry, how many entries it contributes to the product with ``other``."""
        return np.diff(other.starts)[self.columns]

    def times(self, other: SparseRows) -> SparseRows:
        """The pattern of the product: row i unites the rows of ``other`` that row i of this matrix names."""
        sizes = self.terms(other)
        keys = np.repeat(self.rows, sizes) * other.width + other.columns[_ranges(other.starts[self.columns], sizes)]
        if (keys[1:] < keys[:-1]).any():
            keys.sort()
        keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
        return SparseRows(np.searchsorted(keys, np.arange(len(self.starts)) * other.width), keys % other.width, other.width)


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: its own where it is visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level BPE vocabulary (``a``) and a piece vocabulary with byte fallback (``b``), from their files' contents."""

    def __init__(self, a: bytes, b: bytes):
        spec = json.loads(a)
        special = {t["content"] for t in spec["added_tokens"]}
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        if [spec["model"]["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the byte-level vocabulary does not number its tokens in the order of its merges")
        self._a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the piece vocabulary has pieces that go on after a space")
        b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        self.bytes = pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())
        self.sizes = tuple(pc.binary_length(tokens).to_numpy() for tokens in self.bytes)

    def encode(self, side: int, pieces: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``pieces`` in a row, and how many each has.  Each is read with a space before it, ``sizes`` bytes in all.

        Pieces go through the tokenizer together, as no token crosses from one to the next.  That needs a visible
        character before the space, so pieces that end in white space go alone.  A piece that
        the tokenizer does not give back has no tokens; halving finds it.
        """
        ids, counts = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        alone = np.fromiter((p[-1:].isspace() for p in pieces), bool, len(pieces))
        block = np.cumsum(sizes) // _BYTES_TOKENIZED
        cuts = np.flatnonzero(alone[1:] | alone[:-1] | (block[1:] != block[:-1])) + 1
        blocks = [(int(i), int(j)) for i, j in zip([0, *cuts], [*cuts, len(pieces)]) if i < j][::-1]
        while blocks:
            start, stop = blocks.pop()
            text = " ".join(pieces[start:stop])
            found = np.array(self._b.encode(text), dtype=np.int64) if side else self._a.encode_to_numpy(" " + text).astype(np.int64)
            ends, piece_ends = np.cumsum(self.sizes[side][found]), np.cumsum(sizes[start:stop])
            if self._joined(side, found) == f" {text}".encode():
                ids.append(found)
                counts.append(np.diff(np.searchsorted(ends, piece_ends) + 1, prepend=0))
            elif stop - start == 1:
                counts.append(np.zeros(1, dtype=np.int64))
            else:
                blocks += [((start + stop) // 2, stop), (start, (start + stop) // 2)]
        return np.concatenate(ids), np.concatenate(counts)

    def _joined(self, side: int, ids: np.ndarray) -> bytes:
        tokens = self.bytes[side].take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), tokens), b"")[0].as_py()


@dataclass(frozen=True)
class _Aligned:
    """Distinct pieces of text, with all their tokens in a row."""

    counts: np.ndarray  # of each piece: tokens of a, tokens of b, groups, links, shared-group links
    groups: pa.Array  # of each piece: its groups in writing
    whole: np.ndarray  # whether both tokenizers give back the piece
    link_starts: np.ndarray
    links: np.ndarray  # ids of both ends


def _align(pieces: pa.StringArray, tokenizers: TokenizerPair) -> _Aligned:
    sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False) + 1
    texts = pieces.to_pylist()
    encoded = [tokenizers.encode(side, texts, sizes) for side in (0, 1)]
    whole = (encoded[0][1] > 0) & (encoded[1][1] > 0)
    ids = [found[np.repeat(whole, counts)] for found, counts in encoded]
    starts = [np.concatenate([[0], np.cumsum(counts * whole)]) for _, counts in encoded]
    ends = [np.cumsum(sizes[i]) for sizes, i in zip(tokenizers.sizes, ids)]
    n_bytes = int(ends[0][-1]) if len(ends[0]) else 0
    covers = [SparseRows(np.concatenate([[0], e]), np.arange(n_bytes), n_bytes) for e in ends]
    links = covers[0].times(covers[1].transposed())
    common = np.intersect1d(*ends, assume_unique=True)
    member = [SparseRows(np.arange(len(e) + 1), np.searchsorted(common, e), len(common)) for e in ends]
    groups = [m.transposed() for m in member]
    piece_groups = np.searchsorted(common, np.concatenate([[0], ends[0]])[starts[0]], side="right")
    shared = np.concatenate([[0], np.cumsum(member[0].terms(groups[1]))])  # groups don't overlap, so no link comes twice
    sides = [
        pc.binary_join(pa.ListArray.from_arrays(pa.array(g.starts, pa.int32()), pa.array(i).cast(pa.string())), ",") for g, i in zip(groups, ids)
    ]
    written = pc.binary_join_element_wise(*sides, "|")
    link_starts = links.starts[starts[0]]
    return _Aligned(
        np.column_stack([np.diff(starts[0]), np.diff(starts[1]), np.diff(piece_groups), np.diff(link_starts), np.diff(shared[starts[0]])]),
        pc.binary_join(pa.ListArray.from_arrays(pa.array(piece_groups, pa.int32()), written), ";"),
        whole,
        link_starts,
        (ids[0][links.rows] << 32) | ids[1][links.columns],
    )


COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")
_LINK_TYPE = pa.struct([("pair", pa.int64()), ("times", pa.int64())])


def _align_texts(texts: pa.StringArray, tokenizers: TokenizerPair) -> pa.StructArray:
    cut = [_CUT.split(t) if t else [] for t in texts.to_pylist()]
    sizes = np.fromiter(map(len, cut), np.int64, len(cut))
    coded = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
    codes, aligned = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), _align(coded.dictionary, tokenizers)
    owner = np.repeat(np.arange(len(cut)), sizes)
    broken = np.zeros(len(cut), dtype=bool)
    broken[owner[~aligned.whole[codes]]] = True
    codes, owner = codes[~broken[owner]], owner[~broken[owner]]
    starts = np.searchsorted(owner, np.arange(len(cut) + 1))
    sums = np.concatenate([np.zeros((1, len(COUNTS)), dtype=np.int64), np.cumsum(aligned.counts[codes], axis=0)])
    counts = np.diff(sums[starts], axis=0)
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), aligned.groups.take(pa.array(codes))), ";")
    digests = [hashlib.sha256(g.as_buffer()).hexdigest() if len(g.as_buffer() or b"") else "" for g in groups.cast(pa.binary())]
    # Links of each text, as (text, pair) in one number.
    pairs, pair_codes = np.unique(aligned.links, return_inverse=True)
    n_links = np.diff(aligned.link_starts)[codes]
    keys = np.repeat(owner, n_links) * max(1, len(pairs)) + pair_codes[_ranges(aligned.link_starts[codes], n_links)]
    keys, times = np.unique(keys, return_counts=True)
    link_starts = np.searchsorted(keys, np.arange(len(cut) + 1) * max(1, len(pairs)))
    links = pa.StructArray.from_arrays([pa.array(pairs[keys % max(1, len(pairs))]), pa.array(times.astype(np.int64))], fields=list(_LINK_TYPE))
    columns = [*(pa.array(c) for c in np.ascontiguousarray(counts.T)), pa.array(digests, pa.string())]
    return pa.StructArray.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(link_starts, pa.int32()), links)], [*COUNTS, "groups_sha256", "links"])


def _slices(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    ends, start = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _BYTES_AT_ONCE, side="right")))
        yield texts[start:stop]
        start = stop


def align_tokens(docs: DataFrame, a_vocabulary: str, b_vocabulary: str, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``row``, with what aligning its tokens gives.

    ``n_a`` and ``n_b`` are its tokens, ``n_groups`` the stretches between bytes where tokens of both end,
    ``n_links`` the pairs of tokens that overlap and ``n_group_links`` those that share a group.  ``links``
    has each linked pair of ids (a's in the upper 32 bits) and how often the text links it.  ``groups_sha256`` covers the groups
    as ``a1,a2|b1;a3|b2``.  The vocabularies are files that the driver reads.

    NULL and empty texts, and those that a tokenizer does not give back byte by byte, have no tokens: zeros,
    no links and an empty digest.
    """
    with open(a_vocabulary, "rb") as a, open(b_vocabulary, "rb") as b:
        files = a.read(), b.read()

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizers = TokenizerPair(*files)
        for texts in batches:
            yield pa.concat_arrays([_align_texts(some, tokenizers) for some in _slices(texts)])

    schema = ", ".join(f"{c} bigint" for c in COUNTS) + ", groups_sha256 string, links array<struct<pair: bigint, times: bigint>>"
    align.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = F.arrow_udf(align, schema)(text_of(F.col("row")[text_col]))
    return packed(docs).withColumn("found", found).select("row", "found.*")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: how many links of all texts join these ids, and whether none of its b id has more."""
    counts = aligned.select(F.inline("links")).groupBy("pair").agg(F.sum("times").alias("count"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_b))


def aligned_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document.

    One row per document: ``doc_id``, the counts of :func:`align_tokens`, ``n_best`` (links whose ids are
    linked as often as any with that b id, over all documents), ``count_sum`` (over its links, how often
    their ids are linked in all) and ``groups_sha256``.  ``tokenizer_dir`` holds the vocabularies and defaults to the environment
    variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
    aligned = aligned.select("row.doc_id", *COUNTS, "groups_sha256", "links")
    aligned = stored(aligned.withColumn("row_number", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(link_counts(aligned), "link-counts")
    small = counts.count() <= BROADCAST_PAIRS
    links = aligned.select("row_number", F.inline("links")).join(F.broadcast(counts) if small else counts, "pair")
    best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
    sums = links.groupBy("row_number").agg(best, F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.drop("links").join(sums, "row_number", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
        "n_group_links",
    )
