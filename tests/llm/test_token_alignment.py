"""Aligned tokens, against both tokenizers run text by text and a plain search for overlaps."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adsift.llm import token_alignment
from adsift.llm.token_alignment import BYTE_VOCABULARY, PIECE_VOCABULARY, SparseRows, aligned_documents
from tests.llm.rows import documents


def test_products_equal_dense_ones():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.random((6, 9)) < 0.3, rng.random((9, 4)) < 0.3
        sparse = [SparseRows(np.concatenate([[0], m.sum(axis=1).cumsum()]), np.nonzero(m)[1], m.shape[1]) for m in (a, b)]
        product = sparse[0].times(sparse[1])
        found = np.zeros((6, 4), dtype=bool)
        found[product.rows, product.columns] = True
        assert (found == (a.astype(int) @ b > 0)).all() and len(product.columns) == found.sum()
        turned = sparse[0].transposed()
        assert list(zip(turned.columns, turned.rows)) == sorted(zip(*np.nonzero(a)), key=lambda e: (e[1], e[0]))


def plain_alignment(texts: dict, folder: str) -> dict:
    """The values of each text, from whole-text tokens and a comparison of all their byte ranges."""
    a = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
    alphabet = token_alignment._byte_alphabet()
    found, links = {}, {}
    for doc_id, text in texts.items():
        found[doc_id], links[doc_id] = (0, 0, 0, ""), []
        if not text:
            continue
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        tokens = (
            [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]],
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
        )
        if any(b"".join(side) != f" {text}".encode() for side in tokens):
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in tokens]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = []
        for low, high in zip([0, *common], common):
            groups.append("|".join(",".join(str(i) for i, e in zip(side, side_ends) if low < e <= high) for side, side_ends in zip(ids, ends)))
        starts = [[0, *side[:-1]] for side in ends]
        for i, (s, e) in enumerate(zip(starts[0], ends[0])):
            links[doc_id] += [(ids[0][i], ids[1][j]) for j in range(len(ids[1])) if starts[1][j] < e and s < ends[1][j]]
        found[doc_id] = (len(ids[0]), len(ids[1]), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(link for some in links.values() for link in some)
    best = {}
    for (_, b_id), n in counts.items():
        best[b_id] = max(n, best.get(b_id, 0))
    return {
        i: (*v[:3], len(links[i]), sum(counts[k] == best[k[1]] for k in links[i]), sum(counts[k] for k in links[i]), v[3]) for i, v in found.items()
    }


ODD = [
    None, "", " ", "\n", "a ", " a", "a  b", "a \n b\n\n  c \t", "x  y   z", "a▁b c", "▁", "<s> </s> <0x41> <unk> <|endoftext|> it's",
    "naïve café Привет мир 你好 世界 🙂🙂", "a\x00b \x1c c\x85 d", "tab\tand\rreturn \r\n end", "é ́ ﻿", "   lead", "=" * 300, "Ab" * 2_000, "don't  won't",
]


def test_values_equal_a_plain_search(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(token_alignment, "_BYTES_AT_ONCE", 5_000)
    rng = random.Random(8)
    real = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) < 1500").orderBy("doc_id").limit(60).collect()]
    mixed = ["".join(rng.choices(["a", "the", " ", "  ", "\n", "é", "1", ".", "▁", "ing"], k=30)) for _ in range(150)]
    texts = dict(enumerate(ODD + real + mixed + real[:5]))
    documents(spark, list(texts.items())).write.parquet(f"{scratch}/documents.parquet")
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in aligned_documents(spark, scratch).collect()}
    expected = plain_alignment(texts, os.environ["TOKENIZER_DIR"])
    assert {i: texts[i] for i in texts if found[i] != expected[i]} == {}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "same text"), (None, "same text")]])
def test_small_tables(spark, scratch, rows):
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    found = aligned_documents(spark, scratch)
    assert found.count() == len(rows)
    assert found.where(F.col("doc_id").isNull() & (F.col("n_links") == 2)).count() == len(rows) * (len(rows) == 2)
