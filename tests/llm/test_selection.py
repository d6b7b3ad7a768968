"""Language filters, benchmark leaks, source mixing and the whole pipeline."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adsift.llm.decontaminate import drop_contaminated, overlaps
from adsift.llm.language import LanguageFilter, document_languages, fit, gram_hashes, keep_known_languages, usual_known
from adsift.llm.mixing import _ranked, mix, plan_mix, repeating_weights, share_words
from tests.llm.rows import documents, pairs


def _words(rng: random.Random, n: int) -> list[str]:
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(10_000)}" for _ in range(n)]


def test_held_out_documents_get_their_language(spark, sf001):
    found = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    tested = found.where("held_out").select("lang", "lang_pred").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in tested) >= 0.95 * len(tested) > 0


def test_only_texts_without_a_language_are_rejected(spark):
    english = [(i, f"the weather was fine and they walked to the river number {i}", "en") for i in range(40)]
    german = [(i, f"das wetter war schön und sie gingen zum fluss nummer {i}", "de") for i in range(40, 80)]
    docs = documents(spark, [*english, *german, (90, "12 34 !!"), (91, None), (92, ""), (None, "the river was fine", None)])
    assert {r[0] for r in pairs(keep_known_languages(docs))} == {*range(80), None}
    assert keep_known_languages(docs).columns == docs.columns
    assert keep_known_languages(docs.limit(0)).count() == 0


def test_numerals_are_no_letters():
    languages = LanguageFilter.build({"en": np.unique(gram_hashes("some english text"))})
    assert [languages.predict(t)[0] for t in (None, "", "12 ²½ Ⅳ _ !", "² a")] == ["und", "und", "und", "en"]


def test_every_labelled_text_is_learned_from(spark):
    # Made-up texts: one in 10,000 of its language has a word of its own.
    rare = F.when(F.col("id") % 10_000 == 77, "zebraquagga").otherwise("plain words")
    languages = fit(spark.range(20_000).select(F.lit("en").alias("lang"), rare.alias("text")))
    found, total = languages.counts("zebraquagga")
    assert found[0] >= total - 1


def test_usual_share_rests_on_every_labelled_text(spark):
    # Made-up texts: of 10,000 documents, each fiftieth has letters that the filter doesn't know.
    languages = LanguageFilter.build({"en": np.unique(gram_hashes("plain words"))})
    text = F.when(F.col("id") % 50 == 0, "plain words xkcdqz").otherwise("plain words")
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), text.alias("text"))
    assert usual_known(docs, languages)["en"] == pytest.approx(languages.predict("plain words xkcdqz")[2])


def test_texts_in_languages_not_learned_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text RLIKE '[a-z]{3}'")
    other = [
        "Il tempo era bello e siamo andati a piedi fino al fiume con gli amici",
        "O tempo estava bom e eles caminharam até ao rio com os amigos",
        "Het weer was mooi en zij liepen samen naar de rivier",
        "Pogoda była ładna i poszli nad rzekę z przyjaciółmi",
    ]
    short = docs.where("length(text) > 200").limit(20).selectExpr("-100 - doc_id AS doc_id", "substring(text, 1, 60) AS text")
    added = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(other)], "doc_id long, text string").unionByName(short)
    kept = keep_known_languages(docs.unionByName(added, allowMissingColumns=True))
    assert kept.where("doc_id BETWEEN -99 AND -1").count() == 0
    assert kept.where("doc_id <= -100").count() == 20 and kept.where("doc_id >= 0").count() == docs.where("doc_id >= 0").count()


def test_passages_are_found_with_words_replaced(spark):
    rng = random.Random(5)
    item, other = _words(rng, 30), _words(rng, 30)
    changed = [w if i % 7 else "changed" for i, w in enumerate(item)]
    halved = [w if i % 2 else "changed" for i, w in enumerate(item)]
    texts = {
        1: _words(rng, 50) + item + _words(rng, 50),
        2: _words(rng, 9) + changed,
        3: _words(rng, 9) + halved,
        4: _words(rng, 200),
        5: [w.upper() + "," for w in other],
        6: item[3:],
    }
    docs = documents(spark, [(i, " ".join(t)) for i, t in texts.items()] + [(7, None), (8, ""), (1, " ".join(texts[1]))])
    items = [(10, " ".join(item)), (11, " ".join(other)), (12, "too short"), (13, None), (10, " ".join(item))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["id"], r["item_id"]): (r["word_at"], r["n_equal"]) for r in overlaps(docs, benchmark).collect()}
    assert found == {(1, 10): (50, 30), (2, 10): (9, 25), (5, 11): (0, 30), (6, 10): (-3, 27)}
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and [r[0] for r in pairs(clean)] == [3, 4, 7, 8]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_quoted_parts_and_shifted_words_are_found(spark):
    rng = random.Random(6)
    item, short = _words(rng, 59), _words(rng, 9)
    texts = [
        _words(rng, 30) + item[10:50] + _words(rng, 30),
        item[:29] + ["inserted"] + item[29:],
        item[:29] + item[30:],
        short[:4] + ["inserted"] + short[4:],
        short[:4] + short[5:],
        _words(rng, 30) + item[10:22] + _words(rng, 30),
        short[:6],
    ]
    docs = documents(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = {r["id"]: (r["item_id"], r["n_equal"]) for r in overlaps(docs, benchmark).collect()}
    assert found == {0: (1, 40), 1: (1, 59), 2: (1, 58), 3: (2, 9), 4: (2, 8)}


def test_short_items_must_agree_in_every_word(spark):
    items = {1: "What is the capital of France?", 2: "Name it.", 3: "", 4: "one two three four five six seven eight"}
    texts = [
        "They asked: what is the capital of France? Paris", "what is the big capital of France", "what was the capital of france",
        "name it", "please name it now", "", None, "one two three four five six seven", "zero one two three four five six seven eight",
        "two three four five six seven eight nine",
    ]
    docs = documents(spark, list(enumerate(texts)))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r["id"], r["item_id"], r["word_at"], r["n_equal"], r["n_words"]) for r in overlaps(docs, benchmark).collect()}
    assert found == {(0, 1, 2, 6, 6), (3, 2, 0, 2, 2), (8, 4, 1, 8, 8)}


def test_a_large_benchmark_gives_the_same_overlaps(spark):
    rng = random.Random(11)
    items = [_words(rng, rng.randrange(3, 60)) for _ in range(40)]
    texts = [(i, " ".join(_words(rng, 20) + rng.choice(items)[: rng.randrange(8, 60)] + _words(rng, 5))) for i in range(80)]
    docs = documents(spark, [*texts, texts[0], (None, " ".join(max(items, key=len))), (90, None)])
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    few, many = (sorted(map(tuple, overlaps(docs, benchmark, broadcast_windows=n).collect()), key=repr) for n in (10**6, 0))
    assert few == many and len(few) > 40 and few[-1][0] is None


def test_no_choice_of_replaced_words_hides_a_short_item(spark):
    rng = random.Random(7)
    items = {n: _words(rng, n) for n in (9, 10, 15)}
    texts = [
        " ".join("changed" if i in places else w for i, w in enumerate(item))
        for n, item in items.items()
        for places in itertools.combinations(range(n), n // 5)
    ]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    assert overlaps(documents(spark, list(enumerate(texts))), benchmark).count() == len(texts) == 9 + 45 + 455


def test_capped_sources_pass_their_words_on(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 1000), (None, 0)]
    sources = repeating_weights(spark.createDataFrame(sizes, "source string, size long"))
    found = {r["source"]: (r["weight"], r["target"]) for r in share_words(sources).collect()}
    assert found["a"] == (5.0, 30.0) and found[None] == (5.0, 0.0)
    assert found["b"][1] == pytest.approx(1980 * 2 / 3) and found["c"][1] == pytest.approx(1980 / 3)


def test_the_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), "en", rng.choice(["a", "b", "b", "b", None])) for i in range(2_000)]
    docs = documents(spark, [*rows, (None, None, None, "a"), (5, "", "en", "b")])
    sizes = {s: sum(len(r[1].split()) for r in rows if r[3] == s) for s in ("a", "b", None)}
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    taken = {s: 0 for s in sizes}
    for r in mixed.collect():
        taken[r["source"]] += len((r["text"] or "").split())
    per_weight = (sum(sizes.values()) - min(3 * sizes["a"], 5 / 8 * sum(sizes.values()))) / 3
    assert taken["b"] == pytest.approx(min(3 * sizes["b"], 2 * per_weight), abs=60)
    assert taken[None] == pytest.approx(min(3 * sizes[None], per_weight), abs=60)
    assert pairs(mixed) == pairs(mix(docs.repartition(5)))
    assert mix(docs.limit(0)).count() == 0


def test_inclusion_chances_stand_for_the_words_wanted(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", None]), int(rng.lognormvariate(4, 1.2)), rng.random()) for _ in range(5_000)]
    sized = spark.createDataFrame([*rows, ("a", 0, 0.5), ("c", 0, 0.5)], "source string, size long, draw double")
    plan = plan_mix(sized)
    expected = _ranked(sized, plan).where("part > 0").groupBy("source", "part").agg(
        (F.sum(F.col("chance") * F.col("size")) / F.sum("size")).alias("share")
    )
    found = expected.collect()
    assert len(found) >= 2 and all(r["share"] == pytest.approx(r["part"], rel=1e-6) for r in found)


def test_the_pipeline_runs_over_odd_tables(spark, odd):
    result = corpus_pipeline.run(spark, odd)
    assert result.columns == spark.read.parquet(f"{odd}/documents.parquet").columns
    assert result.count() > 0
