"""Benchmark decontamination by spaced-seed hashing.

A spaced seed is a mask over consecutive words: it hashes the words under its
ones and ignores those under its zeros.  Two windows that differ only in ignored
words share the hash, so a passage is found although words were replaced.

Windows of all documents are joined to those of the benchmark.  Each hit fixes
how a benchmark item lies over the document.  The words around it are then compared,
and the document is contaminated if enough of them agree over a long enough stretch,
so a quoted part of an item counts as well as the whole.  Short items must agree in every word.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import packed, read_table, same_key, stored, text_of

# In any 9 words or more of which at most a fifth are replaced, one of these masks meets
# only kept words.  All have five ones, see _seed_hashes.
MASKS = ("11111", "111011", "110100011")
MIN_OVERLAP = 0.8
MIN_ITEM = 9  # words; shorter items must stand in a text word for word
MIN_QUOTE = 5  # words; still shorter items occur by chance, and count only as a whole text
STRETCH = 20  # words of an item that must agree in one stretch; a shorter item counts as a whole
NEAR = 2  # places that a word may stand beside its own, as words may be inserted or left out
# At most this many benchmark windows (about 30 bytes each) are broadcast.  Those of a larger
# benchmark meet the windows of the documents in a shuffle, without their texts.
BROADCAST_WINDOWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits, so punctuation and case never hide a passage."""
    return F.regexp_extract_all(F.lower(text_of(text)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _seed_hashes(tokens: Column, at: Column, masks: tuple[str, ...]) -> Column:
    """One hash for each mask over the window that starts at the 0-based place ``at``; NULL if it doesn't fit.

    Only the words count, not the mask.  So a window of one mask also meets that of
    another, where a word was inserted or left out between them.
    """
    hashes = [
        F.when(at + len(mask) <= F.size(tokens), F.xxhash64(*[F.get(tokens, at + i) for i, bit in enumerate(mask) if bit == "1"]))
        for mask in masks
    ]
    return F.array_distinct(F.array(*hashes))


def _windows(tokens: Column, masks: tuple[str, ...]) -> Column:
    """The places at which a whole window starts."""
    last = F.size(tokens) - min(map(len, masks))
    return F.when(last >= 0, F.sequence(F.lit(0), last))


def _seeds(items: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """``seed, item_key, item_at``: the hashed windows of all items."""
    at = items.select("item_key", "item_words", F.explode(_windows(F.col("item_words"), masks)).alias("item_at"))
    return at.select("item_key", "item_at", F.explode(_seed_hashes(F.col("item_words"), F.col("item_at"), masks)).alias("seed")).where("seed IS NOT NULL")


def _continued(masks: tuple[str, ...]) -> Column:
    """Whether the windows one word earlier meet too; their hit then stands for this one."""

    def same(i: int) -> Column:
        return F.get("words", F.col("at") + (i - 1)) == F.get("item_words", F.col("item_at") + (i - 1))

    each = [reduce(and_, [same(i) for i, bit in enumerate(mask) if bit == "1"]) for mask in masks]
    return F.coalesce(reduce(or_, each), F.lit(False))


def _once(value: Column) -> Column:
    """``value`` as a generated column, which the optimiser doesn't compute again wherever it is used."""
    return F.explode(F.array(value))


def _has_stretch(same: Column, min_overlap: float, stretch: int) -> Column:
    """Whether ``min_overlap`` of the flags in ``same`` are set over some stretch of at least ``stretch``, or over all.

    Each flag adds to a running sum, less ``min_overlap``.  A stretch is good if the sum at
    its end is not below that at its start.  ``low`` is the lowest sum at the starts that
    lie far enough back.
    """
    least = F.least(F.lit(stretch), F.size(same))

    def gain(at: Column) -> Column:
        return F.when(F.get(same, at), 1 - min_overlap).otherwise(-min_overlap)

    def state(total: Column, start: Column, low: Column, good: Column) -> Column:
        return F.struct(total.alias("total"), start.alias("start"), low.alias("low"), good.alias("good"))

    def step(last: Column, at: Column) -> Column:
        total = last["total"] + gain(at)
        start = last["start"] + F.when(at >= least, gain(at - least)).otherwise(0.0)
        low = F.least(last["low"], start)
        return state(total, start, low, last["good"] | ((at >= least - 1) & (total >= low - 1e-9)))

    zero = F.lit(0.0)
    return F.aggregate(F.sequence(F.lit(0), F.size(same) - 1), state(zero, zero, zero, F.lit(False)), step, lambda last: last["good"])


def _met_seeds(tokens: DataFrame, seeds: DataFrame, masks: tuple[str, ...], broadcast: bool) -> DataFrame:
    """Texts with each pair of places, ``at`` and ``item_at``, whose windows share a hash."""
    places = tokens.select("*", F.explode(_windows(F.col("words"), masks)).alias("at"))
    hashes = places.select("*", F.explode(_seed_hashes(F.col("words"), F.col("at"), masks)).alias("seed"))
    if broadcast:
        return hashes.join(F.broadcast(seeds), "seed")
    met = hashes.select(F.col("id").alias("in_id"), F.col("text_hash").alias("in_hash"), "at", "seed").join(seeds, "seed").distinct()
    met = stored(met, "benchmark-hits")
    return tokens.join(met, same_key(F.col("id"), F.col("in_id")) & same_key(F.col("text_hash"), F.col("in_hash")))


def _hits(
    tokens: DataFrame, seeds: DataFrame, items: DataFrame, masks: tuple[str, ...], min_overlap: float, stretch: int, broadcast: bool
) -> DataFrame:
    """Where an item, or a part of it, lies over a text, and how many of its words agree there."""
    met = _met_seeds(tokens, seeds, masks, broadcast)
    hits = met.join(F.broadcast(items) if broadcast else items, "item_key").where(~_continued(masks))
    # Only the words under the item go on, not the whole text with each hit.
    word_at = F.col("at") - F.col("item_at")
    first = F.greatest(word_at - NEAR, F.lit(0))
    lying = F.slice("words", first + 1, F.size("item_words") + 2 * NEAR)
    hits = hits.select("id", "text_hash", "item_id", "item_words", word_at.alias("word_at"), (word_at - first).alias("skip"), _once(lying).alias("lying"))

    def agrees(word: Column, place: Column) -> Column:
        beside = [F.get("lying", F.col("skip") + place + d) for d in range(-NEAR, NEAR + 1)]
        return reduce(or_, [F.coalesce(other == word, F.lit(False)) for other in beside])

    exact = (F.col("word_at") >= 0) & (F.slice("lying", F.greatest(F.col("skip"), F.lit(0)) + 1, F.size("item_words")) == F.col("item_words"))
    hits = hits.where((F.size("item_words") >= MIN_ITEM) | exact)
    hits = hits.select("id", "text_hash", "item_id", "word_at", _once(F.transform("item_words", agrees)).alias("same"))
    equal = F.size(F.filter("same", lambda same: same))
    found = hits.where(_has_stretch(F.col("same"), min_overlap, stretch))
    return found.select("id", "text_hash", "item_id", "word_at", equal.alias("n_equal"), F.size("same").alias("n_words"))


def _whole_texts(tokens: DataFrame, items: DataFrame) -> DataFrame:
    """Texts that have just the words of a very short item."""
    texts = tokens.where(F.size("words").between(1, MIN_QUOTE - 1)).withColumn("item_key", F.xxhash64("words"))
    n_words = F.size("item_words")
    found = texts.join(items, "item_key").where("words = item_words")
    return found.select("id", "text_hash", "item_id", F.lit(0).alias("word_at"), n_words.alias("n_equal"), n_words.alias("n_words"))


def overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_overlap: float = MIN_OVERLAP,
    stretch: int = STRETCH,
    masks: tuple[str, ...] = MASKS,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """Benchmark items that occur in ``docs``: ``id, text_hash, item_id, word_at, n_equal, n_words``.

    ``benchmark`` has ``item_id`` and ``text``.  An item occurs where, in a stretch of
    at least ``stretch`` of its words (all, if it has fewer), ``min_overlap`` of them
    stand at their places or up to two words beside.  The place where most words of the
    item agree is returned, once for each document and item, also when rows repeat.
    An item of under ``MIN_ITEM`` words occurs only where all its words stand in a row, and one of under
    ``MIN_QUOTE`` words only as a whole text.  NULL and empty texts and items match nothing.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item_words")).distinct()
    items = items.where(F.size("item_words") > 0).withColumn("item_key", F.xxhash64("item_words"))
    items = stored(items, "benchmark-items")
    quoted = items.where(F.size("item_words") >= MIN_QUOTE)
    seeds = stored(_seeds(quoted, masks), "benchmark-seeds")

    row = F.col("row")
    tokens = packed(docs).select(
        row[id_col].alias("id"), F.xxhash64(row[text_col]).alias("text_hash"), words(row[text_col]).alias("words")
    )
    hits = _hits(tokens, seeds, quoted, masks, min_overlap, stretch, broadcast=seeds.count() <= broadcast_windows)
    short = items.where(F.size("item_words") < MIN_QUOTE)
    if not short.isEmpty():
        hits = hits.unionByName(_whole_texts(tokens, short))
    best = F.max(F.struct("n_equal", (-F.col("word_at")).alias("earliest"), "n_words"))
    return (
        hits.groupBy("id", "text_hash", "item_id")
        .agg(best.alias("best"))
        .select("id", "text_hash", "item_id", (-F.col("best.earliest")).alias("word_at"), "best.n_equal", "best.n_words")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs, with the same columns."""
    found = stored(overlaps(docs, benchmark, id_col=id_col, text_col=text_col).select("id", "text_hash").distinct(), "leaks")
    row = F.col("row")
    leaked = same_key(row[id_col], F.col("id")) & (F.xxhash64(row[text_col]) == F.col("text_hash"))
    return packed(docs).join(found, leaked, "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or a long part of it, also with some words replaced.

    One row per document and item: ``doc_id``, ``item_id``, ``word_at`` (the place
    of the item's first word, from 0; negative if the document starts inside the
    item), ``n_equal`` and ``n_words`` (of the item), and ``overlap``, the share of the
    whole item that agrees.
    """
    docs = read_table(spark, base_dir, "documents")
    found = overlaps(docs, read_table(spark, base_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "item_id", "word_at", "n_equal", "n_words", (F.col("n_equal") / F.col("n_words")).alias("overlap")
    )
