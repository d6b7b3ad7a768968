"""Mixing sources to target weights by Pareto order sampling.

A source's target says how many words the mix takes from it.  Every document
first gives as many whole copies as the target holds in full.  For what is
left, each document draws a random number ``u`` and is ranked by its random
odds divided by its inclusion odds, ``(u / (1 - u)) / (p / (1 - p))``.  The
lowest ranks are taken until the words left over are filled.  The inclusion
probabilities ``p`` favour longer documents, and are scaled for each source so that the words
expected from them are just those left over.

The last rank taken is found from a histogram of the ranks and an exact running
sum inside the one bin where the words run out.  So each document decides
by itself, and no text is shuffled, however many documents a source holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift.llm.common import WORD, packed, read_table, same_key, stored, text_of
from adsift.operators.ranking import global_rank

WEIGHTS = (5.0, 2.0, 1.0)  # by source name in code-point order, repeating
MAX_COPIES = 3.0
BINS = 4096
_PRECISION = 2**52
_HALVINGS = 40  # of the range in which the scale of a source's odds is searched


def word_count(text: Column) -> Column:
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("long")


def random_draw(seed: int, *columns: Column) -> Column:
    """A number strictly between 0 and 1 that depends on the row's content alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(_PRECISION)) + F.lit(0.5)) / F.lit(float(_PRECISION))


def share_words(sources: DataFrame, max_copies: float = MAX_COPIES) -> DataFrame:
    """Add ``target``: all words shared out by ``weight``, none above ``max_copies`` times its size.

    ``sources`` has ``size`` and ``weight``.  The words that capped sources
    cannot take are shared among the others by weight, until none is above its
    cap.  Each round reads one row of sums; the words per weight only grow, so
    a source once capped stays capped.
    """
    cap = F.col("size") * F.lit(float(max_copies))
    total, per_weight = sources.agg(F.sum("size"), F.sum("size") / F.sum("weight")).first()
    while total:
        capped = F.lit(per_weight) * F.col("weight") >= cap
        taken, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0))
        ).first()
        following = (total - taken) / open_weight if open_weight else per_weight
        if following <= per_weight:
            break
        per_weight = following
    return sources.withColumn("target", F.least(F.lit(float(per_weight or 0.0)) * F.col("weight"), cap))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: ``weights`` dealt to the sources in code-point order, NULL last, repeating."""
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "place")
    choices = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", F.get(choices, ((F.col("place") - 1) % len(weights)).cast("int"))).drop("place")


def _preference() -> Column:
    """How much a document's length favours it: odds of at most 4 to 1 either way, in 17 levels."""
    level = F.round(F.log2(F.try_divide(F.greatest(F.col("size"), F.lit(1)), F.col("mean_size"))) * 4) / 4
    return F.pow(F.lit(2.0), F.greatest(F.lit(-2.0), F.least(F.lit(2.0), F.coalesce(level, F.lit(0.0)))))


def _odds_scale(levels: Column, part: Column) -> Column:
    """The factor for the odds at which the expected words are ``part`` of all words.

    ``levels`` holds the ``words`` of each ``preference``.  The expected words grow with the factor, so halving its range finds it.
    """
    odds = part / (F.lit(1.0) - part)

    def excess(scale: Column) -> Column:
        def expected(level: Column) -> Column:
            chance = F.lit(1.0) - F.lit(1.0) / (F.lit(1.0) + odds * scale * level["preference"])
            return level["words"] * (chance - part)

        return F.aggregate(levels, F.lit(0.0), lambda total, level: total + expected(level))

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        above = excess(middle) > 0
        return F.struct(F.when(above, span["low"]).otherwise(middle).alias("low"), F.when(above, middle).otherwise(span["high"]).alias("high"))

    start = F.struct(F.lit(0.25).alias("low"), F.lit(4.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), start, halve, lambda span: span["high"])


def _ranked(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each document to its source and give it its inclusion ``chance``, a Pareto rank and a histogram bin."""
    joined = sized.join(
        sources.withColumnRenamed("source", "of_source").withColumnRenamed("size", "source_size"),
        same_key(F.col("source"), F.col("of_source")),
    ).drop("of_source")
    odds = F.col("part") / (F.lit(1.0) - F.col("part")) * F.col("scale") * _preference()
    rank = F.col("draw") / (F.lit(1.0) - F.col("draw")) / odds
    ranked = joined.withColumn("chance", odds / (odds + 1)).withColumn("rank", F.when(F.col("part") > 0, rank))
    return ranked.withColumn("bin", F.floor(F.col("rank") / (F.col("rank") + 1) * BINS).cast("int"))


def plan_mix(sized: DataFrame, weigh=repeating_weights, max_copies: float = MAX_COPIES) -> DataFrame:
    """What each source gives: ``source, size, target, whole, part, mean_size, scale, last_bin, last_rank``.

    ``sized`` has ``source``, ``size`` (words) and ``draw``.  ``weigh`` adds
    ``weight`` to a table of sources.  Documents of ranks up to ``last_rank``
    in ``last_bin``, and of all lower bins, give one copy beyond ``whole``.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.avg("size").alias("mean_size"))
    sources = share_words(stored(weigh(stored(sources, "mix-sizes")), "mix-weights"), max_copies)
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(0.0))
    sources = sources.withColumn("whole", F.floor(ratio)).withColumn("part", ratio - F.col("whole"))
    sources = stored(sources, "mix-targets")
    means = sources.select(F.col("source").alias("of_source"), "mean_size")
    levels = sized.join(means, same_key(F.col("source"), F.col("of_source"))).groupBy("of_source", _preference().alias("preference"))
    levels = levels.agg(F.sum("size").alias("words")).groupBy("of_source").agg(F.array_sort(F.collect_list(F.struct("preference", "words"))).alias("levels"))
    sources = sources.join(levels, same_key(F.col("source"), F.col("of_source"))).withColumn("scale", _odds_scale(F.col("levels"), F.col("part")))
    sources = stored(sources.drop("of_source", "levels"), "mix-odds")

    ranked = _ranked(sized, sources).where("part > 0")
    rest = F.col("part") * F.col("source_size")
    bins = ranked.groupBy("source", "bin", "part", "source_size").agg(F.sum("size").alias("words"))
    ascending = Window.partitionBy("source").orderBy("bin")
    reached = F.sum("words").over(ascending)
    last = (
        bins.select("source", "bin", (reached - F.col("words")).alias("before"), reached.alias("reached"), rest.alias("rest"))
        .where("before < rest AND reached >= rest")
        .select(F.col("source").alias("at_source"), F.col("bin").alias("last_bin"), "before", "rest")
    )
    last = stored(last, "mix-bins")
    # Equal ranks (repeated rows) are taken together.
    inside = (
        ranked.join(last, same_key(F.col("source"), F.col("at_source")) & (F.col("bin") == F.col("last_bin")))
        .groupBy("at_source", "last_bin", "before", "rest", "rank")
        .agg(F.sum("size").alias("words"))
    )
    middle = F.col("before") + F.sum("words").over(Window.partitionBy("at_source").orderBy("rank")) - F.col("words") / 2
    cut = (
        inside.withColumn("fits", middle <= F.col("rest"))
        .groupBy("at_source", "last_bin")
        .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("rank"))), F.lit(-1.0)).alias("last_rank"))
    )
    return stored(
        sources.join(cut, same_key(F.col("source"), F.col("at_source")), "left").drop("at_source"), "mix-plan"
    )


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes each row, and the columns of its source's plan."""
    extra = (F.col("bin") < F.col("last_bin")) | ((F.col("bin") == F.col("last_bin")) & (F.col("rank") <= F.col("last_rank")))
    return _ranked(sized, plan).withColumn("copies", F.col("whole") + F.when(extra, 1).otherwise(0))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    row = F.col("row")
    return packed(docs).select(
        "row",
        row["source"].alias("source"),
        word_count(row["text"]).alias("size"),
        random_draw(seed, row["doc_id"], row["source"], row["text"]).alias("draw"),
    )


def mix(docs: DataFrame, weigh=repeating_weights, max_copies: float = MAX_COPIES, seed: int = 17) -> DataFrame:
    """``docs`` mixed to the sources' targets: rows repeat as often as they are taken.

    The result has the columns of ``docs``.  NULL texts count no words, a NULL
    source is a source of its own, and the same rows always give the same mix.
    Rows equal in id, source and text are taken or left together.
    """
    sized = _sized(docs, seed)
    plan = plan_mix(stored(sized.select("source", "size", "draw"), "mix-draws"), weigh, max_copies)
    chosen = with_copies(sized, plan).where("copies > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix that weighs its sources 5, 2, 1, repeating.

    One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` (of
    its source), ``taken`` (words, repeats counted) and ``copies``.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    sized = stored(_sized(docs, seed=17).select("row.doc_id", "source", "size", "draw"), "mix-draws")
    return with_copies(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
