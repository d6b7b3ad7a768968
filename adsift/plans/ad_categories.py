"""A category for every ad: the known one, or else what its title points to.

Titles are compared by naive Bayes over the words that tell categories apart best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import space_pieces
from adsift.operators import chi_square as chi
from adsift.operators.ranking import top_terms
from adsift.plans import sql_text
from adsift.sources import tables as tb
from adsift.workspace import materialize

VOCABULARY_SIZE = 1000
_TIE = 1e-9  # sums this close to the greatest count as equal to it


def complete_categories(ads: DataFrame, categories: DataFrame, vocabulary_size: int = VOCABULARY_SIZE) -> DataFrame:
    """``ad_id, category_id, source`` for each row of ``ads`` (``ad_id, category_id, title``).

    A category found in ``categories`` stays, ``source`` being ``known``; the others are ``predicted``, the smallest id among
    the best, or NULL where no ad has a known category.  There are few categories, so each ad weighs them in one array.
    """
    tokens = F.filter(F.coalesce(space_pieces("title"), F.array().cast("array<string>")), lambda p: F.length(p) >= 3)
    known_ids = categories.select("category_id").distinct().withColumn("_known", F.lit(True))
    rows = ads.select("ad_id", "category_id", tokens.alias("tokens")).join(known_ids, "category_id", "left")
    rows = materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))
    known = rows.filter("_known")

    vocabulary = materialize(top_terms(chi.chi_square_scores(chi.corpus(known, "category_id", "tokens")), vocabulary_size).select("term"))
    words = known.select("category_id", F.explode("tokens").alias("term")).join(F.broadcast(vocabulary), "term")
    cells = materialize(words.groupBy("category_id", "term").agg(F.count(F.lit(1)).alias("n")))
    sizes = known.groupBy("category_id").agg(F.count(F.lit(1)).alias("ads"))
    sizes = materialize(sizes.join(cells.groupBy("category_id").agg(F.sum("n").alias("words")), "category_id", "left").fillna(0))
    n_ads, n_terms = sizes.agg(F.sum("ads")).scalar(), vocabulary.agg(F.count(F.lit(1))).scalar()
    weighed = sizes.select(
        "category_id",
        F.log((F.col("ads") + 1) / (n_ads + sizes.agg(F.count(F.lit(1))).scalar())).alias("prior"),
        F.log(F.col("words") + n_terms).alias("size"),
    )
    classes = materialize(weighed).agg(F.collect_list(F.struct("category_id", "prior", "size"))).scalar()

    # A word adds ln(n + 1) where its category has it, and takes off the category's size everywhere.
    unknown = rows.filter("_known IS NULL")
    found = unknown.select("row_id", F.explode("tokens").alias("term")).join(F.broadcast(vocabulary), "term")
    counted = found.groupBy("row_id").agg(F.count(F.lit(1)).alias("n"))
    added = found.join(cells.select("term", F.col("category_id").alias("c"), F.log(F.col("n") + 1).alias("w")), "term")
    added = added.groupBy("row_id", "c").agg(F.sum("w").alias("w")).groupBy("row_id").agg(F.map_from_entries(F.collect_list(F.struct("c", "w"))).alias("gains"))
    scored = unknown.join(counted, "row_id", "left").join(added, "row_id", "left").withColumn("classes", classes)
    gain = "coalesce(try_element_at(gains, c.category_id), 0D)"
    scored = scored.withColumn("scores", F.expr(f"transform(classes, c -> struct(c.category_id AS id, c.prior - coalesce(n, 0) * c.size + {gain} AS score))"))
    scored = scored.withColumn("best", F.array_max("scores.score"))
    predicted = F.expr(f"array_min(transform(filter(scores, s -> s.score >= best - {_TIE}D), s -> s.id))")
    return known.select("ad_id", "category_id", F.lit("known").alias("source")).unionByName(
        scored.select("ad_id", predicted.alias("category_id"), F.lit("predicted").alias("source"))
    )


def ad_category_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ad of the catalogue with a known or predicted category."""
    return complete_categories(tb.read_table(spark, base_dir, "ads"), tb.read_table(spark, base_dir, "categories"))


# ----------------------------------------------------------- reference SQL

_TOKENS = "list_filter(coalesce(string_split(title, ' '), []), lambda p: length(p) >= 3)"
_KNOWN = f"SELECT category_id, {_TOKENS} AS tokens FROM ads WHERE category_id IN (SELECT category_id FROM categories)"

AD_CATEGORY_COMPLETION_SQL = f"""
WITH known AS MATERIALIZED ({_KNOWN}),
scores AS ({sql_text.chi_square("SELECT CAST(category_id AS VARCHAR) AS label, tokens FROM known", 5)}),
vocabulary AS MATERIALIZED (SELECT term FROM scores ORDER BY score DESC, term LIMIT {VOCABULARY_SIZE}),
v AS (SELECT count(*) AS v FROM vocabulary),
classes AS (SELECT category_id AS c, count(*) AS n FROM known GROUP BY ALL),
cells AS (SELECT category_id AS c, term, count(*) AS s
          FROM (SELECT category_id, unnest(tokens) AS term FROM known) JOIN vocabulary USING (term) GROUP BY ALL),
sizes AS (SELECT c, n, coalesce(sum(s), 0) AS s FROM classes LEFT JOIN cells USING (c) GROUP BY ALL),
unknown AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, ad_id, {_TOKENS} AS tokens FROM ads
  WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM categories)),
words AS (SELECT rid, term FROM (SELECT rid, unnest(tokens) AS term FROM unknown) JOIN vocabulary USING (term)),
sums AS (SELECT u.rid, z.c, ln((z.n + 1) / ((SELECT sum(n) FROM classes) + (SELECT count(*) FROM classes)))
                + coalesce(sum(ln((coalesce(cells.s, 0) + 1) / (z.s + v))) FILTER (WHERE w.term IS NOT NULL), 0) AS score
         FROM unknown u CROSS JOIN sizes z CROSS JOIN v LEFT JOIN words w ON w.rid = u.rid
         LEFT JOIN cells ON cells.c = z.c AND cells.term = w.term GROUP BY u.rid, z.c, z.n),
best AS (SELECT rid, min(c) AS c FROM (SELECT *, max(score) OVER (PARTITION BY rid) AS top FROM sums) WHERE score >= top - 1e-9 GROUP BY rid)
SELECT ad_id, category_id, 'known' AS source FROM ads WHERE category_id IN (SELECT category_id FROM categories)
UNION ALL SELECT ad_id, c, 'predicted' FROM unknown LEFT JOIN best USING (rid)
"""
