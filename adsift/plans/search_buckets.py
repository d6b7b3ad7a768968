"""Click-labeled searches from tables bucketed by search, for jobs that join the two logs again and again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adsift.operators import chi_square as chi
from adsift.operators import clicks as ck
from adsift.sources import tables as tb
from adsift.sources.bucketed import BUCKETS, bucketed


@dataclass(frozen=True)
class SearchBuckets:
    """Impressions and searches, both in buckets of ``search_id``.  No method shuffles them before or for their join."""

    impressions: DataFrame
    searches: DataFrame

    @classmethod
    def store(cls, spark: SparkSession, base_dir: str, buckets: int = BUCKETS) -> SearchBuckets:
        return cls(*[bucketed(tb.read_table(spark, base_dir, n), "search_id", n, buckets) for n in ("impressions", "searches")])

    def impression_searches(self) -> DataFrame:
        """Each impression with the columns of its search, NULL without one."""
        return self.impressions.join(self.searches, "search_id", "left")

    def labeled_queries(self) -> DataFrame:
        """One row per labeled impression whose search carries text, with its query terms."""
        return ck.click_labeled_queries(self.impressions, self.searches)

    def term_scores(self, min_support: int = 5) -> tuple[DataFrame, DataFrame]:
        """Chi-square relevance to clicks of query terms and of parameter keys."""
        docs = ck.labeled_searches(self.impressions, self.searches)
        terms, keys = [chi.chi_square_scores(chi.corpus(docs, "is_click", c, "weight"), min_support) for c in ("query_terms", "param_keys")]
        return terms, keys


def click_term_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """``kind, term, score``: relevance to clicks of query terms (``query``) and of parameter keys (``key``)."""
    terms, keys = SearchBuckets.store(spark, base_dir).term_scores()
    return terms.selectExpr("'query' AS kind", "term", "score").unionByName(keys.selectExpr("'key' AS kind", "term", "score"))
