"""A training corpus from raw documents: filtered, deduplicated, decontaminated and mixed.

Run it with ``run(spark, base_dir)``, where ``base_dir`` holds ``documents.parquet``
(``doc_id, text, lang, source, ...``) and ``benchmark.parquet`` (``item_id, text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsift.llm.common import read_table, stored
from adsift.llm.decontaminate import drop_contaminated
from adsift.llm.exact_dedup import drop_copies
from adsift.llm.language import keep_known_languages
from adsift.llm.mixing import mix
from adsift.llm.simhash import drop_near_copies


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text is in a language that the corpus is labelled with."""
    return keep_known_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles link at three bits or fewer."""
    return drop_near_copies(docs, shingle_words=3, max_bits=3)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out, so that each source has its share of all words."""
    return mix(docs)


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", exact_copies),
    ("near deduplication", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("source mixing", source_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.  Each stage is written, and the next reads it back."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
