"""adsift: click and audience analytics on Spark.

The package turns ad-click logs and nested audience profiles into term
relevance scores, model-ready feature tables, classifiers and their quality
reports.  Every job is a DataFrame plan (or a Structured Streaming query) that
Spark optimises and distributes; only model-sized results reach the driver.

Layout:

* ``functions``  column expressions (text pieces, parameter keys, time parsing,
  Dice similarity, reproducible split hash)
* ``sources``    typed table loaders, text hand-off formats, paged ingestion
* ``operators``  DataFrame -> DataFrame building blocks (chi-square selection,
  ranking, lookups, earlier-event counts, profile folds, metrics, models)
* ``plans``      the end-to-end jobs, each taking ``(spark, base_dir)``
* ``streaming``  micro-batch example stream and online regression
"""

__all__ = ["session", "workspace"]
