"""Examples and online least-squares regression over a stream of landed pages.

The stream follows the log of landed steps, one step per micro-batch.  A step holds
one or more pages, and each page is one update of the model:

* rows with a NULL label or feature are set aside; the others become
  ``(batch, label, features)`` examples, where ``batch`` is the page;
* the regression weights start from those after the previous page (zeros before
  the first) and take up to 50 gradient steps
  ``w <- w - (step / sqrt(i)) * mean((w.x - y) x)``, stopping early once the
  update is small relative to the weights;
* the page's own rows are predicted with the weights just learned.

The gradient is ``(X'X w - X'y) / n``.  So each page is first summed up in a
distributed aggregate (4 x 4 ``X'X``, ``X'y`` and ``n``).  Only these sums, one row per
page, pass in page order through the task that updates the weights.

Features are divided by their root mean square on the first page; these factors are
stored with the weights.  Where later pages hold far larger values, the
step shrinks, so the weights stay finite for ids of any size.

A micro-batch's results land in one step, and the stream keeps a checkpoint, so a restart
or a replayed batch changes nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsift.sources.ingest import LANDED_SCHEMA
from adsift.workspace import Landing

FEATURES = ["searchID", "adID", "position", "histctr"]
EXAMPLE_SCHEMA = "batch int, label double, features array<double>"
WEIGHT_SCHEMA = "batch int, weights array<double>, scale array<double>, rows bigint"
PREDICTION_SCHEMA = "batch int, label double, prediction double"


@dataclass(frozen=True)
class RegressionSettings:
    step: float = 0.1
    iterations: int = 50
    tolerance: float = 0.001


def sgd_steps(xtx: np.ndarray, xty: np.ndarray, n: float, w: np.ndarray, s: RegressionSettings) -> np.ndarray:
    """Full-batch gradient steps on one page's sums.

    The mean squared length of the examples bounds the curvature; a step above
    its inverse could diverge and is cut to it.
    """
    w = w.astype(float)
    step = s.step / max(1.0, s.step * float(np.trace(xtx)) / n)
    for i in range(1, s.iterations + 1):
        new = w - (step / math.sqrt(i)) * (xtx @ w - xty) / n
        delta = np.linalg.norm(new - w)
        w = new
        if i > 1 and delta < s.tolerance * max(np.linalg.norm(w), 1.0):
            break
    return w


def _complete() -> Column:
    complete = F.col("isClick").isNotNull()
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    return complete


def examples_of(rows: DataFrame) -> DataFrame:
    """``batch, label, features`` of the rows with no NULL label or feature."""
    return rows.filter(_complete()).select(
        F.col("page").alias("batch"), F.col("isClick").cast("double").alias("label"), F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features")
    )


def quarantined(rows: DataFrame) -> DataFrame:
    return rows.filter(~_complete())


def _first_page_scale(examples: DataFrame) -> list[float] | None:
    """Root mean square of each feature on the first page; 1 for a feature that is always 0."""
    first = examples.filter(F.col("batch") == examples.agg(F.min("batch")).scalar())
    means = first.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.pow(F.col("features")[i], 2)).alias(c) for i, c in enumerate(FEATURES)]).first()
    return [math.sqrt(means[c]) or 1.0 for c in FEATURES] if means["n"] else None


def _page_sums(scaled: DataFrame) -> DataFrame:
    x, width = F.col("features"), range(len(FEATURES))
    return scaled.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(x[i] * x[j]) for i in width for j in width]).alias("xtx"),
        F.array(*[F.sum(x[i] * F.col("label")) for i in width]).alias("xty"),
    )


def _weights_by_page(sums: DataFrame, start: list[float], scale: list[float], settings: RegressionSettings) -> DataFrame:
    """Carry the weights from page to page; rows arrive in page order and leave at once."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = np.array(start)
        for batch in batches:
            after = []
            for xtx, xty, n in zip(batch["xtx"], batch["xty"], batch["n"]):
                w = sgd_steps(np.reshape(xtx, (len(w), len(w))), np.asarray(xty), float(n), w, settings)
                after.append(w.tolist())
            yield pd.DataFrame({"batch": batch["batch"], "weights": after, "scale": [scale] * len(after), "rows": batch["n"]})

    return sums.repartition(1).sortWithinPartitions("batch").mapInPandas(walk, WEIGHT_SCHEMA)


def _write_regression(examples: DataFrame, folder: str, results: Landing, settings: RegressionSettings) -> None:
    spark = examples.sparkSession
    before = results.read("weights", WEIGHT_SCHEMA).orderBy(F.col("batch").desc()).first()
    scale = before["scale"] if before else _first_page_scale(examples)
    if scale is None:  # no complete row so far: there are no weights yet
        spark.createDataFrame([], WEIGHT_SCHEMA).write.parquet(f"{folder}/weights")
        spark.createDataFrame([], PREDICTION_SCHEMA).write.parquet(f"{folder}/predictions")
        return
    scaled = examples.withColumn("features", F.array(*[F.col("features")[i] / F.lit(s) for i, s in enumerate(scale)]))
    start = before["weights"] if before else [0.0] * len(FEATURES)
    _weights_by_page(_page_sums(scaled), start, scale, settings).write.parquet(f"{folder}/weights")
    weights = spark.read.schema(WEIGHT_SCHEMA).parquet(f"{folder}/weights").select("batch", "weights")
    products = F.zip_with("features", "weights", lambda a, b: a * b)
    prediction = F.aggregate(products, F.lit(0.0), lambda total, v: total + v)
    scaled.join(weights, "batch").select("batch", "label", prediction.alias("prediction")).write.parquet(f"{folder}/predictions")


def _drain(pages: Landing, out_dir: str, write: Callable[[DataFrame, str, Landing], None]) -> Landing:
    """Run each newly landed step of ``pages`` through ``write`` and land what it writes."""
    results = Landing(pages.spark, f"{out_dir}/results")
    if not pages.folders():
        return results

    def handle(entries: DataFrame, _epoch: int) -> None:
        done = results.folders()
        for step, source in entries.orderBy("step").collect():  # one row per landed step
            if step in done:
                continue
            rows = pages.spark.read.schema(LANDED_SCHEMA).parquet(f"{pages.root}/{source}/rows")
            folder = results.new_folder()
            quarantined(rows).write.parquet(f"{folder}/quarantine")
            write(examples_of(rows), folder, results)
            results.record(step, folder)

    log = pages.spark.readStream.schema(Landing.LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(pages.log)
    query = log.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return results


def stream_examples(pages: Landing, out_dir: str) -> Landing:
    """Land ``examples`` and ``quarantine`` of all pages not streamed before."""
    return _drain(pages, out_dir, lambda examples, folder, _results: examples.write.parquet(f"{folder}/examples"))


def stream_regression(pages: Landing, out_dir: str, settings: RegressionSettings = RegressionSettings()) -> Landing:
    """Land ``weights``, ``predictions`` and ``quarantine`` of all pages not streamed before."""
    return _drain(pages, out_dir, lambda examples, folder, results: _write_regression(examples, folder, results, settings))
