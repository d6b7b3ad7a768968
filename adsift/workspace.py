"""Locations for intermediate tables, models and stream state.

Jobs that must cut lineage, land pages or save models write under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Each run takes a fresh,
uniquely named sub-folder, so concurrent or repeated runs never collide and no
existing path is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Where ``spark.checkpoint.dir`` is unset, a folder in the warehouse, which the
    driver and all executors reach too.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/checkpoints")
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several consumers (for example a count
    table and the scalars derived from it), so the source is scanned once and
    a lost executor recomputes from the written files, not from the start.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to the new folder ``path``: compressed, which a checkpoint is not.

    For wide rows that several jobs read, such as examples with many features.
    """
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path)
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise


class Landing:
    """Tables that grow by whole steps, each of which lands exactly once.

    A step writes any number of tables into a new folder of its own.  One row in
    the log then names that folder, and readers open only the folders that the
    log names.  A stop before that row leaves files that nobody reads, so a
    restart simply writes the step again.  The log has one small file per step.
    One writer may use a landing at a time.
    """

    LOG_SCHEMA = "step bigint, folder string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/log"

    def folders(self) -> dict[int, str]:
        """The folder of each step that has landed."""
        if not _exists(self.spark, self.log):
            return {}
        entries = self.spark.read.schema(self.LOG_SCHEMA).parquet(self.log).orderBy("step").collect()
        return {e["step"]: f"{self.root}/{e['folder']}" for e in entries}

    def new_folder(self) -> str:
        return f"{self.root}/{uuid.uuid4().hex}"

    def record(self, step: int, folder: str) -> None:
        """Make the tables written under ``folder`` part of the landing."""
        entry = self.spark.range(0, 1, 1, 1).select(
            F.lit(step).cast("bigint").alias("step"), F.lit(folder.rsplit("/", 1)[1]).alias("folder")
        )
        entry.write.mode("append").parquet(self.log)

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        """Table ``name`` over all landed steps; empty before the first."""
        folders = [f"{folder}/{name}" for folder in self.folders().values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
