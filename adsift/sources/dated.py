"""Tables that grow by dated parts, such as one day of logs at a time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adsift.workspace import Landing


class DatedTables:
    """Named tables, each in one part per date.

    Taking a date in again replaces its part: readers see the latest one only.  Nothing is
    deleted, and a stop while a part is written leaves the tables as they were.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._landing = Landing(spark, root)
        self._takes = self._landing.folders()

    @property
    def folders(self) -> dict[str, str]:
        """The folder of each date's part, in ascending order of dates."""
        latest = {folder.rsplit("/", 1)[1].split("_")[0]: folder for _, folder in sorted(self._takes.items())}
        return dict(sorted(latest.items()))

    def take_in(self, date: str, tables: dict[str, DataFrame]) -> None:
        """Write the part of ``date`` (such as ``2015-05-01``), which may read earlier parts."""
        folder = f"{self._landing.root}/{date}_{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{folder}/{name}")
        step = len(self._takes)
        self._landing.record(step, folder)
        self._takes[step] = folder

    def read(self, name: str, schema: T.StructType | str, dates: list[str] | None = None) -> DataFrame:
        """Table ``name`` over all dates, or over ``dates``."""
        paths = [f"{folder}/{name}" for date, folder in self.folders.items() if dates is None or date in dates]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
