"""Tables stored in buckets of a join key, so that joins and groupings on it need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

BUCKETS = 64


def bucketed(df: DataFrame, key: str, name: str, buckets: int = BUCKETS) -> DataFrame:
    """``df`` as a new table in the warehouse, in ``buckets`` files' worth of rows by ``key``, sorted within each.

    The table's name starts with ``name``.  Tables to be joined need the same number of buckets; choose it so
    that one bucket of the largest table fits a task.  Rows are shuffled once here, and not again on each use.
    """
    table = f"{name}_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return df.sparkSession.table(table)
