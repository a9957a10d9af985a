"""Tables stored in buckets of a key, so that joins on it move no rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from skyspark.session import scratch_path

BUCKETS = 64


def store_bucketed(rows: DataFrame, name: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Store ``rows`` in ``buckets`` files by a hash of ``key``, sorted by it, and read them back.

    Two tables stored with the same number of buckets join on their keys without a
    shuffle. One task reads a whole bucket: choose ``buckets`` so that one fits an executor, and keys that are fine
    enough for no single one to fill it. The files lie in the shared folder; the table is known to this session's catalog.
    """
    path = scratch_path(rows.sparkSession, name)
    table = os.path.basename(path).replace("-", "_")
    rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return rows.sparkSession.table(table)
