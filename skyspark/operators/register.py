"""Ids that last: a register keeps the id that every key got first.

The register is a folder with one Parquet table per delivery. A key that is in none of them gets a
number above all given so far, so earlier ids never change and none is given twice,
whatever the order of rows or the number of tasks. A table counts once it is complete:
a job that dies while numbering leaves no ids behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROW_BITS = 33  # of monotonically_increasing_id: the row's number in its partition


def given_ids(spark: SparkSession, root: str) -> DataFrame | None:
    """All keys with their ids, or None before the first delivery."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    tables = [status.getPath().getParent().toString() for status in found or []]
    return spark.read.parquet(*tables) if tables else None


def register_keys(rows: DataFrame, root: str, keys: list[str], name: str) -> None:
    """Give every new key of ``rows`` an id and add it to the register.

    Only one job at a time may add to a register.
    """
    spark = rows.sparkSession
    new, first = rows.select(*keys).dropna().distinct(), 0
    known = given_ids(spark, root)
    if known is not None:
        new = new.join(known, keys, "left_anti")
        highest = known.agg(F.max(name)).first()[0]
        first = 0 if highest is None else highest + 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = new.repartition(tasks, *keys).select(*keys, (F.lit(first) + row * tasks + F.spark_partition_id()).alias(name))
    numbered.write.parquet(f"{root}/{uuid.uuid4().hex}")


def with_lasting_ids(rows: DataFrame, root: str, keys: list[str], name: str = "id") -> DataFrame:
    """``rows`` with the lasting id of their key; new keys are registered first.

    Rows that agree in all ``keys`` share an id. A row with a null in its key has none.
    """
    register_keys(rows, root, keys, name)
    return rows.join(given_ids(rows.sparkSession, root), keys, "left")
