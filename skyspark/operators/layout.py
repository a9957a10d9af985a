"""Ordering, previews, sampling and sky-aware partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp


def sort_by_cell(df: DataFrame, id_col: str, pix: str = "pix") -> DataFrame:
    """Global order by cell, then id: sky neighbours end up adjacent."""
    return df.orderBy(F.col(pix).asc(), F.col(id_col).asc())


def preview(df: DataFrame, n: int, id_col: str, pix: str = "pix") -> DataFrame:
    """First ``n`` rows in cell order (a per-partition top-n, then one merge)."""
    return df.orderBy(F.col(pix).asc(), F.col(id_col).asc()).limit(n)


def sample(df: DataFrame, n: int, seed: int, id_col: str) -> DataFrame:
    """``n`` distinct rows drawn without replacement, reproducible for a seed.

    Rows are ranked by a seeded 64-bit hash of their id, a pseudo-random
    permutation that depends only on the id and the seed, never on the
    partitioning; the first ``n`` form the sample.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    return df.orderBy(h, F.col(id_col)).limit(n)


def partition_by_sky(
    df: DataFrame, n: int, cell_order: int = 5, order: int = 15, pix: str = "pix", rule: str = "range"
) -> DataFrame:
    """Redistribute rows into ``n`` partitions by ancestor cell; adds ``c<k>`` and ``partition``.

    ``rule='range'`` (default) range-partitions on the ancestor, keeping every
    cell in one partition and neighbouring cells together. ``rule='modulo'``
    sends cell ``c`` to partition ``c mod n``, a fixed assignment that needs
    no sampling. The partition index is read after the exchange with
    ``spark_partition_id``.
    """
    name = f"c{cell_order}"
    staged = df.withColumn(name, hp.ancestor(pix, order, cell_order))
    if rule == "range":
        moved = staged.repartitionByRange(n, F.col(name))
    elif rule == "modulo":
        moved = staged.repartitionById(n, F.pmod(F.col(name), F.lit(n)).cast("int"))
    else:
        raise ValueError("rule must be 'range' or 'modulo'")
    return moved.withColumn("partition", F.spark_partition_id())


def partition_profile(df: DataFrame, cell_col: str = "c5", pix: str = "pix") -> DataFrame:
    """Per non-empty partition: rows, pix range and distinct coarse cells."""
    return df.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(pix).alias("min_pix"),
        F.max(pix).alias("max_pix"),
        F.count_distinct(cell_col).alias(f"n_cells{cell_col[1:]}"),
    )
