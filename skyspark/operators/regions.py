"""Sky regions of bounded size: cells that are cut finer where the sky is crowded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp

SPLIT_ORDER = 8  # the whole sky has 786,432 cells of this order, and each of them 16,384 of order 15


def _coarsest(counts: list[tuple[int, Column]], max_sources: int) -> Column:
    """The first order, coarse ones first, whose count is within the limit; null if none is."""
    return F.coalesce(*(F.when(n <= max_sources, F.lit(k)) for k, n in counts))


def region_orders(sources: DataFrame, max_sources: int, order: int = 15, pix: str = "pix") -> DataFrame:
    """``<pix>, n_sources, cell_order`` of every occupied cell at ``order``.

    ``cell_order`` is that of the coarsest cell around it that holds at most ``max_sources``, or
    ``order`` if none does. Coarse cells are counted for the whole sky, finer ones only inside the crowded coarse ones.
    """
    split = min(order, SPLIT_ORDER)
    cells = sources.groupBy(pix).agg(F.count("*").alias("n_sources")).withColumn("top", hp.ancestor(pix, order, split)).checkpoint()

    tops = cells.groupBy("top").agg(F.sum("n_sources").alias("n")).withColumn("face", hp.ancestor("top", split, 0))
    around = [(k, F.sum("n").over(Window.partitionBy("face", hp.ancestor("top", split, k)))) for k in range(split + 1)]
    tops = tops.select("top", _coarsest(around, max_sources).alias("cell_order"))
    placed = cells.join(tops, "top")
    if split == order:
        return placed.select(pix, "n_sources", F.coalesce("cell_order", F.lit(order)).alias("cell_order"))
    crowded = placed.where("cell_order is null")
    around = [(k, F.sum("n_sources").over(Window.partitionBy("top", hp.ancestor(pix, order, k)))) for k in range(split + 1, order + 1)]
    finer = F.coalesce(_coarsest(around, max_sources), F.lit(order))
    return placed.where("cell_order is not null").select(pix, "n_sources", "cell_order").union(crowded.select(pix, "n_sources", finer.alias("cell_order")))


def region_of(pix: str = "pix", order: int = 15) -> Column:
    """The ancestor of a cell at the row's own ``cell_order``."""
    return F.expr(f"shiftright({pix}, int(2 * ({order} - cell_order)))")
