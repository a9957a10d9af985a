"""Multi-order sky footprints.

A footprint describes the sky a catalogue covers as disjoint cells of mixed
order: every occupied leaf cell (at ``leaf_order``) is represented by its
coarsest ancestor, not coarser than ``min_order``, whose leaves are all
occupied. That is the fixed point of repeatedly merging four occupied
siblings into their parent, level by level.

Instead of one shuffle per level, each distinct leaf is expanded to its
ancestors at every order in ``min_order..leaf_order`` and one aggregation
counts occupied leaves per ``(cell_order, pix)``: a cell is full exactly when
it holds ``4**(leaf_order - cell_order)`` occupied leaves. The expansion is
bounded by the number of leaf cells (12 * 4**leaf_order), not by the number
of sources, and partial aggregation collapses the coarse orders map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp


def leaf_counts(df: DataFrame, leaf_order: int, order: int = 15, pix: str = "pix", name: str = "n_sources") -> DataFrame:
    """Occupied leaves: ``leaf, <name>`` with the number of rows in each."""
    return df.groupBy(hp.ancestor(pix, order, leaf_order).alias("leaf")).agg(F.count(F.lit(1)).alias(name))


def _leaves_per_cell(order_col: str, leaf_order: int):
    return F.pow(F.lit(4.0), F.lit(leaf_order) - F.col(order_col)).cast("long")


def full_cells(leaves: DataFrame, leaf_order: int, min_order: int = 0, count: str = "n_sources") -> DataFrame:
    """Cells at orders ``min_order..leaf_order`` whose leaves are all occupied.

    ``leaves`` holds ``leaf`` (distinct) and a ``count`` to be summed. Returns
    ``cell_order, pix, n_leaves, <count>``; at ``leaf_order`` every occupied
    leaf is full.
    """
    if not 0 <= min_order <= leaf_order:
        raise ValueError("need 0 <= min_order <= leaf_order")
    per_order = [
        F.struct(
            F.lit(k).alias("cell_order"),
            hp.ancestor("leaf", leaf_order, k).alias("pix"),
            F.col(count).alias("c"),
        )
        for k in range(min_order, leaf_order + 1)
    ]
    anc = leaves.select(F.explode(F.array(*per_order)).alias("a")).select("a.*")
    agg = anc.groupBy("cell_order", "pix").agg(
        F.count(F.lit(1)).alias("occupied"), F.sum("c").alias(count)
    )
    return agg.where(F.col("occupied") == _leaves_per_cell("cell_order", leaf_order))


def footprint_from_leaves(leaves: DataFrame, leaf_order: int, min_order: int = 0, count: str = "n_sources") -> DataFrame:
    """Footprint of distinct ``leaf`` rows: ``cell_order, pix, <count>``.

    A parent is full exactly when its four children are, so a full cell
    belongs to the footprint when it is at ``min_order`` or fewer than four
    full cells share its parent. A count over the sibling group (a window
    partitioned by the parent) decides that in one shuffle of the full cells,
    with no self-join that would compute them twice.
    """
    full = full_cells(leaves, leaf_order, min_order, count)
    siblings = Window.partitionBy("cell_order", F.shiftright("pix", 2))
    cells = full.withColumn("full_siblings", F.count(F.lit(1)).over(siblings)).where(
        (F.col("cell_order") == min_order) | (F.col("full_siblings") < 4)
    )
    return cells.select(F.col("cell_order").cast("int").alias("cell_order"), "pix", F.col(count))


def footprint(
    df: DataFrame, leaf_order: int, min_order: int = 0, order: int = 15, pix: str = "pix", count: str = "n_sources"
) -> DataFrame:
    """Footprint of indexed sources: ``cell_order, pix, <count>`` (sources inside)."""
    return footprint_from_leaves(leaf_counts(df, leaf_order, order, pix, count), leaf_order, min_order, count)


def footprint_grouped(
    df: DataFrame, leaf_order: int, min_order: int = 0, order: int = 15, pix: str = "pix"
) -> DataFrame:
    """The footprint as per-level sibling groups.

    For each parent order ``i`` below ``leaf_order``: every parent that is not
    full but has full children, with per-quadrant ``counts`` (source counts
    when the children are leaves, 0/1 flags of full children above), plus the
    full cells at ``min_order`` as surviving groups. ``n_sources`` counts
    sources under the group's full children; ``full`` marks survivors.
    """
    full = full_cells(leaf_counts(df, leaf_order, order, pix), leaf_order, min_order)
    children = full.where(F.col("cell_order") > min_order).select(
        (F.col("cell_order") - 1).cast("int").alias("parent_order"),
        F.shiftright("pix", 2).alias("parent"),
        F.col("pix").bitwiseAND(F.lit(3)).alias("q"),
        F.when(F.col("cell_order") == leaf_order, F.col("n_sources")).otherwise(F.lit(1)).alias("v"),
        "n_sources",
    )
    grouped = children.groupBy("parent_order", "parent").agg(
        F.array(*[F.sum(F.when(F.col("q") == q, F.col("v")).otherwise(F.lit(0))).cast("long") for q in range(4)]).alias(
            "counts"
        ),
        F.sum("n_sources").alias("n_sources"),
        F.count(F.lit(1)).alias("n_children"),
    )
    return grouped.where((F.col("n_children") < 4) | (F.col("parent_order") == min_order)).select(
        "parent_order", "parent", "counts", "n_sources", (F.col("n_children") == 4).alias("full")
    )


def leaf_map(fp: DataFrame, leaf_order: int) -> DataFrame:
    """Every occupied leaf with the footprint cell representing it: ``leaf, cell_order, cell``.

    A footprint cell is full, so its contiguous leaf range is exactly the
    occupied leaves under it; the expansion has one row per occupied leaf. It goes
    by blocks of up to 4,096 leaves, so that no array grows with the cell.
    """
    span = _leaves_per_cell("cell_order", leaf_order)
    lo, block = F.col("pix") * span, F.least(span, F.lit(4096))
    blocks = fp.select(F.explode(F.sequence(lo, lo + span - F.lit(1), block)).alias("first"), block.alias("n"), "cell_order", F.col("pix").alias("cell"))
    return blocks.select(F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("leaf"), "cell_order", "cell")


def assign_footprint_level(
    df: DataFrame, leaf_order: int, min_order: int = 0, order: int = 15, pix: str = "pix"
) -> DataFrame:
    """Each source row with ``cell_order, cell`` of the footprint cell that holds it."""
    fp = footprint(df, leaf_order, min_order, order, pix)
    mapping = leaf_map(fp, leaf_order)
    return df.withColumn("leaf", hp.ancestor(pix, order, leaf_order)).join(mapping, "leaf").drop("leaf")


def level_totals(fp: DataFrame, count: str = "n_sources") -> DataFrame:
    """Per order of a footprint: ``n_cells`` and the ``count`` they hold."""
    return fp.groupBy("cell_order").agg(F.count(F.lit(1)).alias("n_cells"), F.sum(count).alias(count))


def distinct_leaves(df: DataFrame, leaf_order: int, order: int = 15, pix: str = "pix") -> DataFrame:
    """Distinct occupied leaves: ``leaf``."""
    return df.select(hp.ancestor(pix, order, leaf_order).alias("leaf")).distinct()


def overlap(a: DataFrame, b: DataFrame, leaf_order: int, min_order: int = 0, order: int = 15, pix: str = "pix") -> DataFrame:
    """Cells covered by both footprints: ``cell_order, pix``.

    For a leaf occupied by both, the finer of its two representing cells is
    the coarsest cell full in both; so the overlap of two footprints is the
    footprint of the leaves they share.
    """
    shared = distinct_leaves(a, leaf_order, order, pix).join(distinct_leaves(b, leaf_order, order, pix), "leaf")
    leaves = shared.withColumn("n_leaves", F.lit(1).cast("long"))
    return footprint_from_leaves(leaves, leaf_order, min_order, "n_leaves").select("cell_order", "pix")


def difference(a: DataFrame, b: DataFrame, leaf_order: int, min_order: int = 0, order: int = 15, pix: str = "pix") -> DataFrame:
    """Footprint of leaves occupied by ``a`` but not ``b``: ``cell_order, pix, n_leaves``."""
    only = distinct_leaves(a, leaf_order, order, pix).join(distinct_leaves(b, leaf_order, order, pix), "leaf", "left_anti")
    leaves = only.withColumn("n_leaves", F.lit(1).cast("long"))
    return footprint_from_leaves(leaves, leaf_order, min_order, "n_leaves")


def area(leaves: DataFrame, leaf_order: int) -> DataFrame:
    """Occupied cells and their area: ``n_cells, area_sq_deg`` (one row)."""
    return leaves.agg(F.count(F.lit(1)).alias("n_cells")).withColumn(
        "area_sq_deg", F.col("n_cells") * F.lit(hp.cell_area_sq_deg(leaf_order))
    )
