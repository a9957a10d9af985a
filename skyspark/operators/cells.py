"""Jobs over HEALPix cell ids: re-keying, occupancy counts and coverage.

Every function takes an indexed DataFrame (one row per source with a NESTED
cell id ``pix`` at ``order``) and returns a DataFrame; they compose with
``df.transform``. Aggregations group by cell ids, so Spark combines partial
results map-side before the shuffle: a crowded cell costs one partial row per
input partition, not one row per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp


def coarsen(df: DataFrame, to_order: int, order: int = 15, pix: str = "pix", out: str = "cell") -> DataFrame:
    """Add the ancestor cell at ``to_order``."""
    return df.withColumn(out, hp.ancestor(pix, order, to_order))


def split_cells(df: DataFrame, parent_order: int, order: int = 15, pix: str = "pix") -> DataFrame:
    """Add ``parent`` (ancestor at ``parent_order``) and ``quadrant``, the digit below it."""
    if parent_order >= order:
        raise ValueError("parent_order must be below order")
    return df.withColumns(
        {
            "parent": hp.ancestor(pix, order, parent_order),
            "quadrant": hp.quadrant(pix, order, parent_order).cast("tinyint"),
        }
    )


def cell_paths(df: DataFrame, orders: tuple[int, ...] = (0, 5, 10), order: int = 15, pix: str = "pix") -> DataFrame:
    """Add one ancestor column ``c<k>`` per order and their ``/``-joined ``path``."""
    cols = {f"c{k}": hp.ancestor(pix, order, k) for k in orders}
    out = df.withColumns(cols)
    return out.withColumn("path", F.concat_ws("/", *[F.col(c).cast("string") for c in cols]))


def select_cell(df: DataFrame, cell: int, cell_order: int, order: int = 15, pix: str = "pix") -> DataFrame:
    """Sources inside one ancestor cell, as a range predicate on ``pix``.

    Descendants of a cell form one contiguous id range, so a stored ``pix``
    column prunes Parquet row groups by their min/max statistics.
    """
    lo, hi = hp.cell_range(cell, cell_order, order)
    return df.where(F.col(pix).between(lo, hi))


def assign_ids(df: DataFrame, name: str = "id") -> DataFrame:
    """Give every row a unique (not consecutive) ``long`` id without a shuffle.

    ``monotonically_increasing_id`` encodes the partition in the high bits,
    so ids are unique but depend on the partitioning: write the result (or
    prefer a natural key) before relying on them across recomputations.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def count_entries(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct key tuple with ``n_copies``, the number of rows carrying it."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_copies"))


def one_per_cell(df: DataFrame, cell_order: int, id_col: str, order: int = 15, pix: str = "pix") -> DataFrame:
    """Per occupied cell the source with the smallest id, its ``ra, dec`` and the cell's ``n_sources``."""
    cell = hp.ancestor(pix, order, cell_order)
    return (
        df.groupBy(cell.alias("cell"))
        .agg(
            F.min(F.struct(F.col(id_col), F.col("ra"), F.col("dec"))).alias("rep"),
            F.count(F.lit(1)).alias("n_sources"),
        )
        .select("cell", f"rep.{id_col}", "rep.ra", "rep.dec", "n_sources")
    )


def count_cells(df: DataFrame, orders: range | list[int], order: int = 15, pix: str = "pix") -> DataFrame:
    """Distinct occupied cells at each of ``orders``: ``cell_order, n_cells``.

    One shuffle gathers the distinct cells below each ancestor seven orders up, at most
    16,384 of them, and their own ancestors are counted there. What is left are those
    coarse cells, whose number doesn't grow with the catalogue.
    """
    top = max(order - 7, 0)
    below, above = [k for k in orders if k > top], [k for k in orders if k <= top]
    groups = df.groupBy(hp.ancestor(pix, order, top).alias("top")).agg(F.collect_set(pix).alias("cells"))
    sizes = [F.expr(f"size(array_distinct(transform(cells, c -> shiftright(c, {2 * (order - k)}))))").alias(f"n{k}") for k in below]
    counts = groups.select("top", *sizes).agg(
        *(F.sum(f"n{k}").alias(f"n{k}") for k in below), *(F.count_distinct(hp.ancestor("top", top, k)).alias(f"n{k}") for k in above)
    )
    rows = F.array(*(F.struct(F.lit(k).alias("cell_order"), F.col(f"n{k}").alias("n_cells")) for k in orders))
    return counts.select(F.inline(rows)).where("n_cells > 0")


def cell_counts(df: DataFrame, cell_order: int, order: int = 15, pix: str = "pix", name: str = "n_sources") -> DataFrame:
    """Sources per occupied cell at ``cell_order``: ``cell, <name>``."""
    return df.groupBy(hp.ancestor(pix, order, cell_order).alias("cell")).agg(F.count(F.lit(1)).alias(name))


def dense_cells(df: DataFrame, cell_order: int, more_than: int, id_col: str, order: int = 15, pix: str = "pix") -> DataFrame:
    """Cells with more than ``more_than`` sources, with their member ids ascending.

    One aggregation: the shuffle carries only (cell, id) pairs, and the input
    is scanned and de-duplicated once.
    """
    cell = hp.ancestor(pix, order, cell_order)
    return (
        df.groupBy(cell.alias("cell"))
        .agg(F.count(F.lit(1)).alias("n_sources"), F.collect_list(F.col(id_col)).alias("ids"))
        .where(F.col("n_sources") > more_than)
        .select("cell", "n_sources", F.sort_array("ids").alias("obj_ids"))
    )


def top_cells(df: DataFrame, cell_order: int, n: int, order: int = 15, pix: str = "pix") -> DataFrame:
    """The ``n`` most crowded cells, ties by smaller id, with ``rank`` 1..n.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    small merge, so no full sort happens.
    """
    counts = cell_counts(df, cell_order, order, pix)
    top = counts.orderBy(F.col("n_sources").desc(), F.col("cell").asc()).limit(n)
    w = Window.orderBy(F.col("n_sources").desc(), F.col("cell").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cell", "n_sources")


def occupied_children(df: DataFrame, parent_order: int, order: int = 15, pix: str = "pix") -> DataFrame:
    """Per occupied parent the distinct occupied quadrants, ascending (at most four)."""
    s = split_cells(df, parent_order, order, pix)
    return s.groupBy("parent").agg(F.sort_array(F.collect_set("quadrant")).alias("quadrants"))


def child_histogram(
    df: DataFrame, parent_order: int, id_col: str | None = None, order: int = 15, pix: str = "pix"
) -> DataFrame:
    """Per occupied parent four quadrant counts (true sums) and, optionally, member ids."""
    s = split_cells(df, parent_order, order, pix)
    aggs = [
        F.array(*[F.count_if(F.col("quadrant") == q).cast("long") for q in range(4)]).alias("counts"),
    ]
    if id_col is not None:
        aggs.append(F.sort_array(F.collect_list(F.col(id_col))).alias("ids"))
    return s.groupBy("parent").agg(*aggs)


def classify_cells(df: DataFrame, parent_order: int, order: int = 15, pix: str = "pix") -> DataFrame:
    """Per occupied parent: ``n_children`` occupied quadrants, ``full`` and ``n_sources``.

    Occupied quadrants are folded into a 4-bit mask with ``bit_or``, an
    aggregate that merges partial results exactly across partitions.
    """
    s = split_cells(df, parent_order, order, pix)
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("quadrant").cast("int")))
    return (
        s.groupBy("parent")
        .agg(mask.alias("mask"), F.count(F.lit(1)).alias("n_sources"))
        .select(
            "parent",
            F.bit_count("mask").cast("int").alias("n_children"),
            (F.col("mask") == 15).alias("full"),
            "n_sources",
        )
    )


def label_rows_by_coverage(df: DataFrame, parent_order: int, order: int = 15, pix: str = "pix") -> DataFrame:
    """Each source row with ``parent`` and ``in_full_parent`` (all four quadrants occupied).

    The flag per parent is a map-side-combined aggregate, far smaller than
    the rows; rows meet it in an equi-join on ``parent``. Unlike a window over
    the parent, the join lets adaptive execution split a parent that holds a
    large share of all rows across several tasks.
    """
    flags = classify_cells(df, parent_order, order, pix).select(
        "parent", F.col("full").alias("in_full_parent")
    )
    return df.withColumn("parent", hp.ancestor(pix, order, parent_order)).join(flags, "parent")


def split_rows_by_coverage(
    df: DataFrame, parent_order: int, order: int = 15, pix: str = "pix"
) -> tuple[DataFrame, DataFrame]:
    """Source rows under full parents, and the rest, each with ``parent``."""
    rows = label_rows_by_coverage(df, parent_order, order, pix)
    return (
        rows.where(F.col("in_full_parent")).drop("in_full_parent"),
        rows.where(~F.col("in_full_parent")).drop("in_full_parent"),
    )


def density_map(
    left: DataFrame, right: DataFrame, cell_order: int, order: int = 15, pix: str = "pix",
    left_name: str = "n_deep", right_name: str = "n_ir",
) -> DataFrame:
    """Per cell occupied by either input: both counts (0 when absent) and left density per square degree."""
    a = cell_counts(left, cell_order, order, pix, left_name)
    b = cell_counts(right, cell_order, order, pix, right_name)
    area = hp.cell_area_sq_deg(cell_order)
    return (
        a.join(b, "cell", "full_outer")
        .fillna(0, [left_name, right_name])
        .withColumn("deep_per_sq_deg", F.col(left_name) / F.lit(area))
    )
