"""Catalogue jobs: indexing, cell re-keying, occupancy, ordering and sampling.

Each job reads the tables it needs from ``data_dir`` (one Parquet table per
name) and returns a DataFrame; nothing is collected. Jobs whose purpose
includes persisting a result write under the session's checkpoint folder and
return what they read back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.functions import healpix_sql as hsql
from skyspark.operators import cells, layout, neighbours
from skyspark.session import scratch_path
from skyspark.sources import catalogs as cat
from skyspark.sources import lines as ln
from skyspark.sources import writers

ORDER = 15
# The region used by the regional queries: the cell holding RA 150.1, Dec 2.2.
REGION_RA, REGION_DEC = 150.1, 2.2


def indexed_deep(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct usable optical sources with ``phi, theta, pix`` at order 15."""
    return cat.indexed(cat.deep_positions(spark, data_dir, extra), ORDER)


def indexed_ir(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct usable near-infrared sources with ``phi, theta, pix`` at order 15."""
    return cat.indexed(cat.ir_positions(spark, data_dir, extra), ORDER)


def index_deep_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optical sources with spherical coordinates and their order-15 cell."""
    return indexed_deep(spark, data_dir).select("obj_id", "phi", "theta", "pix")


def index_ir_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-infrared sources with spherical coordinates and their order-15 cell."""
    return indexed_ir(spark, data_dir).select("src_id", "phi", "theta", "pix")


def coarsen_cells(spark: SparkSession, data_dir: str, to_order: int = 10) -> DataFrame:
    """Each optical source re-keyed to its ancestor cell at ``to_order``."""
    return cells.coarsen(indexed_deep(spark, data_dir), to_order, ORDER).select("obj_id", "pix", "cell")


def split_cells(spark: SparkSession, data_dir: str, parent_order: int = 14) -> DataFrame:
    """Each optical source as (parent cell, quadrant digit below it)."""
    return cells.split_cells(indexed_deep(spark, data_dir), parent_order, ORDER).select("obj_id", "parent", "quadrant")


def cell_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ancestors at orders 0, 5, 10 of each optical source and their folder-style path."""
    return cells.cell_paths(indexed_deep(spark, data_dir), (0, 5, 10), ORDER).select(
        "obj_id", "pix", "c0", "c5", "c10", "path"
    )


def select_cell(spark: SparkSession, data_dir: str, cell_order: int = 8) -> DataFrame:
    """Optical sources inside the order-8 cell holding the region position.

    A coarse box around the position (four cell widths) reaches the Parquet
    scan; only the rows inside it are indexed and tested against the cell's
    id range. ``observe`` counts the indexed candidates and keeps the exact
    range test from being inlined into the index projections.
    """
    cell = hp.pix_of_point(REGION_RA, REGION_DEC, cell_order)
    width_deg = math.degrees(math.sqrt(4.0 * math.pi / hp.n_cells(cell_order)))
    raw = cat.read_table(spark, data_dir, "deep_sources").where(
        cat.near_point(REGION_RA, REGION_DEC, 4.0 * width_deg)
    )
    candidates = cat.indexed(cat.positions(raw, "obj_id"), ORDER).observe(
        "select_cell_candidates", F.count(F.lit(1)).alias("n_candidates")
    )
    return cells.select_cell(candidates, cell, cell_order, ORDER).select("obj_id", "ra", "dec", "pix")


def dedupe_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (pix, phi, theta) entries of the indexed text with their copy counts."""
    parsed = ln.parse_indexed_all_lines(cat.read_table(spark, data_dir, "cell_lines"))
    return cells.count_entries(parsed, ["pix", "phi", "theta"])


def one_per_cell(spark: SparkSession, data_dir: str, cell_order: int = 12) -> DataFrame:
    """The smallest-id optical source of each occupied order-12 cell."""
    return cells.one_per_cell(indexed_deep(spark, data_dir), cell_order, "obj_id", ORDER)


def count_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct occupied cells of the optical catalogue at orders 0..15."""
    out = cells.count_cells(indexed_deep(spark, data_dir), range(0, ORDER + 1), ORDER)
    return out.select(F.col("cell_order").cast("int"), "n_cells")


def dense_cells(spark: SparkSession, data_dir: str, cell_order: int = 12, more_than: int = 3) -> DataFrame:
    """Order-12 cells with more than three optical sources, with member ids."""
    return cells.dense_cells(indexed_deep(spark, data_dir), cell_order, more_than, "obj_id", ORDER)


def top_dense_cells(spark: SparkSession, data_dir: str, cell_order: int = 10, n: int = 20) -> DataFrame:
    """The 20 most crowded order-10 cells, ranked."""
    return cells.top_cells(indexed_deep(spark, data_dir), cell_order, n, ORDER)


def cell_density_map(spark: SparkSession, data_dir: str, cell_order: int = 8) -> DataFrame:
    """Per occupied order-8 cell: counts of both catalogues and optical density."""
    return cells.density_map(
        indexed_deep(spark, data_dir), indexed_ir(spark, data_dir), cell_order, ORDER
    ).select("cell", "n_deep", "n_ir", "deep_per_sq_deg")


def sort_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indexed near-infrared catalogue in cell order."""
    return layout.sort_by_cell(indexed_ir(spark, data_dir), "src_id").select("src_id", "pix", "phi", "theta")


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five indexed optical sources in cell order."""
    return layout.preview(indexed_deep(spark, data_dir), n, "obj_id").select("obj_id", "pix", "phi", "theta")


def sample_sources(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A reproducible sample of ten optical sources without replacement."""
    return layout.sample(cat.deep_positions(spark, data_dir), n, seed, "obj_id").select("obj_id", "ra", "dec")


def deep_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey field: object counts by normalised type, mean r magnitude, epoch range."""
    deep = (
        cat.read_table(spark, data_dir, "deep_sources")
        .select("obj_id", "field_id", "obj_type", "mag_r", "obs_time")
        .dropDuplicates(["obj_id"])
        .withColumn("t", cat.normalise_type(F.col("obj_type")))
    )
    per_field = deep.groupBy("field_id").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_if(F.col("t") == "STAR").alias("n_star"),
        F.count_if(F.col("t") == "GALAXY").alias("n_galaxy"),
        F.count_if(F.col("t") == "QSO").alias("n_qso"),
        F.avg(F.col("mag_r").cast("double")).alias("mean_mag_r"),
        F.min("obs_time").alias("first_obs"),
        F.max("obs_time").alias("last_obs"),
    )
    names = cat.read_table(spark, data_dir, "sky_fields").select("field_id", "field_name")
    return per_field.join(names, "field_id", "left").select(
        "field_id", "field_name", "n_objects", "n_star", "n_galaxy", "n_qso", "mean_mag_r", "first_obs", "last_obs"
    )


def approx_count_cells(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct occupied order-15 cells, and the exact usable row count.

    No de-duplication is needed: repeated rows share a cell.
    """
    rows = cat.indexed(
        cat.read_table(spark, data_dir, "deep_sources").select("ra", "dec").where(cat.usable_position()), ORDER
    )
    return rows.agg(
        F.approx_count_distinct("pix", rsd).cast("double").alias("n_cells_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_density_quantiles(spark: SparkSession, data_dir: str, cell_order: int = 10) -> DataFrame:
    """Approximate 50/90/99% quantiles of sources per occupied order-10 cell."""
    qs = [0.5, 0.9, 0.99]
    counts = cells.cell_counts(indexed_deep(spark, data_dir), cell_order, ORDER)
    agg = counts.agg(
        F.percentile_approx("n_sources", qs, 10000).alias("v"), F.count(F.lit(1)).alias("n_cells")
    )
    return agg.select(
        F.posexplode("v").alias("i", "value"), "n_cells"
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"),
        "n_cells",
    )


def approx_cells_per_field(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per field: estimated distinct order-15 cells and exact distinct objects.

    Repeated rows of an object are copies with one cell, so de-duplicating by
    object first leaves the cell estimate unchanged and turns the exact
    distinct count into a plain count.
    """
    rows = cat.indexed(cat.deep_positions(spark, data_dir, extra=("field_id",)), ORDER)
    return rows.groupBy("field_id").agg(
        F.approx_count_distinct("pix", rsd).cast("double").alias("n_cells_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def occupied_children(spark: SparkSession, data_dir: str, parent_order: int = 14) -> DataFrame:
    """Distinct occupied quadrants of each occupied order-14 cell."""
    return cells.occupied_children(indexed_deep(spark, data_dir), parent_order, ORDER)


def child_histogram(spark: SparkSession, data_dir: str, parent_order: int = 14) -> DataFrame:
    """Per occupied order-14 cell: source counts per quadrant and member ids."""
    return cells.child_histogram(indexed_deep(spark, data_dir), parent_order, "obj_id", ORDER)


def classify_cells(spark: SparkSession, data_dir: str, parent_order: int = 14) -> DataFrame:
    """Each occupied order-14 cell marked full (four occupied children) or partial."""
    return cells.classify_cells(indexed_deep(spark, data_dir), parent_order, ORDER)


def split_rows_by_coverage(spark: SparkSession, data_dir: str, parent_order: int = 14) -> DataFrame:
    """Optical rows split by whether their order-14 parent is full.

    One pass writes the two row sets as two folders of one table
    (``in_full_parent=true`` and ``in_full_parent=false``); the result is both
    read back.
    """
    cols = ["obj_id", "ra", "dec", "parent"]
    both = cells.label_rows_by_coverage(indexed_deep(spark, data_dir), parent_order, ORDER).select(
        *cols, "in_full_parent"
    )
    root = scratch_path(spark, "split_rows_by_coverage")
    writers.write_partitioned(both, root, "in_full_parent")
    return writers.read_partitioned(spark, root, "in_full_parent", cast="boolean").select(*cols, "in_full_parent")


def neighbour_density(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """How crowded the sky is around each optical source, from the distance to its fifth nearest neighbour.

    The density, in sources per square degree, is null where that distance is 0.
    """
    near = neighbours.kth_neighbour(cat.deep_positions(spark, data_dir), "obj_id", k)
    dist = F.degrees("dist")
    return near.select("obj_id", dist.alias("dist_deg"), F.when(dist > 0, k / (math.pi * dist * dist)).alias("density"))


def write_sky_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned optical catalogue laid out as a folder per order-0 cell and a part per order-5 cell.

    The whole tree is read back.
    """
    src = indexed_deep(spark, data_dir).select("obj_id", "ra", "dec", "phi", "theta", "pix")
    root = scratch_path(spark, "write_sky_tree")
    writers.write_sky_tree(src, root, (0, 5), mode="overwrite", tiebreak="obj_id")
    return writers.read_sky_tree(spark, root, (0, 5)).select(
        "obj_id", "ra", "dec", "phi", "theta", "pix", "c0", "c5"
    )


def read_sky_region(spark: SparkSession, data_dir: str, region_order: int = 5) -> DataFrame:
    """Sources of the order-5 region holding the region position, read from the sky tree only.

    The tree is written first; the read lists and opens only that region's folder.
    """
    src = indexed_deep(spark, data_dir).select("obj_id", "ra", "dec", "phi", "theta", "pix")
    root = scratch_path(spark, "read_sky_region")
    writers.write_sky_tree(src, root, (0, region_order), mode="overwrite", tiebreak="obj_id")
    cell = hp.pix_of_point(REGION_RA, REGION_DEC, region_order)
    return writers.read_sky_region(spark, root, cell, region_order, (0, region_order)).select(
        "obj_id", "ra", "dec", "pix"
    )


def partition_by_sky(spark: SparkSession, data_dir: str, n: int = 64) -> DataFrame:
    """The optical catalogue redistributed so that each order-5 cell sits in one of 64 partitions."""
    return layout.partition_by_sky(indexed_deep(spark, data_dir), n, 5, ORDER).select(
        "obj_id", "pix", "c5", F.col("partition").cast("int")
    )


def partition_profile(spark: SparkSession, data_dir: str, n: int = 64) -> DataFrame:
    """Rows, cell range and distinct order-5 cells in each partition of the sky partitioning."""
    return layout.partition_profile(layout.partition_by_sky(indexed_deep(spark, data_dir), n, 5, ORDER), "c5")


# ---- reference SQL (DuckDB, tables as views under their names) --------------------

_D, _DL = hsql.indexed_sources("deep_sources", "obj_id", name="d")
_I, _IL = hsql.indexed_sources("ir_sources", "src_id", name="i")
_WS = r"'^[\s\pZ]+|[\s\pZ]+$'"

INDEX_DEEP_SOURCES_SQL = f"WITH {_D} SELECT obj_id, phi, theta, pix FROM {_DL}"
INDEX_IR_SOURCES_SQL = f"WITH {_I} SELECT src_id, phi, theta, pix FROM {_IL}"
COARSEN_CELLS_SQL = f"WITH {_D} SELECT obj_id, pix, pix >> 10 AS cell FROM {_DL}"
SPLIT_CELLS_SQL = f"WITH {_D} SELECT obj_id, pix >> 2 AS parent, CAST(pix & 3 AS TINYINT) AS quadrant FROM {_DL}"
CELL_PATHS_SQL = f"""WITH {_D} SELECT obj_id, pix, pix >> 30 AS c0, pix >> 20 AS c5, pix >> 10 AS c10,
    CAST(pix >> 30 AS VARCHAR) || '/' || CAST(pix >> 20 AS VARCHAR) || '/' || CAST(pix >> 10 AS VARCHAR) AS path
    FROM {_DL}"""
SELECT_CELL_SQL = f"""WITH {_D} SELECT obj_id, ra, dec, pix FROM {_DL}
    WHERE pix >> 14 = {hp.pix_of_point(REGION_RA, REGION_DEC, 8)}"""
ONE_PER_CELL_SQL = f"""WITH {_D} SELECT pix >> 6 AS cell, min(obj_id) AS obj_id, arg_min(ra, obj_id) AS ra,
    arg_min(dec, obj_id) AS dec, count(*) AS n_sources FROM {_DL} GROUP BY 1"""
COUNT_CELLS_SQL = f"""WITH {_D} SELECT CAST(k AS INTEGER) AS cell_order, count(DISTINCT pix >> (2 * (15 - k))) AS n_cells
    FROM {_DL}, range(0, 16) AS t(k) GROUP BY k"""
DENSE_CELLS_SQL = f"""WITH {_D} SELECT pix >> 6 AS cell, count(*) AS n_sources, list_sort(list(obj_id)) AS obj_ids
    FROM {_DL} GROUP BY 1 HAVING count(*) > 3"""
TOP_DENSE_CELLS_SQL = f"""WITH {_D}, c AS (SELECT pix >> 10 AS cell, count(*) AS n_sources FROM {_DL} GROUP BY 1)
    SELECT CAST(row_number() OVER (ORDER BY n_sources DESC, cell) AS INTEGER) AS rank, cell, n_sources
    FROM c ORDER BY n_sources DESC, cell LIMIT 20"""
CELL_DENSITY_MAP_SQL = f"""WITH {_D}, {_I},
    a AS (SELECT pix >> 14 AS cell, count(*) AS n_deep FROM {_DL} GROUP BY 1),
    b AS (SELECT pix >> 14 AS cell, count(*) AS n_ir FROM {_IL} GROUP BY 1)
    SELECT coalesce(a.cell, b.cell) AS cell, coalesce(n_deep, 0) AS n_deep, coalesce(n_ir, 0) AS n_ir,
    coalesce(n_deep, 0) / (41252.96124941928 / (12 * 65536)) AS deep_per_sq_deg
    FROM a FULL OUTER JOIN b ON a.cell = b.cell"""
SORT_BY_CELL_SQL = f"WITH {_I} SELECT src_id, pix, phi, theta FROM {_IL} ORDER BY pix, src_id"
PREVIEW_SQL = f"WITH {_D} SELECT obj_id, pix, phi, theta FROM {_DL} ORDER BY pix, obj_id LIMIT 5"
DEEP_FIELD_SUMMARY_SQL = f"""WITH d AS (
      SELECT DISTINCT obj_id, field_id, upper(regexp_replace(obj_type, {_WS}, '', 'g')) AS t, mag_r, obs_time
      FROM deep_sources),
    g AS (SELECT field_id, count(*) AS n_objects, count(*) FILTER (WHERE t = 'STAR') AS n_star,
      count(*) FILTER (WHERE t = 'GALAXY') AS n_galaxy, count(*) FILTER (WHERE t = 'QSO') AS n_qso,
      avg(mag_r) AS mean_mag_r, min(obs_time) AS first_obs, max(obs_time) AS last_obs FROM d GROUP BY field_id)
    SELECT g.field_id, f.field_name, n_objects, n_star, n_galaxy, n_qso, mean_mag_r, first_obs, last_obs
    FROM g LEFT JOIN sky_fields f ON f.field_id = g.field_id"""
OCCUPIED_CHILDREN_SQL = f"""WITH {_D} SELECT pix >> 2 AS parent,
    list_sort(list(DISTINCT CAST(pix & 3 AS TINYINT))) AS quadrants FROM {_DL} GROUP BY 1"""
CHILD_HISTOGRAM_SQL = f"""WITH {_D} SELECT pix >> 2 AS parent,
    [count(*) FILTER (WHERE pix & 3 = 0), count(*) FILTER (WHERE pix & 3 = 1),
     count(*) FILTER (WHERE pix & 3 = 2), count(*) FILTER (WHERE pix & 3 = 3)] AS counts,
    list_sort(list(obj_id)) AS ids FROM {_DL} GROUP BY 1"""
CLASSIFY_CELLS_SQL = f"""WITH {_D} SELECT pix >> 2 AS parent, CAST(count(DISTINCT pix & 3) AS INTEGER) AS n_children,
    count(DISTINCT pix & 3) = 4 AS full, count(*) AS n_sources FROM {_DL} GROUP BY 1"""
SPLIT_ROWS_BY_COVERAGE_SQL = f"""WITH {_D}, p AS (SELECT pix >> 2 AS parent, count(DISTINCT pix & 3) = 4 AS full
      FROM {_DL} GROUP BY 1)
    SELECT obj_id, ra, dec, s.pix >> 2 AS parent, p.full AS in_full_parent FROM {_DL} s JOIN p ON p.parent = s.pix >> 2"""
