"""Footprint jobs: coverage of the sky at mixed orders, and its comparisons."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.functions import healpix_sql as hsql
from skyspark.operators import cells
from skyspark.operators import footprint as fpm
from skyspark.operators import match as m
from skyspark.plans.catalog_jobs import ORDER, indexed_deep, indexed_ir
from skyspark.session import scratch_path
from skyspark.sources import catalogs as cat
from skyspark.sources import lines as ln
from skyspark.sources import writers

LEAF_ORDER = 10
MIN_ORDER = 0


def deep_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprint of the optical catalogue: ``cell_order, pix, n_sources``."""
    return fpm.footprint(indexed_deep(spark, data_dir), LEAF_ORDER, MIN_ORDER, ORDER)


def footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optical footprint, written partitioned by order (top survivors included) and read back."""
    root = scratch_path(spark, "footprint")
    writers.write_partitioned(deep_footprint(spark, data_dir), root, "cell_order")
    return writers.read_partitioned(spark, root, "cell_order").select("cell_order", "pix", "n_sources")


def footprint_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level, partially covered parent groups with quadrant counts, plus top survivors."""
    return fpm.footprint_grouped(indexed_deep(spark, data_dir), LEAF_ORDER, MIN_ORDER, ORDER)


def assign_footprint_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each optical source with the footprint cell that represents it."""
    out = fpm.assign_footprint_level(indexed_deep(spark, data_dir), LEAF_ORDER, MIN_ORDER, ORDER)
    return out.select("obj_id", "ra", "dec", "cell_order", "cell")


def level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprint cells and sources per order."""
    return fpm.level_totals(deep_footprint(spark, data_dir))


def footprint_coverage_of_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey field, the cells in its cone and the share of them that each catalogue covers.

    Coarse cells near a field are found by a distance join; only their
    descendants are tested against the cone.
    """
    coarse = LEAF_ORDER // 2
    fields = cat.read_table(spark, data_dir, "sky_fields").select("field_id", "ra_center", "dec_center", "radius_deg")
    widest = fields.agg(F.max("radius_deg")).first()[0] or 0.0
    margin = 2.0 * math.sqrt(4.0 * math.pi / hp.n_cells(coarse))  # more than from a cell's centre to its corners
    centres = hp.with_center(spark.range(hp.n_cells(coarse)).withColumnRenamed("id", "near"), coarse, "near")
    near = m.exact_pairs(fields, centres, math.radians(widest) + margin, ("ra_center", "dec_center"), ("ra", "dec"))
    near = near.where(F.col("sep") <= F.radians("radius_deg") + margin).drop("ra", "dec")
    below = 4 ** (LEAF_ORDER - coarse)
    leaves = near.withColumn("pix", F.explode(F.sequence(F.col("near") * below, F.col("near") * below + (below - 1))))
    leaves = hp.with_center(leaves, LEAF_ORDER)
    cone = leaves.where(m.great_circle(F.col("ra_center"), F.col("dec_center"), F.col("ra"), F.col("dec")) <= F.radians("radius_deg"))
    cone = cone.select("field_id", "pix")
    for name, rows in (("deep", indexed_deep(spark, data_dir)), ("ir", indexed_ir(spark, data_dir))):
        covered = rows.select(hp.ancestor("pix", ORDER, LEAF_ORDER).alias("pix")).distinct().withColumn(name, F.lit(1))
        cone = cone.join(covered, "pix", "left")
    counts = cone.groupBy("field_id").agg(F.count("*").alias("n_cells"), F.count("deep").alias("deep"), F.count("ir").alias("ir"))
    shares = [(F.col(c) / F.col("n_cells")).alias(f"{c}_share") for c in ("deep", "ir")]
    return fields.select("field_id").join(counts, "field_id", "left").select("field_id", F.coalesce("n_cells", F.lit(0)).alias("n_cells"), *shares)


def footprint_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The optical footprint with the ids of the sources inside each cell.

    Member lists are gathered per footprint cell after the row-level
    assignment; a coarse cell of a dense catalogue yields a long list.
    """
    rows = fpm.assign_footprint_level(indexed_deep(spark, data_dir), LEAF_ORDER, MIN_ORDER, ORDER)
    return rows.groupBy("cell_order", F.col("cell").alias("pix")).agg(
        F.count(F.lit(1)).alias("n_sources"), F.sort_array(F.collect_list("obj_id")).alias("ids")
    )


def write_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the optical footprint partitioned by order and read it back."""
    root = scratch_path(spark, "write_footprint")
    fp = deep_footprint(spark, data_dir)
    writers.write_partitioned(fp, root, "cell_order", mode="overwrite")
    return writers.read_partitioned(spark, root, "cell_order").select("cell_order", "pix", "n_sources")


def footprint_from_indexed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed text to footprint, end to end.

    Parses the distinct well-formed lines, numbers the sources and saves them
    as a table with their ids, rolls their order-10 cells up, writes one folder per order (replacing earlier
    output), writes the per-level report of cells and sources next to it, and
    reads all levels back as one table.
    """
    good, _ = ln.parse_indexed_lines(cat.read_table(spark, data_dir, "cell_lines", ln.LINE_SCHEMA))
    root = scratch_path(spark, "footprint_from_indexed_lines")
    writers.write_table(cells.assign_ids(good, "id"), f"{root}/sources")
    fp = fpm.footprint(spark.read.parquet(f"{root}/sources"), LEAF_ORDER, MIN_ORDER, ORDER)
    writers.write_partitioned(fp, f"{root}/levels", "cell_order")
    levels = writers.read_partitioned(spark, f"{root}/levels", "cell_order").select("cell_order", "pix", "n_sources")
    writers.write_table(fpm.level_totals(levels), f"{root}/report")
    return levels


def indexed_lines_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order of the indexed-text footprint: cells emitted and the sources they hold.

    The per-level report of the end-to-end footprint program, read from the
    folders it writes.
    """
    return fpm.level_totals(footprint_from_indexed_lines(spark, data_dir))


def footprint_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month with observations: cells covered for the first time, cells and area covered so far."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("obs_time") / 86_400_000_000).cast("int"))  # UTC in any session
    month = F.trunc(day, "month")
    rows = indexed_deep(spark, data_dir, ("obs_time",)).select(hp.ancestor("pix", ORDER, LEAF_ORDER).alias("cell"), month.alias("month"))
    seen = rows.groupBy("cell", "month").agg(F.lit(1).alias("one"))
    first = seen.groupBy("cell").agg(F.min("month").alias("month")).groupBy("month").agg(F.count("*").alias("n_new"))
    months = seen.where("month is not null").select("month").distinct().join(first, "month", "left").fillna(0, ["n_new"])
    so_far = F.sum("n_new").over(Window.orderBy("month"))  # a row per month
    return months.select("month", "n_new", so_far.alias("n_covered"), (so_far * hp.cell_area_sq_deg(LEAF_ORDER)).alias("area_sq_deg"))


def footprint_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sky covered by both catalogues' footprints, as disjoint cells."""
    return fpm.overlap(indexed_deep(spark, data_dir), indexed_ir(spark, data_dir), LEAF_ORDER, MIN_ORDER, ORDER)


def footprint_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sky covered by the optical catalogue but not the near-infrared one, merged."""
    return fpm.difference(indexed_deep(spark, data_dir), indexed_ir(spark, data_dir), LEAF_ORDER, MIN_ORDER, ORDER)


def footprint_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied order-10 area of each catalogue and of both."""
    deep = fpm.distinct_leaves(indexed_deep(spark, data_dir), LEAF_ORDER, ORDER)
    ir = fpm.distinct_leaves(indexed_ir(spark, data_dir), LEAF_ORDER, ORDER)
    both = deep.join(ir, "leaf")
    parts = [
        fpm.area(leaves, LEAF_ORDER).select(F.lit(name).alias("catalog"), "n_cells", "area_sq_deg")
        for name, leaves in (("deep", deep), ("ir", ir), ("both", both))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---- reference SQL (DuckDB, tables as views under their names) --------------------


def _footprint_sql(leaves_sql: str, count: str) -> str:
    """CTEs ``lv`` (leaf, n), ``fc`` (full cells) and ``fp`` (the footprint) over leaves."""
    return f"""lv AS ({leaves_sql}),
    anc AS (SELECT k AS cell_order, leaf >> (2 * ({LEAF_ORDER} - k)) AS pix, n FROM lv, range({MIN_ORDER}, {LEAF_ORDER + 1}) AS t(k)),
    fc AS (SELECT cell_order, pix, count(*) AS occ, CAST(sum(n) AS BIGINT) AS n FROM anc GROUP BY 1, 2
           HAVING count(*) = CAST(pow(4, {LEAF_ORDER} - cell_order) AS BIGINT)),
    fp AS (SELECT CAST(cell_order AS INTEGER) AS cell_order, pix, n AS {count} FROM fc f
           WHERE f.cell_order = {MIN_ORDER}
              OR NOT EXISTS (SELECT 1 FROM fc p WHERE p.cell_order = f.cell_order - 1 AND p.pix = f.pix >> 2))"""


_D, _DL = hsql.indexed_sources("deep_sources", "obj_id", name="d")
_I, _IL = hsql.indexed_sources("ir_sources", "src_id", name="i")
_DEEP_FP = _footprint_sql(f"SELECT pix >> 10 AS leaf, count(*) AS n FROM {_DL} GROUP BY 1", "n_sources")

FOOTPRINT_SQL = f"WITH {_D}, {_DEEP_FP} SELECT cell_order, pix, n_sources FROM fp"
LEVEL_TOTALS_SQL = f"""WITH {_D}, {_DEEP_FP}
    SELECT cell_order, count(*) AS n_cells, CAST(sum(n_sources) AS BIGINT) AS n_sources FROM fp GROUP BY 1"""
ASSIGN_FOOTPRINT_LEVEL_SQL = f"""WITH {_D}, {_DEEP_FP}
    SELECT s.obj_id, s.ra, s.dec, fp.cell_order, fp.pix AS cell FROM {_DL} s
    JOIN fp ON fp.pix = (s.pix >> 10) >> (2 * ({LEAF_ORDER} - fp.cell_order))"""
FOOTPRINT_MEMBERS_SQL = f"""WITH {_D}, {_DEEP_FP}
    SELECT fp.cell_order, fp.pix, count(*) AS n_sources, list_sort(list(s.obj_id)) AS ids FROM {_DL} s
    JOIN fp ON fp.pix = (s.pix >> 10) >> (2 * ({LEAF_ORDER} - fp.cell_order)) GROUP BY 1, 2"""
FOOTPRINT_GROUPED_SQL = f"""WITH {_D}, {_DEEP_FP},
    ch AS (SELECT CAST(cell_order - 1 AS INTEGER) AS parent_order, pix >> 2 AS parent, pix & 3 AS q,
           CASE WHEN cell_order = {LEAF_ORDER} THEN n ELSE 1 END AS v, n FROM fc WHERE cell_order > {MIN_ORDER}),
    g AS (SELECT parent_order, parent,
          [CAST(sum(CASE WHEN q = 0 THEN v ELSE 0 END) AS BIGINT), CAST(sum(CASE WHEN q = 1 THEN v ELSE 0 END) AS BIGINT),
           CAST(sum(CASE WHEN q = 2 THEN v ELSE 0 END) AS BIGINT), CAST(sum(CASE WHEN q = 3 THEN v ELSE 0 END) AS BIGINT)] AS counts,
          CAST(sum(n) AS BIGINT) AS n_sources, count(*) AS k FROM ch GROUP BY 1, 2)
    SELECT parent_order, parent, counts, n_sources, k = 4 AS full FROM g WHERE k < 4 OR parent_order = {MIN_ORDER}"""
FOOTPRINT_AREA_SQL = f"""WITH {_D}, {_I},
    a AS (SELECT DISTINCT pix >> 10 AS leaf FROM {_DL}), b AS (SELECT DISTINCT pix >> 10 AS leaf FROM {_IL}),
    c AS (SELECT 'deep' AS catalog, count(*) AS n_cells FROM a UNION ALL SELECT 'ir', count(*) FROM b
          UNION ALL SELECT 'both', count(*) FROM a JOIN b USING (leaf))
    SELECT catalog, n_cells, n_cells * 41252.96124941928 / (12 * 1048576) AS area_sq_deg FROM c"""
FOOTPRINT_OVERLAP_SQL = f"""WITH {_D}, {_I}, {_footprint_sql(
    f"SELECT DISTINCT a.leaf, 1 AS n FROM (SELECT pix >> 10 AS leaf FROM {_DL}) a JOIN (SELECT pix >> 10 AS leaf FROM {_IL}) b ON a.leaf = b.leaf",
    "n_leaves")} SELECT cell_order, pix FROM fp"""
FOOTPRINT_DIFFERENCE_SQL = f"""WITH {_D}, {_I}, {_footprint_sql(
    f"SELECT DISTINCT pix >> 10 AS leaf, 1 AS n FROM {_DL} WHERE pix >> 10 NOT IN (SELECT pix >> 10 FROM {_IL})",
    "n_leaves")} SELECT cell_order, pix, n_leaves FROM fp"""
