"""Jobs that store the optical catalogue by sky region and keep what is stored up to date.

Corrections change few regions. Each job finds those that they touch, works out
their new contents, and leaves the files of all others as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.operators import footprint as fpm
from skyspark.operators import match as m
from skyspark.operators import regions as rg
from skyspark.operators import updates as upd
from skyspark.plans.catalog_jobs import ORDER, indexed_deep
from skyspark.plans.footprint_jobs import LEAF_ORDER
from skyspark.session import ensure_checkpoint_dir
from skyspark.sources import catalogs as cat
from skyspark.sources.bucketed import store_bucketed
from skyspark.sources.region_table import RegionTable

TREE_ORDERS = (0, 5)
FOOTPRINT_REGION_ORDER = 3
MATCH_REGION_ORDER = 3
MAX_SOURCES = 1000


def balance_sky_regions(spark: SparkSession, data_dir: str, max_sources: int = MAX_SOURCES) -> DataFrame:
    """The optical catalogue stored in regions of at most ``max_sources`` sources: each region with its size.

    A region is the coarsest cell that holds no more, or a finest cell that does. For a large catalogue choose
    ``max_sources`` so that a region fills a file.
    """
    table = balanced_table(indexed_deep(spark, data_dir).select("obj_id", "ra", "dec", "pix"), max_sources)
    sizes = table.read().groupBy("cell_order", "region").agg(F.count("*").alias("n_sources"))
    return sizes.select(F.col("cell_order").cast("int"), F.col("region").alias("pix"), "n_sources")


def balanced_table(sources: DataFrame, max_sources: int) -> RegionTable:
    """Indexed sources (``obj_id``, ``pix``) in a folder per region."""
    ensure_checkpoint_dir(sources.sparkSession)
    orders = rg.region_orders(sources, max_sources, ORDER).select("pix", "cell_order")
    placed = sources.join(orders, "pix").withColumn("region", rg.region_of("pix", ORDER))
    return RegionTable(placed, "balanced_regions", ["cell_order", "region"], ["pix", "obj_id"])


def changed_objects(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Objects that the corrections add, move or remove: ``obj_id, ra, dec, pix`` and the same as ``old_*``.

    ``catalogue`` has ``obj_id, ra, dec, pix``. The new position of a removed object is null, and so is the old one of a new object.
    """
    valid, _ = upd.split_updates(updates)
    latest = upd.latest_updates(valid).select("obj_id", "kind", hp.wrap_ra(F.coalesce("ra", F.lit(0.0))).alias("ra"), F.coalesce("dec", F.lit(0.0)).alias("dec"))
    placed = hp.with_radec_pix(latest, order=ORDER)
    new = placed.select("obj_id", *(F.when(F.col("kind") == "upsert", F.col(c)).alias(c) for c in ("ra", "dec", "pix")))
    old = catalogue.select("obj_id", *(F.col(c).alias(f"old_{c}") for c in ("ra", "dec", "pix")))
    return new.join(old, "obj_id", "left").where("not (ra <=> old_ra and dec <=> old_dec)")


def touched_cells(changes: DataFrame, order: int) -> list[int]:
    """The cells at a coarse order that changed objects lie in or come from."""
    cells = changes.select(F.explode(F.array("pix", "old_pix")).alias("pix")).where("pix is not null")
    return sorted(r[0] for r in cells.select(hp.ancestor("pix", ORDER, order)).distinct().collect())  # at most all cells of that order


def refresh_sky_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue stored by sky region, corrected in place: each region's size before and after, and whether it changed."""
    ensure_checkpoint_dir(spark)
    by = [f"c{k}" for k in TREE_ORDERS]
    cells = {c: hp.ancestor("pix", ORDER, k) for c, k in zip(by, TREE_ORDERS, strict=True)}
    tree = RegionTable(indexed_deep(spark, data_dir).select("obj_id", "ra", "dec", "pix").withColumns(cells), "sky_tree", by, ["pix", "obj_id"])
    before = tree.read().groupBy("c5").agg(F.count("*").alias("n_before")).checkpoint()

    changes = changed_objects(tree.read(), cat.read_table(spark, data_dir, "deep_updates")).checkpoint()
    touched = touched_cells(changes, TREE_ORDERS[1])
    regions = [(c >> 2 * (TREE_ORDERS[1] - TREE_ORDERS[0]), c) for c in touched]
    kept = tree.read_regions(regions).join(changes, "obj_id", "left_anti")
    arrived = changes.where("pix is not null").select("obj_id", "ra", "dec", "pix").withColumns(cells)
    tree.replace(regions, kept.unionByName(arrived))

    after = tree.read().groupBy("c5").agg(F.count("*").alias("n_after"))
    both = before.join(after, "c5", "full_outer").fillna(0, ["n_before", "n_after"])
    return both.select("c5", "n_before", "n_after", F.col("c5").isin(touched).alias("changed"))


def _regional_footprint(leaves: DataFrame) -> DataFrame:
    """``region, cell_order, pix, n_sources``: the footprint of each region by itself."""
    cells = fpm.footprint_from_leaves(leaves.select("leaf", "n_sources"), LEAF_ORDER, FOOTPRINT_REGION_ORDER)
    return cells.withColumn("region", F.expr(f"shiftright(pix, int(2 * (cell_order - {FOOTPRINT_REGION_ORDER})))"))


def _whole_footprint(stored: DataFrame) -> DataFrame:
    """``cell_order, pix, n``: regions that are covered in full merge further; there are at most 768."""
    full = stored.where(F.col("cell_order") == FOOTPRINT_REGION_ORDER).select(F.col("pix").alias("leaf"), "n_sources")
    merged = fpm.footprint_from_leaves(full, FOOTPRINT_REGION_ORDER)
    finer = stored.where(F.col("cell_order") > FOOTPRINT_REGION_ORDER).select(F.col("cell_order").cast("int"), "pix", "n_sources")
    return finer.union(merged).withColumnRenamed("n_sources", "n")


def refresh_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored optical footprint brought up to date with the corrections: every cell that changes.

    Object counts of the leaf cells are stored with it. Only regions that a change
    touches are worked out again; above them, whole regions merge or split.
    """
    ensure_checkpoint_dir(spark)
    sources = indexed_deep(spark, data_dir).select("obj_id", "ra", "dec", "pix")
    region = hp.ancestor("leaf", LEAF_ORDER, FOOTPRINT_REGION_ORDER)
    leaves = RegionTable(fpm.leaf_counts(sources, LEAF_ORDER, ORDER).withColumn("region", region), "footprint_leaves", ["region"], ["leaf"])
    cells = RegionTable(_regional_footprint(leaves.read()), "footprint_cells", ["region"], ["pix", "cell_order"])
    before = _whole_footprint(cells.read()).withColumnRenamed("n", "n_before").checkpoint()

    changes = changed_objects(sources, cat.read_table(spark, data_dir, "deep_updates")).checkpoint()
    regions = [(c,) for c in touched_cells(changes, FOOTPRINT_REGION_ORDER)]
    steps = changes.select(F.expr("inline(array(struct(pix, 1L as n_sources), struct(old_pix as pix, -1L as n_sources)))")).where("pix is not null")
    moved = steps.select(hp.ancestor("pix", ORDER, LEAF_ORDER).alias("leaf"), "n_sources")
    counted = leaves.read_regions(regions).select("leaf", "n_sources").union(moved).groupBy("leaf").agg(F.sum("n_sources").alias("n_sources"))
    leaves.replace(regions, counted.where("n_sources > 0").withColumn("region", region))
    cells.replace(regions, _regional_footprint(leaves.read_regions(regions)))

    after = _whole_footprint(cells.read()).withColumnRenamed("n", "n_after")
    return before.join(after, ["cell_order", "pix"], "full_outer").where("not (n_before <=> n_after)").select("cell_order", "pix", "n_before", "n_after")


def stored_catalogues(spark: SparkSession, data_dir: str, radius: float) -> tuple[DataFrame, DataFrame]:
    """The near-infrared and the optical catalogue, indexed and stored so that they match within ``radius`` without a shuffle.

    Both are bucketed by the cubes of the exact match: optical sources by their own, near-infrared ones by all that their search ball touches.
    """
    infrared = cat.ir_positions(spark, data_dir).select("src_id", F.col("ra").alias("ir_ra"), F.col("dec").alias("ir_dec"))
    optical = indexed_deep(spark, data_dir).select("obj_id", "ra", "dec", "pix")
    probes = store_bucketed(m.grid_probe(infrared, "ir_ra", "ir_dec", radius, "cube"), "ir_catalogue", "cube")
    return probes, store_bucketed(m.grid_home(optical, "ra", "dec", radius, "cube"), "deep_catalogue", "cube")


def stored_pairs(probes: DataFrame, homes: DataFrame, radius: float) -> DataFrame:
    """``src_id, obj_id, sep, region``: all pairs closer than ``radius``, filed by the region of the optical source."""
    pairs = m.pairs_by_cube(probes, homes, radius, ("ir_ra", "ir_dec"), ("ra", "dec"), key="cube")
    return pairs.select("src_id", "obj_id", "sep", hp.ancestor("pix", ORDER, MATCH_REGION_ORDER).alias("region"))


def correct_matches(matches: RegionTable, infrared: DataFrame, changes: DataFrame, radius: float) -> DataFrame:
    """Bring stored matches in line with changed objects: every pair of such an object that matches before or after.

    ``changes`` comes from ``changed_objects``. Only regions that the objects lie in or come from are rewritten.
    """
    regions = [(c,) for c in touched_cells(changes, MATCH_REGION_ORDER)]
    stored, ids = matches.read_regions(regions), changes.select("obj_id")
    lost = stored.join(ids, "obj_id").select("src_id", "obj_id", F.col("sep").alias("sep_before")).checkpoint()
    moved = m.grid_home(changes.where("pix is not null").select("obj_id", "ra", "dec", "pix"), "ra", "dec", radius, "cube")
    found = stored_pairs(infrared, moved, radius).checkpoint()
    matches.replace(regions, stored.join(ids, "obj_id", "left_anti").unionByName(found))
    return lost.join(found.select("src_id", "obj_id", F.col("sep").alias("sep_after")), ["src_id", "obj_id"], "full_outer")


def refresh_matches(spark: SparkSession, data_dir: str, radius: float = m.LEGACY_RADIUS) -> DataFrame:
    """The stored matches of both catalogues brought up to date with the corrections: every pair that is found, lost or changed.

    Objects without a correction are not matched again.
    """
    ensure_checkpoint_dir(spark)
    infrared, optical = stored_catalogues(spark, data_dir, radius)
    matches = RegionTable(stored_pairs(infrared, optical.hint("merge"), radius), "matches", ["region"], ["obj_id", "src_id"])
    changes = changed_objects(optical, cat.read_table(spark, data_dir, "deep_updates")).checkpoint()
    return correct_matches(matches, infrared, changes, radius)
