"""Stored regions and footprints under corrections, regions of bounded size, and line files read in parts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.operators import cells, footprint, regions
from skyspark.plans import catalog_jobs, feed_jobs, upkeep_jobs
from skyspark.sources.region_table import RegionTable


def files_below(root: str) -> dict[str, float]:
    found = [os.path.join(d, f) for d, _, names in os.walk(root.removeprefix("file:")) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_only_replaced_regions_are_written(spark):
    rows = spark.range(400).selectExpr("id as pix", "id div 100 as top", "id div 10 as region")
    table = RegionTable(rows, "test_regions", ["top", "region"], ["pix"])
    before = files_below(table.root)
    new = table.read_regions([(0, 3), (1, 12), (2, 25)]).where("region = 3 and pix < 35")
    table.replace([(0, 3), (1, 12), (2, 25)], new.union(spark.createDataFrame([(251, 2, 25)], "pix long, top long, region long").select(*new.columns)))
    after = files_below(table.root)
    assert {f.split("/region=")[1].split("/")[0] for f in before.keys() ^ after.keys()} == {"3", "12", "25"}
    assert all(before[f] == after[f] for f in before.keys() & after.keys())
    expected = {p for p in range(400) if p // 10 not in (3, 12, 25)} | {30, 31, 32, 33, 34, 251}
    assert sorted(r.pix for r in table.read().collect()) == sorted(expected)


def corrected(spark, folder: str):
    merged, _ = feed_jobs.merged_catalogue(spark, folder)
    return hp.with_radec_pix(merged.select("obj_id", "ra", "dec"))


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_refreshed_tree_sizes(spark, data, request):
    folder = request.getfixturevalue(data)
    old = {r.obj_id: (r.ra, r.dec, r.pix >> 20) for r in catalog_jobs.indexed_deep(spark, folder).collect()}
    new = {r.obj_id: (r.ra, r.dec, r.pix >> 20) for r in corrected(spark, folder).collect()}
    changed = {x[2] for i in old.keys() | new.keys() if old.get(i) != new.get(i) for x in (old.get(i), new.get(i)) if x}
    n_old, n_new = (Counter(x[2] for x in side.values()) for side in (old, new))
    expected = {(c, n_old[c], n_new[c], c in changed) for c in n_old.keys() | n_new.keys()}
    assert {tuple(r) for r in upkeep_jobs.refresh_sky_tree(spark, folder).collect()} == expected


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_refreshed_footprint_equals_a_new_one(spark, data, request):
    folder = request.getfixturevalue(data)
    old, new = ({(r.cell_order, r.pix): r.n_sources for r in footprint.footprint(s, 10).collect()} for s in (catalog_jobs.indexed_deep(spark, folder), corrected(spark, folder)))
    expected = {(*k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {tuple(r) for r in upkeep_jobs.refresh_footprint(spark, folder).collect()} == expected


def test_regions_hold_no_more_than_allowed(spark):
    rng = random.Random(2)
    pix = [rng.randrange(12 << 30) for _ in range(300)] + [5 << 30 | rng.randrange(1 << 12) for _ in range(400)] + [77] * 60
    expected = Counter()
    counts = [Counter(p >> 2 * (15 - k) for p in pix) for k in range(16)]
    for p in pix:
        k = next((k for k in range(15) if counts[k][p >> 2 * (15 - k)] <= 20), 15)
        expected[k, p >> 2 * (15 - k)] += 1
    found = regions.region_orders(spark.createDataFrame([(p,) for p in pix], "pix long"), 20)
    got = found.groupBy("cell_order", regions.region_of().alias("region")).agg(F.sum("n_sources")).collect()
    assert {(r[0], r[1]): r[2] for r in got} == expected


def test_one_region_is_read_alone(spark, sf0001):
    sources = catalog_jobs.indexed_deep(spark, sf0001).select("obj_id", "pix")
    table = upkeep_jobs.balanced_table(sources, 50)
    sizes = {(r.cell_order, r.region): r["count"] for r in table.read().groupBy("cell_order", "region").count().collect()}
    assert sum(sizes.values()) == sources.count() and max(sizes.values()) <= 50
    one = max(sizes, key=sizes.get)
    part = table.read_regions([one])
    assert part.count() == sizes[one]
    assert {f.split("region=")[1].split("/")[0] for f in part.inputFiles()} >= {str(one[1])}


def test_cells_are_counted_at_every_order(spark):
    rng = random.Random(4)
    pix = [rng.randrange(12 << 30) for _ in range(200)] + [3 << 28 | rng.randrange(1 << 10) for _ in range(900)]
    got = {r.cell_order: r.n_cells for r in cells.count_cells(spark.createDataFrame([(p,) for p in pix], "pix long"), range(16)).collect()}
    assert got == {k: len({p >> 2 * (15 - k) for p in pix}) for k in range(16)}
