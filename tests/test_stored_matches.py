"""Stored catalogues match without a shuffle, and stored matches follow corrections."""

from __future__ import annotations

import math

import pytest

from skyspark.operators import match as m
from skyspark.plans import feed_jobs, match_jobs
from skyspark.plans import upkeep_jobs as up
from skyspark.sources import catalogs as cat
from skyspark.sources.bucketed import store_bucketed
from skyspark.sources.region_table import RegionTable


def all_pairs(spark, folder: str, objects) -> dict[tuple, float]:
    pairs = m.match_sources(cat.ir_positions(spark, folder), objects.select("obj_id", "ra", "dec"), m.LEGACY_RADIUS, "src_id", "obj_id")
    return {(r.src_id, r.obj_id): r.sep for r in pairs.collect()}


def plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_stored_catalogues_match_without_a_shuffle(spark, sf0001):
    infrared, optical = up.stored_catalogues(spark, sf0001, m.LEGACY_RADIUS)
    exact = up.stored_pairs(infrared, optical.hint("merge"), m.LEGACY_RADIUS)
    assert "SortMergeJoin" in plan(exact) and "Exchange" not in plan(exact)
    assert {(r.src_id, r.obj_id) for r in exact.collect()} == {(r.src_id, r.obj_id) for r in match_jobs.match_exact(spark, sf0001).collect()}

    cells = [cat.indexed(t).select(i, "pix") for t, i in ((cat.ir_positions(spark, sf0001), "src_id"), (cat.deep_positions(spark, sf0001), "obj_id"))]
    left, right = (store_bucketed(t, "test_cells", "pix", 8) for t in cells)
    same_cell = m.same_cell_pairs(left, right.hint("merge"))
    assert "Exchange" not in plan(same_cell)
    assert {(r.src_id, r.obj_id) for r in same_cell.collect()} == {(r.src_id, r.obj_id) for r in m.same_cell_pairs(*cells).collect()}


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_refreshed_matches(spark, data, request):
    folder = request.getfixturevalue(data)
    old_objects, new_objects = feed_jobs.base_catalogue(spark, folder), feed_jobs.merged_catalogue(spark, folder)[0]
    places = [{r.obj_id: (r.ra, r.dec) for r in t.select("obj_id", "ra", "dec").collect()} for t in (old_objects, new_objects)]
    old, new = all_pairs(spark, folder, old_objects), all_pairs(spark, folder, new_objects)
    expected = {k: (old.get(k), new.get(k)) for k in old.keys() | new.keys() if places[0].get(k[1]) != places[1].get(k[1])}

    infrared, optical = up.stored_catalogues(spark, folder, m.LEGACY_RADIUS)
    matches = RegionTable(up.stored_pairs(infrared, optical, m.LEGACY_RADIUS), "test_matches", ["region"], ["obj_id", "src_id"])
    changes = up.changed_objects(optical, cat.read_table(spark, folder, "deep_updates")).checkpoint()
    got = {(r.src_id, r.obj_id): (r.sep_before, r.sep_after) for r in up.correct_matches(matches, infrared, changes, m.LEGACY_RADIUS).collect()}
    assert expected and got.keys() == expected.keys()
    assert all((a is None) == (b is None) and math.isclose(a or 0, b or 0, abs_tol=1e-12) for k in got for a, b in zip(got[k], expected[k], strict=True))
    assert sorted((r.src_id, r.obj_id) for r in matches.read().collect()) == sorted(new)


def test_matches_may_begin_and_end_empty(spark):
    radius = m.LEGACY_RADIUS
    infrared = m.grid_probe(spark.createDataFrame([(1, 10.0, 5.0)], "src_id long, ir_ra double, ir_dec double"), "ir_ra", "ir_dec", radius, "cube")
    homes = m.grid_home(cat.indexed(spark.createDataFrame([(7, 200.0, 5.0)], "obj_id long, ra double, dec double")), "ra", "dec", radius, "cube")
    matches = RegionTable(up.stored_pairs(infrared, homes, radius), "test_matches", ["region"], ["obj_id", "src_id"])
    assert matches.read().count() == 0

    def correct(kind: str, at: str) -> list[tuple]:
        update = spark.sql(f"select 7L obj_id, 1L update_id, '{kind}' op, 10d ra, 5d dec, 1f mag_r, '' obj_type, 1 release, now() updated_at")
        catalogue = cat.indexed(spark.sql(f"select 7L obj_id, {at} ra, 5d dec")).select("obj_id", "ra", "dec", "pix")
        return [tuple(r) for r in up.correct_matches(matches, infrared, up.changed_objects(catalogue, update), radius).collect()]

    assert correct("upsert", "200d") == [(1, 7, None, 0.0)] and matches.read().count() == 1
    assert correct("upsert", "10d") == [] and matches.read().count() == 1
    assert correct("delete", "10d") == [(1, 7, 0.0, None)] and matches.read().count() == 0


def test_regions_are_stored_in_few_files(spark):
    rows = spark.range(4000).selectExpr("id as obj_id", "id % 100 as region")
    table = RegionTable(rows, "test_regions", ["region"], ["obj_id"])
    assert table.read().count() == 4000
    assert len(table.read().inputFiles()) <= 100 + int(spark.conf.get("spark.sql.shuffle.partitions"))
