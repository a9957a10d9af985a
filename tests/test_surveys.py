"""Lines of surveys with their own layouts, raw catalogue matching, the merged catalogue, footprint growth."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest

from skyspark.functions import healpix as hp
from skyspark.operators import match as m
from skyspark.plans import footprint_jobs, ingest_jobs, match_jobs
from skyspark.session import scratch_path
from skyspark.sources import catalogs as cat

LINES = "path string, line_no long, line string"


def test_each_survey_is_read_by_its_layout(spark, tmp_dir):
    layouts = [(1, "|", 0, 1), (2, "^", 2, 0), (3, None, 0, 1)]
    spark.createDataFrame(layouts, "survey_id long, separator string, ra_field int, dec_field int").write.parquet(f"{tmp_dir}/survey_layouts.parquet")
    rows = [("a", 1, "370.5| -4e1 |x\r", 1), ("a", 1, "370.5| -4e1 |x\r", 1), ("a", 2, "1,2", 1), ("b", 1, "12^zz^7", 2), ("b", 2, "95^zz^7", 2), ("c", 1, "1,2", 3), ("d", 1, "1,2", 9), ("d", 2, None, 1)]
    spark.createDataFrame(rows, f"{LINES}, survey_id long").write.parquet(f"{tmp_dir}/survey_lines.parquet")
    got = {(r.path, r.line_no): (r.survey_id, r.ra, r.dec) for r in ingest_jobs.ingest_survey_lines(spark, tmp_dir).collect()}
    assert got == {("a", 1): (1, 10.5, -40.0), ("b", 1): (2, 7.0, 12.0)}


def test_overlapping_raw_deliveries_are_matched(spark, tmp_dir):
    near = 1.0 / 3600.0 / 100.0
    tables = {
        "ir_lines": [("i", 1, "150.0,2.0,J"), ("i", 2, "junk"), ("i", 3, "10.0,2.0,J")],
        "ir_field_lines": [("f", 1, "200.0,-30.0,J")],
        "deep_lines": [("d", 1, f"k1,150.0,{2.0 + near}"), ("d", 2, f"k2,200.0,{-30.0 + near}"), ("d", 3, "k3,10.0,2.1")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_dir}/{name}.parquet")
    got = {(r.left_path, r.left_line_no, r.right_line_no): r.sep for r in match_jobs.match_raw_catalogs(spark, tmp_dir).collect()}
    assert set(got) == {("i", 1, 1), ("f", 1, 2)}
    assert got["i", 1, 1] == pytest.approx(math.radians(near), rel=1e-3)


def test_indexed_lines_give_the_expected_cells(spark, tmp_dir):
    # All four order-10 cells of one order-9 cell, and a single one elsewhere.
    full = [((4 * 77 + k) << 10) for k in range(4)]
    rows = [("a", k + 1, f"({pix},1.0,1.0)") for k, pix in enumerate([*full, full[0], 5 << 10])] + [("a", 9, "junk")]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_dir}/cell_lines.parquet")
    got = {(r.cell_order, r.pix, r.n_sources) for r in footprint_jobs.footprint_from_indexed_lines(spark, tmp_dir).collect()}
    assert got == {(9, 77, 5), (10, 5, 1)}
    parent = os.path.dirname(scratch_path(spark, "x")).removeprefix("file:")
    tables = [d for d in os.listdir(parent) if d.startswith("footprint_from_indexed_lines")]
    newest = max(tables, key=lambda d: os.path.getmtime(os.path.join(parent, d)))
    assert spark.read.parquet(f"{parent}/{newest}/sources").select("id").distinct().count() == 6


def _positions(df, name: str) -> tuple[np.ndarray, np.ndarray]:
    p = df.toPandas()
    ra, dec = np.radians(p.ra.to_numpy()), np.radians(p.dec.to_numpy())
    return p[name].to_numpy(), np.stack([np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)], axis=1)


def test_merged_catalogue_and_radius_profile_match_brute_force(spark, sf0001):
    src, a = _positions(cat.ir_positions(spark, sf0001), "src_id")
    obj, b = _positions(cat.deep_positions(spark, sf0001), "obj_id")
    sep = np.full((len(src), len(obj)), 9.0)
    for i in range(len(src)):
        sep[i] = 2 * np.arcsin(np.minimum(np.linalg.norm(a[i] - b, axis=1) / 2, 1))
    order = np.argsort(obj)
    nearest = order[sep[:, order].argmin(axis=1)]
    back = np.argsort(src)
    of_obj = back[sep[back].argmin(axis=0)]
    expected = {(int(src[i]), int(obj[j])) for i, j in enumerate(nearest) if sep[i, j] < m.LEGACY_RADIUS and of_obj[j] == i}
    got = match_jobs.merge_catalogs(spark, sf0001)
    assert {(r.src_id, r.obj_id) for r in got.where("sep is not null").collect()} == expected
    assert got.count() == len(src) + len(obj) - len(expected)
    profile = {r.step: r.n_pairs for r in match_jobs.match_radius_profile(spark, sf0001).collect()}
    steps = np.floor(sep[sep < 10 * m.ARCSEC] / (0.5 * m.ARCSEC)).astype(int)
    assert profile == {k: int((steps == k).sum()) for k in range(20)}


def test_footprint_growth_adds_up(spark, sf0001):
    rows = footprint_jobs.footprint_growth(spark, sf0001).orderBy("month").collect()
    months = duckdb.sql(f"SELECT count(DISTINCT date_trunc('month', obs_time)) FROM '{sf0001}/deep_sources.parquet' WHERE isfinite(ra) AND dec BETWEEN -90 AND 90").fetchall()[0][0]
    pix = hp.with_radec_pix(cat.deep_positions(spark, sf0001), order=10, out="cell").select("cell").distinct().count()
    assert len(rows) == months and rows[-1].n_covered == pix == sum(r.n_new for r in rows)
