"""Line parsing and quarantines, cleaning, and writer round trips."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.operators import footprint as fpm
from skyspark.plans import catalog_jobs
from skyspark.sources import catalogs as cat
from skyspark.sources import writers

IR_LINES = [
    ("f1", 1, "ra,dec,designation,j_m,h_m,k_m,ph_qual"),
    ("f1", 2, "177.4285,-15.9651,J114942.83-155754.5,17.588,13.312,13.393,AAA\r"),
    ("f1", 3, ""),
    ("f1", 4, "1.668070e+02, -3.106444e+01 ,x"),
    ("f1", 5, "nan,nan"),
    ("f1", 6, "12.5;-3.25"),
    ("f1", 7, "-10.0,91.0"),
    ("f1", 8, "370.0,-90"),
    ("f1", 8, "370.0,-90"),
    ("f1", 9, "262.93,abc"),
    ("f1", 10, "151.80460604482732"),
    ("f1", 11, "0x1p3,5"),
    ("f2", 1, "-0.5,45," + "x" * 5000),
]


def test_clean_deep_against_pandas(spark, odd):
    pdf = pd.read_parquet(os.path.join(odd, "deep_sources.parquet")).drop_duplicates("obj_id")
    ok = pdf.ra.notna() & pd.Series(pdf.ra.apply(lambda v: pd.notna(v) and abs(v) != float("inf"))) & pdf.dec.between(-90, 90)
    judged = cat.judge_deep(cat.read_table(spark, odd, "deep_sources"))
    clean, quarantine = cat.accepted_sources(judged), cat.rejected_sources(judged)
    got = clean.toPandas().set_index("obj_id").sort_index()
    want = pdf[ok].set_index("obj_id").sort_index()
    assert list(got.index) == list(want.index)
    assert ((got.ra - (want.ra % 360.0)).abs() < 1e-9).all()
    assert (got.ra >= 0).all() and (got.ra < 360).all()
    types = want.obj_type.str.strip().str.upper().replace("", None)
    assert got.obj_type.fillna("<null>").tolist() == types.fillna("<null>").tolist()
    assert quarantine.count() == (~ok).sum()


def test_sky_tree_round_trip_and_pruning(spark, odd, tmp_dir):
    src = catalog_jobs.indexed_deep(spark, odd).select("obj_id", "ra", "dec", "phi", "theta", "pix")
    root = os.path.join(tmp_dir, "tree")
    first = src.where(F.col("obj_id") % 2 == 0)
    writers.write_sky_tree(first, root, (0, 1), mode="overwrite")
    writers.write_sky_tree(src.where(F.col("obj_id") % 2 == 1), root, (0, 1), mode="append")
    back = writers.read_sky_tree(spark, root, (0, 1))
    assert back.count() == src.count()
    assert back.where((F.col("c0") != F.shiftright("pix", 30)) | (F.col("c1") != F.shiftright("pix", 28))).count() == 0
    assert back.drop("c0", "c1").exceptAll(src).count() == 0
    assert 0 < len([d for d in os.listdir(root) if d.startswith("c0=")]) <= 12
    cell = back.first().c1
    region = writers.read_sky_region(spark, root, cell, 1, (0, 1))
    files = region.inputFiles()
    assert files and all(f"/c0={cell >> 2}/c1={cell}/" in f for f in files)
    assert region.count() == src.where(F.shiftright("pix", 28) == cell).count()
    writers.write_sky_tree(first, root, (0, 1), mode="overwrite")
    assert writers.read_sky_tree(spark, root, (0, 1)).count() == first.count()


def test_footprint_write_replaces(spark, odd, tmp_dir):
    fp = fpm.footprint(catalog_jobs.indexed_deep(spark, odd), 10, 0, 15)
    root = os.path.join(tmp_dir, "fp")
    writers.write_partitioned(fp.where(F.col("cell_order") == 10), root, "cell_order")
    writers.write_partitioned(fp, root, "cell_order")
    back = writers.read_partitioned(spark, root, "cell_order")
    assert back.select("cell_order", "pix", "n_sources").exceptAll(fp).count() == 0
    assert back.count() == fp.count()


def test_region_cell_parameter(spark):
    assert hp.pix_of_point(150.1, 2.2, 5) == hp.pix_of_point(150.1, 2.2, 15) >> 20


def test_dedupe_sources_against_python(spark, odd):
    import re

    num = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    pat = re.compile(rf"^\(([+-]?[0-9]+),(?:({num}),({num})|\(({num}),({num})\))\)$")
    pdf = pd.read_parquet(os.path.join(odd, "cell_lines.parquet"))
    want = {}
    for line in pdf.line:
        body = re.sub("\r$", "", line).strip()
        mt = pat.match(body)
        if mt:
            key = (int(mt.group(1)), float(mt.group(2) or mt.group(4)), float(mt.group(3) or mt.group(5)))
            want[key] = want.get(key, 0) + 1
    got = {(r.pix, r.phi, r.theta): r.n_copies for r in catalog_jobs.dedupe_sources(spark, odd).collect()}
    assert got == want
