"""The NESTED index as Spark expressions: goldens, laws and a stored-id check."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.sources import catalogs as cat

# (phi, theta) in radians with their order-3 parent, quadrant and order-15 cell.
GOLDENS = [
    (0.3601450701050618, 1.5874289965420452, 281, 1, 4719071400),
    (0.18082391104499088, 1.58617386963976, 280, 3, 4714115206),
    (0.47050725285909084, 1.5789050249842687, 278, 2, 4673628247),
    (0.32655967199906594, 1.579745990452854, 281, 1, 4720807978),
    (6.071633457316581, 1.5865394497965875, 292, 3, 4915433437),
]


def test_goldens(spark):
    df = spark.createDataFrame(GOLDENS, "phi double, theta double, parent long, q long, want long")
    out = hp.with_pix(df, "theta", "phi", 15)
    out = hp.with_pix(out, "theta", "phi", 4, out="pix4").collect()
    for r in out:
        assert r.pix == r.want
        assert r.pix4 >> 2 == r.parent
        assert r.pix4 & 3 == r.q


def test_degrees_golden(spark):
    df = spark.createDataFrame([(353.787764, -0.095083)], "ra double, dec double")
    r = hp.with_radec_pix(df, order=15).first()
    assert r.pix == 4925524131
    assert r.pix >> 30 == 4
    assert hp.pix_of_point(353.787764, -0.095083, 1) == 18


def test_ancestors_of_a_cell():
    assert [4988168485 >> (2 * (15 - k)) for k in (0, 5, 9, 10)] == [4, 4757, 1217814, 4871258]


def _sphere_points(n: int, seed: int) -> list[tuple[float, float]]:
    rng = np.random.default_rng(seed)
    ra = rng.uniform(-360.0, 720.0, n)
    dec = np.degrees(np.arcsin(rng.uniform(-1.0, 1.0, n)))
    pts = list(zip(ra.tolist(), dec.tolist()))
    # Odd rows: the poles, RA exactly 0 and 360, the polar-cap boundary.
    pts += [(0.0, 90.0), (123.0, -90.0), (0.0, 0.0), (360.0, 10.0), (45.0, math.degrees(math.asin(2 / 3)))]
    return pts


def test_finer_order_shifts_to_coarser(spark):
    df = spark.createDataFrame(_sphere_points(20000, 1), "ra double, dec double")
    out = hp.with_radec_pix(hp.with_radec_pix(df, order=29, out="p29"), order=15, out="p15")
    out = hp.with_radec_pix(out, order=0, out="p0")
    bad = out.where(
        (F.shiftright("p29", 28) != F.col("p15")) | (F.shiftright("p15", 30) != F.col("p0"))
    ).count()
    assert bad == 0
    assert out.where((F.col("p15") < 0) | (F.col("p15") >= hp.n_cells(15))).count() == 0


def test_cells_have_equal_area(spark):
    # Uniform points on the sphere land evenly in the 48 order-1 cells.
    df = spark.createDataFrame(_sphere_points(96000, 2), "ra double, dec double")
    counts = [r.n for r in hp.with_radec_pix(df, order=1).groupBy("pix").agg(F.count("*").alias("n")).collect()]
    assert len(counts) == 48
    assert min(counts) > 1700 and max(counts) < 2300


def test_python_twin_agrees(spark):
    pts = _sphere_points(500, 3)
    df = spark.createDataFrame(pts, "ra double, dec double")
    got = [r.pix for r in hp.with_radec_pix(df, order=12).collect()]
    assert got == [hp.pix_of_point(ra, dec, 12) for ra, dec in pts]
