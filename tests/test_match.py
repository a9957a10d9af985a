"""Cross-matching: derived catalogues with known counts, brute force, edge cases, plans."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.operators import groups
from skyspark.operators import match as m
from skyspark.plans import match_jobs
from skyspark.sources import catalogs as cat

RADIUS = m.LEGACY_RADIUS


def derived_catalogues(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    """Two catalogues derived from the order tables in integer microdegrees.

    A is all-sky (one source per customer); B holds detections of A offset by
    up to about 7.2 arcsec per axis (one per order).
    """
    a = cat.read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("id"),
        ((F.col("c_custkey") * 137507764) % 360000000).alias("ra_u"),
        ((F.col("c_custkey") * 73729003) % 178000000 - 89000000).alias("dec_u"),
    )
    b = cat.read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("id"),
        ((F.col("o_custkey") * 137507764 + (F.col("o_orderkey") * 7919) % 4001 - 2000 + 360000000) % 360000000).alias("ra_u"),
        ((F.col("o_custkey") * 73729003) % 178000000 - 89000000 + (F.col("o_orderkey") * 104729) % 4003 - 2001).alias("dec_u"),
    )

    def finish(df):
        return df.select("id", (F.col("ra_u") / 1e6).alias("ra"), (F.col("dec_u") / 1e6).alias("dec"))

    return finish(a), finish(b)


def _same_cell_counts(a: DataFrame, b: DataFrame) -> tuple[int, int, int]:
    ia = cat.indexed(a).select(F.col("id").alias("ia"), "pix", F.col("phi").alias("pa"), F.col("theta").alias("ta"),
                               F.col("ra").alias("ra_a"), F.col("dec").alias("dec_a"))
    ib = cat.indexed(b).select(F.col("id").alias("ib"), "pix", F.col("phi").alias("pb"), F.col("theta").alias("tb"),
                               F.col("ra").alias("ra_b"), F.col("dec").alias("dec_b"))
    pairs = m.same_cell_pairs(ia, ib).withColumns(
        {
            "legacy": m.legacy_sep(F.col("pa"), F.col("ta"), F.col("pb"), F.col("tb")),
            "gc": m.great_circle(F.col("ra_a"), F.col("dec_a"), F.col("ra_b"), F.col("dec_b")),
        }
    )
    r = pairs.agg(
        F.count("*"), F.count_if(F.col("legacy") < RADIUS), F.count_if(F.col("gc") < RADIUS)
    ).first()
    return r[0], r[1], r[2]


def _exact(a: DataFrame, b: DataFrame) -> DataFrame:
    left = a.select(F.col("id").alias("ia"), F.col("ra").alias("ra_a"), F.col("dec").alias("dec_a"))
    right = b.select(F.col("id").alias("ib"), F.col("ra").alias("ra_b"), F.col("dec").alias("dec_b"))
    return m.exact_pairs(left, right, RADIUS, ("ra_a", "dec_a"), ("ra_b", "dec_b"))


@pytest.mark.parametrize(
    "folder,candidates,legacy,same_hav,exact,matched_a",
    [("sf0.001", 439, 412, 439, 1341, 150), ("sf0.01", 4308, 4080, 4290, 13394, 1500)],
)
def test_derived_catalogue_counts(spark, sf0001, folder, candidates, legacy, same_hav, exact, matched_a):
    a, b = derived_catalogues(spark, sf0001.replace("sf0.001", folder))
    assert _same_cell_counts(a, b) == (candidates, legacy, same_hav)
    pairs = _exact(a, b)
    assert pairs.count() == exact
    assert pairs.select("ia").distinct().count() == matched_a


def _brute(a_rows, b_rows, radius):
    out = set()
    for ia, ra1, d1 in a_rows:
        for ib, ra2, d2 in b_rows:
            p1, p2 = math.radians(d1), math.radians(d2)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(ra2 - ra1) / 2) ** 2
            if 2 * math.asin(math.sqrt(min(h, 1.0))) < radius:
                out.add((ia, ib))
    return out


def test_exact_equals_brute_force_with_wrap_and_poles(spark):
    rng = random.Random(11)
    # Clusters at RA 0/360, at both poles and on an ordinary patch, so pairs
    # straddle RA wrap, pole and cell edges.
    centres = [(0.0, 10.0), (359.9999, -5.0), (10.0, 89.9995), (200.0, -89.9998), (150.0, 2.2)]
    a_rows, b_rows = [], []
    for ci, (ra0, dec0) in enumerate(centres):
        for j in range(40):
            a_rows.append((ci * 100 + j, (ra0 + rng.uniform(-0.01, 0.01)) % 360, max(-90.0, min(90.0, dec0 + rng.uniform(-0.003, 0.003)))))
            b_rows.append((ci * 100 + j, (ra0 + rng.uniform(-0.01, 0.01)) % 360, max(-90.0, min(90.0, dec0 + rng.uniform(-0.003, 0.003)))))
    b_rows.append((999, 0.0, 90.0))
    a_rows.append((998, 77.0, 90.0))  # the same point as the pole above, other RA
    a = spark.createDataFrame(a_rows, "id long, ra double, dec double").repartition(4)
    b = spark.createDataFrame(b_rows, "id long, ra double, dec double").repartition(3)
    got = {(r.ia, r.ib) for r in _exact(a, b).collect()}
    want = _brute(a_rows, b_rows, RADIUS)
    assert len(want) > 100
    assert got == want
    assert (998, 999) in got


def test_edge_cases(spark):
    r = math.degrees(RADIUS)
    a = spark.createDataFrame(
        [(1, 0.00001, 0.0), (2, 50.0, 0.0), (3, 100.0, 10.0), (4, 100.0, 10.0)], "id long, ra double, dec double"
    )
    b = spark.createDataFrame(
        # RA wrap; exactly-at-radius is excluded (far side of 1.0001 r); duplicates pair m x n.
        [(10, 359.99999, 0.0), (11, 50.0 + 1.0001 * r, 0.0), (12, 100.0, 10.0), (13, 100.0, 10.0)],
        "id long, ra double, dec double",
    )
    got = {(x.ia, x.ib) for x in _exact(a, b).collect()}
    assert got == {(1, 10), (3, 12), (3, 13), (4, 12), (4, 13)}
    # The legacy planar distance ignores RA wrap.
    far = m.legacy_sep(F.lit(math.radians(0.00001)), F.lit(math.pi / 2), F.lit(math.radians(359.99999)), F.lit(math.pi / 2))
    assert spark.range(1).select(far).first()[0] > 6.0


def test_nearest_and_counts(spark):
    pairs = spark.createDataFrame(
        [(1, 10, 0.5), (1, 11, 0.2), (1, 12, 0.2), (2, 10, 0.9)], "ia long, ib long, sep double"
    )
    got = {(r.ia, r.ib, r.sep, r.n_within) for r in m.nearest(pairs, "ia", "ib").collect()}
    assert got == {(1, 11, 0.2, 3), (2, 10, 0.9, 1)}


def test_components_chain(spark):
    # A chain 1-2-3-4-5 (diameter 4), a pair 10-11 and a triangle.
    edges = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 4), (4, 5), (11, 10), (20, 21), (21, 22), (20, 22)], "a long, b long"
    )
    got = {r.node: r.group_id for r in groups.connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10, 20: 20, 21: 20, 22: 20}


def test_match_plan_has_no_nested_loop_or_python(spark, sf0001):
    a, b = derived_catalogues(spark, sf0001)
    plan = _exact(a, b)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_usable_filter_reaches_scan(spark, sf0001):
    plan = cat.deep_positions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters:"):]
    for f in ("GreaterThan(ra,-Infinity)", "LessThan(ra,Infinity)", "GreaterThanOrEq"):
        assert f in pushed


def test_cells_of_pairs_agree_with_index(spark):
    df = spark.createDataFrame([(1, 150.1, 2.2)], "id long, ra double, dec double")
    assert hp.with_radec_pix(df, order=8).first().pix == hp.pix_of_point(150.1, 2.2, 8)


def test_match_sources_modes_and_metrics(spark, sf0001):
    a, b = derived_catalogues(spark, sf0001)
    b2 = b.withColumnRenamed("id", "id_b")
    assert m.match_sources(a, b2, RADIUS, "id", "id_b", mode="exact").count() == 1341
    assert m.match_sources(a, b2, RADIUS, "id", "id_b", mode="same_cell", metric="legacy").count() == 412
    assert m.match_sources(a, b2, RADIUS, "id", "id_b", mode="same_cell", metric="haversine").count() == 439
    planar = m.match_sources(a, b2, math.degrees(RADIUS), "id", "id_b", mode="same_cell", metric="planar")
    planar_rad = m.match_sources(a, b2, RADIUS, "id", "id_b", mode="same_cell", metric="planar_radians")
    assert planar.count() == planar_rad.count() > 0
    with pytest.raises(ValueError):
        m.match_sources(a, b2, RADIUS, "id", "id_b", mode="exact", metric="planar")


def test_planar_metric_ignores_wrap(spark):
    row = spark.range(1).select(
        m.separation("planar", F.lit(359.999), F.lit(0.0), F.lit(0.001), F.lit(0.0)).alias("p"),
        m.separation("haversine", F.lit(359.999), F.lit(0.0), F.lit(0.001), F.lit(0.0)).alias("h"),
    ).first()
    assert row.p > 359.0 and abs(row.h - math.radians(0.002)) < 1e-12


def test_region_box_reaches_scan(spark, sf0001):
    from skyspark.plans import catalog_jobs as cj

    df = cj.select_cell(spark, sf0001)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and "GreaterThanOrEqual(dec,1." in pushed[0] and "LessThanOrEqual(dec,3." in pushed[0]


@pytest.mark.parametrize("radius_arcsec", [0.2, 7.16, 300.0, 10800.0])
def test_grid_join_any_radius(spark, radius_arcsec):
    rng = random.Random(int(radius_arcsec * 10))
    radius = radius_arcsec * m.ARCSEC
    spread = max(radius_arcsec / 3600.0 * 4, 0.001)
    a_rows, b_rows = [], []
    for ci, (ra0, dec0) in enumerate([(0.0, 0.0), (180.0, 89.9), (90.0, -89.9), (359.99, 45.0)]):
        for j in range(25):
            a_rows.append((ci * 100 + j, (ra0 + rng.uniform(-spread, spread)) % 360, max(-90.0, min(90.0, dec0 + rng.uniform(-spread, spread)))))
            b_rows.append((ci * 100 + j, (ra0 + rng.uniform(-spread, spread)) % 360, max(-90.0, min(90.0, dec0 + rng.uniform(-spread, spread)))))
    a = spark.createDataFrame(a_rows, "id long, ra double, dec double")
    b = spark.createDataFrame(b_rows, "id long, ra double, dec double")
    left = a.select(F.col("id").alias("ia"), F.col("ra").alias("ra_a"), F.col("dec").alias("dec_a"))
    right = b.select(F.col("id").alias("ib"), F.col("ra").alias("ra_b"), F.col("dec").alias("dec_b"))
    got = {(r.ia, r.ib) for r in m.exact_pairs(left, right, radius, ("ra_a", "dec_a"), ("ra_b", "dec_b")).collect()}
    want = _brute(a_rows, b_rows, radius)
    assert got == want and len(want) > 0


def test_match_within_a_twentieth_of_an_arcsecond(spark):
    step = 0.04 / 3600.0
    a = spark.createDataFrame([(1, 150.0, 2.0), (2, 0.0, -89.9)], "id long, ra double, dec double")
    b = spark.createDataFrame([(7, 150.0, 2.0 + step), (8, 150.0, 2.0 + 2 * step), (9, 180.0, -89.9)], "id_b long, ra_b double, dec_b double")
    pairs = m.exact_pairs(a, b, math.radians(0.05 / 3600.0), ("ra", "dec"), ("ra_b", "dec_b"))
    assert [(r.id, r.id_b) for r in pairs.collect()] == [(1, 7)]


def test_malformed_designations_have_no_separation(spark, tmp_dir):
    # Made-up designations: right, well formed but elsewhere, and three malformed ones.
    names = ["J100000.00+020000.0", "J100100.00+020000.0", "J10000.00+020000.0", "", None]
    rows = [(k, name, 150.0, 2.0) for k, name in enumerate(names)]
    spark.createDataFrame(rows, "src_id long, designation string, ra double, dec double").write.parquet(f"{tmp_dir}/ir_sources.parquet")
    got = {r.src_id: r.sep_arcsec for r in match_jobs.check_ir_designations(spark, tmp_dir).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1] == pytest.approx(900.0, rel=1e-2)
    assert got[2] is None and got[3] is None and got[4] is None
