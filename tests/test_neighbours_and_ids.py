"""Lasting ids over several deliveries, and nearest neighbours against a comparison of all sources."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from skyspark.operators import neighbours, register
from skyspark.plans import catalog_jobs, ingest_jobs

KEYS = ["path", "line_no"]
ROWS = "path string, line_no long, x double"


def test_ids_last_over_reruns_orders_and_deliveries(spark, tmp_dir):
    rng = random.Random(3)
    first = [(f"f{k % 4}", k, 0.5) for k in range(300)]
    more = [(f"g{k % 3}", k, 0.5) for k in range(200)]

    def deliver(rows: list[tuple], parts: int) -> dict[tuple, int]:
        rows = rng.sample(rows, len(rows))
        got = register.with_lasting_ids(spark.createDataFrame(rows, ROWS).repartition(parts), tmp_dir, KEYS, "source_id").collect()
        assert len(got) == len(rows)
        return {(r.path, r.line_no): r.source_id for r in got}

    ids = deliver([*first, *first[:50]], 3)  # some rows sent twice
    assert len(set(ids.values())) == len(ids) == 300
    assert deliver(first, 7) == ids
    later = deliver([*more, *first[100:]], 5)
    assert all(later[k] == ids[k] for k in ids if k in later)
    everything = ids | later
    assert len(set(everything.values())) == len(everything) == 500
    assert deliver([*first, *more], 1) == everything


def test_rows_without_a_key_get_no_id_and_empty_deliveries_no_ids(spark, tmp_dir):
    none = spark.createDataFrame([], ROWS)
    assert register.with_lasting_ids(none, tmp_dir, KEYS).count() == 0
    got = register.with_lasting_ids(spark.createDataFrame([("a", None, 1.0), ("a", 1, 1.0)], ROWS), tmp_dir, KEYS).collect()
    assert {r.line_no: r.id is None for r in got} == {None: True, 1: False}


def test_source_ids_stay_when_the_job_runs_again(spark, odd):
    columns = ["path", "line_no", "source_id", "pix", "phi", "theta"]
    runs = [ingest_jobs.assign_source_ids(spark, odd) for _ in range(2)]
    assert runs[0].columns == columns
    first, again = ({tuple(r) for r in run.collect()} for run in runs)
    assert first == again and len({r[2] for r in first}) == len(first) == ingest_jobs.read_indexed_lines(spark, odd).count()


def brute(ra: np.ndarray, dec: np.ndarray, k: int) -> list[float | None]:
    out = []
    for i in range(len(ra)):
        apart = np.delete(neighbours.great_circle(ra[i], dec[i], ra, dec), i)
        out.append(float(np.sort(apart)[k - 1]) if len(apart) >= k else None)
    return out


def sky(kind: str) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    if kind == "few":
        return np.array([10.0, 20, 30, 40, 350]), np.array([0.0, 90, -90, 5, 5])
    ra, dec = rng.uniform(0, 360, 300), np.degrees(np.arcsin(rng.uniform(-1, 1, 300)))
    if kind == "crowded":  # clusters of very different size, at a pole, over RA 0, and at one position
        ra = np.concatenate([ra[:40], rng.uniform(0, 360, 200), rng.normal(0, 1e-4, 400) % 360, np.full(30, 77.0), rng.normal(200, 1e-7, 100)])
        dec = np.concatenate([dec[:40], 90 - rng.exponential(0.01, 200), rng.normal(12, 1e-4, 400), np.full(30, -5.0), rng.normal(-60, 1e-7, 100)])
    return ra, dec


@pytest.mark.parametrize("kind", ["few", "spread", "crowded"])
def test_kth_neighbour_equals_a_comparison_of_all(spark, kind):
    ra, dec = sky(kind)
    rows = [(i, float(a), float(d)) for i, (a, d) in enumerate(zip(ra, dec, strict=True))]
    for k in (5, 1):
        got = {r.id: r.dist for r in neighbours.kth_neighbour(spark.createDataFrame(rows, "id long, ra double, dec double"), "id", k).collect()}
        assert len(got) == len(rows)
        for i, expected in enumerate(brute(ra, dec, k)):
            assert got[i] == expected if expected is None else math.isclose(got[i], expected, rel_tol=1e-9, abs_tol=1e-15)


def test_no_sources_have_no_neighbours(spark):
    assert neighbours.kth_neighbour(spark.createDataFrame([], "id long, ra double, dec double"), "id").count() == 0


def test_neighbour_density_of_the_catalogue(spark, odd):
    got = {r.obj_id: r for r in catalog_jobs.neighbour_density(spark, odd).collect()}
    sources = catalog_jobs.indexed_deep(spark, odd).select("obj_id", "ra", "dec").toPandas()
    assert set(got) == set(sources.obj_id)
    for obj_id, expected in zip(sources.obj_id, brute(sources.ra.to_numpy(), sources.dec.to_numpy(), 5), strict=True):
        row = got[obj_id]
        assert math.isclose(row.dist_deg, math.degrees(expected), rel_tol=1e-9, abs_tol=1e-13)
        assert (row.density is None) == (row.dist_deg == 0)
        assert row.density is None or math.isclose(row.density, 5 / (math.pi * row.dist_deg**2), rel_tol=1e-9)
