"""Completeness, vanished objects and zero points of visits, against SQL and against a dense solution."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from skyspark.operators import tracks
from skyspark.operators import visits as vis
from skyspark.operators.match import ARCSEC, LEGACY_RADIUS
from skyspark.plans import visit_jobs as vj


def in_duckdb(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("visits", "visit_sources", "deep_sources"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("data", ["sf0001", "sf001", "odd"])
def test_completeness(spark, data, request):
    folder = request.getfixturevalue(data)
    got = {(r.visit_id, r.mag_step): (r.n_objects, r.n_found, r.share) for r in vj.visit_completeness(spark, folder).collect()}
    assert got and got == {r[:2]: r[2:] for r in in_duckdb(folder, vj.VISIT_COMPLETENESS_SQL)}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_vanished_objects(spark, data, request):
    folder = request.getfixturevalue(data)
    got = {r.obj_id: (r.n_visits, r.last_visit.timestamp()) for r in vj.vanished_objects(spark, folder).collect()}
    assert got and got == {r[0]: (r[1], r[2].timestamp()) for r in in_duckdb(folder, vj.VANISHED_OBJECTS_SQL)}


@pytest.mark.parametrize("data", ["sf0001", "sf001", "odd"])
def test_moving_objects(spark, data, request):
    folder = request.getfixturevalue(data)
    got = {(r.source_id_1, r.source_id_2, r.source_id_3): r.rate for r in vj.link_moving_objects(spark, folder).collect()}
    assert got == pytest.approx({r[:3]: r[3] for r in in_duckdb(folder, vj.LINK_MOVING_OBJECTS_SQL)}, rel=1e-6)
    assert got or data != "sf001"


def test_tracks_over_ra_zero_and_a_pole(spark):
    """Steady motion across RA 0 and over the pole; a source off the line, one ahead of time, and one too late are no part of it."""
    step, night = 10 / 3600, 500_000.0
    rows = [(1, 360 - step, 0.0, 0.0), (2, 0.0, 0.0, 1.0), (3, step, 0.0, 2.0), (4, 0.0, 1.5 / 3600, 1.0), (5, 0.0, 0.0, 1.5), (6, 5 * step, 0.0, 6.0)]
    rows += [(11, 40.0, 90 - step, 0.0), (12, 77.0, 90.0, 1.0), (13, 220.0, 90 - step, 2.0)]
    sources = spark.createDataFrame([(i, ra, dec, night + h) for i, ra, dec, h in rows], "source_id long, ra double, dec double, hour double")
    sources = sources.selectExpr("source_id", "ra", "dec", "timestamp_micros(bigint(hour * 3600e6)) as time")
    found = tracks.link_tracks(sources, 4.0, 60.0, LEGACY_RADIUS, ARCSEC).collect()
    assert sorted(r[:3] for r in found) == [(1, 2, 3), (11, 12, 13)] and all(math.isclose(r.rate, 10, rel_tol=1e-6) for r in found)
    assert tracks.link_tracks(sources.limit(0), 4.0, 60.0, LEGACY_RADIUS, ARCSEC).count() == 0


def test_views_over_a_pole_and_ra_zero(spark):
    visits = spark.createDataFrame([(1, 10.0, 89.8, 0.5), (2, 359.9, 0.0, 0.5), (3, 50.0, 0.0, 0.1)], "visit_id long, ra_center double, dec_center double, radius_deg double")
    places = spark.createDataFrame([(190.0, 89.8), (190.0, 89.6), (0.3, 0.0), (0.5, 0.0)], "ra double, dec double")
    assert {(r.visit_id, r.ra, r.dec) for r in vis.in_view(visits, places).collect()} == {(1, 190.0, 89.8), (2, 0.3, 0.0)}
    assert vis.in_view(visits.limit(0), places).count() == 0


def dense_zero_points(rows: list[tuple]) -> dict[int, tuple]:
    """Groups by following shared objects, zero points by a dense least-squares solution."""
    of_object, of_visit = defaultdict(set), defaultdict(set)
    for v, o, _ in rows:
        of_object[o].add(v)
        of_visit[v].add(o)
    group: dict[int, int] = {}
    for start in sorted(of_visit):
        queue = [start]
        while queue:
            v = queue.pop()
            if v not in group:
                group[v] = start
                queue += [w for o in of_visit[v] for w in of_object[o]]
    visits, objects = ({k: i for i, k in enumerate(sorted(x))} for x in (of_visit, of_object))
    a = np.zeros((len(rows), len(visits) + len(objects)))
    for k, (v, o, _) in enumerate(rows):
        a[k, visits[v]] = a[k, len(visits) + objects[o]] = 1
    x = np.linalg.lstsq(a, np.array([r[2] for r in rows]), rcond=None)[0]
    middle = {g: np.mean([x[visits[v]] for v in group if group[v] == g]) for g in set(group.values())}
    return {v: (x[i] - middle[group[v]], sum(r[0] == v for r in rows), group[v]) for v, i in visits.items()}


def agree(got: list, rows: list[tuple]) -> None:
    want = dense_zero_points(rows)
    assert len(got) == len(want)
    for r in got:
        zero, n, group = want[r.visit_id]
        assert math.isclose(r.zero_point, zero, abs_tol=1e-6) and (r.n_measured, r.group_id) == (n, group)


def test_zero_points_of_a_long_chain(spark):
    """Neighbouring visits share one or two objects only, some measured twice; one group stands apart, one visit alone."""
    rng = random.Random(5)
    rows = [(v, o, 18 + rng.random()) for v in range(12) for o in range(5 * v, 5 * v + 6)]
    rows += [(v, 1000 + o, 15 + rng.random()) for v in (20, 21) for o in range(40)] + [(30, 2000, 17.0)]
    rows += [(v, o, m + 0.1) for v, o, m in rows[::7]]
    agree(vis.zero_points(spark.createDataFrame(rows, "visit_id long, obj_id long, mag double")).collect(), rows)


def test_zero_points_without_measurements(spark):
    assert vis.zero_points(spark.createDataFrame([], "visit_id long, obj_id long, mag double")).count() == 0


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_calibrated_visits(spark, data, request):
    folder = request.getfixturevalue(data)
    measured = vj.measured_sources(spark, folder).where("mag between -100 and 100")
    rows = [tuple(r) for r in vis.assign_objects(measured, vj.cat.deep_positions(spark, folder), vj.LEGACY_RADIUS).collect()]
    agree(vj.calibrate_visits(spark, folder).collect(), rows)
