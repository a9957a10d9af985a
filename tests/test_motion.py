"""Moving stars and the coverage of survey fields, against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.plans import footprint_jobs, match_jobs
from skyspark.sources import catalogs as cat

RADIUS = match_jobs.RADIUS


def _unit(ra, dec):
    a, d = np.radians(np.asarray(ra, float)), np.radians(np.asarray(dec, float))
    return np.stack([np.cos(d) * np.cos(a), np.cos(d) * np.sin(a), np.sin(d)], -1)


def _angle(a, b):
    return 2 * np.arcsin(np.minimum(np.linalg.norm(a - b, axis=-1) / 2, 1))


@pytest.mark.parametrize("order", [0, 3, 10])
def test_cell_centres_lie_in_their_cells(spark, order):
    n = hp.n_cells(order)
    centres = hp.with_center(spark.range(0, n, max(1, n // 5000)).withColumnRenamed("id", "cell"), order, "cell")
    again = hp.with_radec_pix(centres, "ra", "dec", order)
    assert again.where("pix != cell").isEmpty()


def test_moving_stars_match_brute_force(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    stars = cat.positions(cat.read_table(spark, data, "motion_stars"), "star_id", ("pm_ra", "pm_dec", "obs_time")).dropna().withColumn("t", F.unix_micros("obs_time")).toPandas()
    sources = cat.ir_positions(spark, data, ("obs_time",)).withColumn("t", F.unix_micros("obs_time")).toPandas()
    there, expected = _unit(sources.ra, sources.dec), set()
    for s in stars.itertuples():
        a, d = np.radians(s.ra), np.radians(s.dec)
        east = np.array([-np.sin(a), np.cos(a), 0])
        north = np.array([-np.sin(d) * np.cos(a), -np.sin(d) * np.sin(a), np.cos(d)])
        speed = np.hypot(s.pm_ra, s.pm_dec)
        arc = (np.radians(speed / 3600) * (sources.t.to_numpy() - s.t) / (365.25 * 86400e6))[:, None]
        here = _unit(s.ra, s.dec)
        moved = here * np.cos(arc) + (s.pm_ra * east + s.pm_dec * north) / (speed or 1) * np.sin(arc)
        hit = (_angle(moved, there) < RADIUS) & (_angle(here, there) >= RADIUS)
        expected |= {(int(i), s.star_id) for i in sources.src_id[hit]}
    got = [(r.src_id, r.star_id) for r in match_jobs.match_proper_motion(spark, data).collect()]
    assert expected and len(got) == len(set(got)) and set(got) == expected


def test_field_coverage_matches_brute_force(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    cells = hp.with_center(spark.range(hp.n_cells(10)).withColumnRenamed("id", "pix"), 10).toPandas()
    centres = _unit(cells.ra, cells.dec)
    covered = []
    for rows in (cat.deep_positions(spark, data), cat.ir_positions(spark, data)):
        covered.append(np.zeros(len(cells), bool))
        covered[-1][[r.pix for r in hp.with_radec_pix(rows, "ra", "dec", 10).select("pix").distinct().collect()]] = True
    fields = {r.field_id: r for r in cat.read_table(spark, data, "sky_fields").collect()}
    got = footprint_jobs.footprint_coverage_of_fields(spark, data).collect()
    assert {r.field_id for r in got} == set(fields) and len(got) == len(fields)
    by_pix = np.argsort(cells.pix.to_numpy())
    for r in got[::6]:
        f = fields[r.field_id]
        inside = centres[by_pix] @ _unit(f.ra_center, f.dec_center) >= np.cos(np.radians(f.radius_deg))
        assert r.n_cells == inside.sum()
        assert (r.deep_share, r.ir_share) == pytest.approx(tuple(c[inside].mean() for c in covered))
