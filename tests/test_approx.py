"""Approximate counts and quantiles stay within their stated error bounds."""

from __future__ import annotations

import os

import duckdb

from skyspark.functions import healpix_sql as hsql
from skyspark.plans import catalog_jobs as cj


def _exact(sf001: str, select: str) -> list:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW deep_sources AS SELECT * FROM read_parquet('{os.path.join(sf001, 'deep_sources')}.parquet')")
    ctes, last = hsql.indexed_sources("deep_sources", "obj_id", extra="field_id")
    return con.execute(f"WITH {ctes} {select.format(t=last)}").fetchall()


def test_cell_count_estimate(spark, sf001):
    r = cj.approx_count_cells(spark, sf001).first()
    (exact_cells,) = _exact(sf001, "SELECT count(DISTINCT pix) FROM {t}")[0]
    assert abs(r.n_cells_est - exact_cells) <= 0.05 * exact_cells
    con = duckdb.connect()
    (rows,) = con.execute(
        f"SELECT count(*) FROM read_parquet('{os.path.join(sf001, 'deep_sources')}.parquet') WHERE {hsql.USABLE}"
    ).fetchone()
    assert r.n_rows == rows


def test_cells_per_field_estimate(spark, sf001):
    got = {r.field_id: r for r in cj.approx_cells_per_field(spark, sf001).collect()}
    want = _exact(sf001, "SELECT field_id, count(DISTINCT pix), count(DISTINCT obj_id) FROM {t} GROUP BY 1")
    assert len(got) == len(want)
    for field_id, cells, objs in want:
        assert abs(got[field_id].n_cells_est - cells) <= 0.05 * cells
        assert got[field_id].n_rows == objs


def test_density_quantiles_rank_error(spark, sf001):
    counts = sorted(c for (c,) in _exact(sf001, "SELECT count(*) FROM {t} GROUP BY pix >> 10"))
    n = len(counts)
    for r in cj.approx_density_quantiles(spark, sf001).collect():
        below = sum(1 for c in counts if c < r.value) / n
        at_most = sum(1 for c in counts if c <= r.value) / n
        assert below <= r.q + 0.01 and at_most >= r.q - 0.01
        assert r.n_cells == n
