"""Correction feed and detection jobs against plain pandas computations."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np
import pandas as pd
from skyspark.plans import feed_jobs, match_jobs


def _finite(s: pd.Series) -> pd.Series:
    return s.notna() & np.isfinite(s.astype(float).fillna(np.nan))


def _strip(s: pd.Series) -> pd.Series:
    return s.str.strip()


def _merged_by_pandas(folder: str) -> pd.DataFrame:
    deep = pd.read_parquet(os.path.join(folder, "deep_sources.parquet")).drop_duplicates("obj_id")
    base = deep[_finite(deep.ra) & deep.dec.between(-90, 90)][["obj_id", "ra", "dec", "mag_r", "obj_type"]]
    base = base.assign(release=pd.NA, updated_at=pd.Series(pd.NaT, index=base.index, dtype="datetime64[us, UTC]"))
    up = pd.read_parquet(os.path.join(folder, "deep_updates.parquet"))
    op = _strip(up.op).str.upper()
    ok_pos = _finite(up.ra) & up.dec.between(-90, 90)
    up = up[(op == "DELETE") | ((op == "UPSERT") & ok_pos)].assign(op=op)
    win = up.sort_values(["updated_at", "update_id"]).groupby("obj_id").tail(1).set_index("obj_id")
    cur = base.set_index("obj_id")
    for oid, u in win.iterrows():
        if u.op == "DELETE":
            cur = cur.drop(index=oid, errors="ignore")
        else:
            cur.loc[oid, ["ra", "dec", "mag_r", "obj_type", "release", "updated_at"]] = [
                u.ra, u.dec, u.mag_r, u.obj_type, u.release, u.updated_at
            ]
    cur["ra"] = cur.ra.astype(float) % 360.0
    t = _strip(cur.obj_type.astype("string")).str.upper()
    cur["obj_type"] = t.where(t != "", None)
    return cur.sort_index()


def test_apply_updates_matches_pandas(spark, odd):
    want = _merged_by_pandas(odd)
    merged, _ = feed_jobs.merged_catalogue(spark, odd)
    got = merged.toPandas().set_index("obj_id").sort_index()
    assert list(got.index) == list(want.index)
    assert np.allclose(got.ra.astype(float), want.ra.astype(float), atol=1e-9)
    assert got.obj_type.fillna("-").tolist() == want.obj_type.fillna("-").tolist()
    assert got.release.isna().tolist() == want.release.isna().tolist()


def test_change_log_adds_up(spark, odd):
    up = pd.read_parquet(os.path.join(odd, "deep_updates.parquet"))
    log = feed_jobs.catalog_change_log(spark, odd).toPandas().set_index("release")
    per_release = up.groupby("release").size()
    for rel, n in per_release.items():
        r = log.loc[rel]
        assert r.n_upserts + r.n_deletes + r.n_rejected == n
        assert r.n_objects == up[up.release == rel].obj_id.nunique()


def test_late_detections_match_pandas(spark, odd):
    det = pd.read_parquet(os.path.join(odd, "detections.parquet"))
    first = det.sort_values("arrival_time").groupby("det_id").head(1)
    delay = (first.arrival_time - first.event_time).dt.total_seconds()
    want = set(first[delay > 3600].det_id)
    got = feed_jobs.late_detections(spark, odd).toPandas()
    assert set(got.det_id) == want
    assert feed_jobs.distinct_detections(spark, odd).count() == det.det_id.nunique()


def test_nearest_and_unmatched_partition_ir(spark, odd):
    near = match_jobs.match_nearest(spark, odd).toPandas()
    un = match_jobs.unmatched_sources(spark, odd).toPandas()
    ir = pd.read_parquet(os.path.join(odd, "ir_sources.parquet")).drop_duplicates("src_id")
    usable = ir[_finite(ir.ra) & ir.dec.between(-90, 90)]
    assert set(near.src_id).isdisjoint(set(un.src_id))
    assert set(near.src_id) | set(un.src_id) == set(usable.src_id)
    assert (near.sep < 0.000034722).all()
    hist = match_jobs.match_multiplicity(spark, odd).toPandas()
    assert hist.n_sources.sum() == len(usable)


def test_light_curves_are_ordered(spark, odd):
    lc = feed_jobs.light_curves(spark, odd).collect()
    for r in lc:
        keys = [(p.event_time, p.det_id) for p in r.points]
        assert keys == sorted(keys) and len(keys) == r.n_points


def test_designation_check(spark, odd):
    rows = match_jobs.check_ir_designations(spark, odd).collect()
    for r in rows:
        assert r.sep_arcsec is None or r.sep_arcsec > 1.0
    assert math.isfinite(sum(r.sep_arcsec or 0.0 for r in rows))


def test_open_versions_are_the_current_catalogue(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    columns = ("obj_id", "ra", "dec", "mag_r", "obj_type")
    current = feed_jobs.catalog_history(spark, data).where("valid_to is null").select(*columns)
    merged = feed_jobs.apply_catalog_updates(spark, data).select(*columns)
    assert current.count() == merged.count() and current.exceptAll(merged).isEmpty()
