"""Ordering, sampling, sky partitioning and neighbour groups."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyspark.operators import groups, layout
from skyspark.operators import match as m
from skyspark.plans import catalog_jobs as cj
from skyspark.plans import match_jobs as mj


def test_sort_by_cell_order(spark, odd):
    rows = [(r.pix, r.src_id) for r in cj.sort_by_cell(spark, odd).collect()]
    assert rows == sorted(rows) and len(rows) > 0


def test_sample_is_reproducible_and_distinct(spark, odd):
    a = cj.sample_sources(spark, odd).collect()
    pos = cj.indexed_deep(spark, odd).select("obj_id", "ra", "dec")
    b = layout.sample(pos.repartition(7), 10, 42, "obj_id").select("obj_id", "ra", "dec").collect()
    assert sorted(a) == sorted(b)
    assert len({r.obj_id for r in a}) == len(a) == min(10, pos.count())
    other = {r.obj_id for r in layout.sample(pos, 10, 7, "obj_id").collect()}
    assert other != {r.obj_id for r in a}


def test_sample_is_uniform(spark):
    # Each id should be drawn about equally often over many seeds.
    df = spark.range(20).withColumnRenamed("id", "obj_id")
    hits = {i: 0 for i in range(20)}
    for seed in range(200):
        for r in layout.sample(df, 5, seed, "obj_id").collect():
            hits[r.obj_id] += 1
    assert min(hits.values()) > 25 and max(hits.values()) < 75


def test_partition_laws(spark, odd):
    parts = cj.partition_by_sky(spark, odd).collect()
    owner = {}
    for r in parts:
        assert 0 <= r.partition < 64
        assert owner.setdefault(r.c5, r.partition) == r.partition
        assert r.c5 == r.pix >> 20
    assert len(parts) == cj.indexed_deep(spark, odd).count()
    prof = cj.partition_profile(spark, odd).collect()
    assert sum(p.n_rows for p in prof) == len(parts)
    assert sum(p.n_cells5 for p in prof) == len(owner)


def _brute_groups(points, limit):
    parent = {p[0]: p[0] for p in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (a, ra1, d1) in enumerate(points):
        for b, ra2, d2 in points[i + 1:]:
            p1, p2 = math.radians(d1), math.radians(d2)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(ra2 - ra1) / 2) ** 2
            if 2 * math.asin(math.sqrt(min(1.0, h))) < limit:
                ra_, rb_ = find(a), find(b)
                if ra_ != rb_:
                    parent[max(ra_, rb_)] = min(ra_, rb_)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    out = {}
    for root, ms in members.items():
        if len(ms) > 1:
            for x in ms:
                out[x] = (min(ms), len(ms))
    return out


def test_close_groups_match_brute_force(spark):
    rng = random.Random(5)
    pts = []
    # Chains of sources 0.6" apart (linked only through neighbours), clumps and loners.
    for c in range(6):
        ra0, dec0 = rng.uniform(0, 360), rng.uniform(-80, 80)
        for j in range(rng.randint(1, 6)):
            pts.append((len(pts) * 7 + 3, ra0 + j * 0.6 / 3600 / math.cos(math.radians(dec0)), dec0))
    for _ in range(40):
        pts.append((len(pts) * 7 + 3, rng.uniform(10.0, 10.01), rng.uniform(5.0, 5.01)))
    df = spark.createDataFrame(pts, "obj_id long, ra double, dec double").repartition(5)
    edges = m.self_pairs(df, "obj_id", m.ARCSEC)
    comp = groups.connected_components(edges, "obj_id_a", "obj_id_b")
    sizes = comp.groupBy("group_id").agg(F.count("*").alias("n"))
    got = {r.node: (r.group_id, r.n) for r in comp.join(sizes, "group_id").collect()}
    assert got == _brute_groups(pts, m.ARCSEC)


def test_group_close_sources_laws(spark, odd):
    rows = mj.group_close_sources(spark, odd).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.group_id, []).append(r)
    for gid, members in by_group.items():
        assert min(x.obj_id for x in members) == gid
        assert all(x.group_size == len(members) >= 2 for x in members)


def test_modulo_partition_rule(spark, odd):
    df = layout.partition_by_sky(cj.indexed_deep(spark, odd), 16, 5, rule="modulo")
    for r in df.select("c5", "partition").distinct().collect():
        assert r.partition == r.c5 % 16


def test_cone_search_against_brute_force(spark, odd):
    import os

    import pandas as pd

    got = {(r.catalog, r.id) for r in mj.cone_search(spark, odd, 150.1, 2.2, 0.5).collect()}
    want = set()
    for name, table, id_col in (("deep", "deep_sources", "obj_id"), ("ir", "ir_sources", "src_id")):
        t = pd.read_parquet(os.path.join(odd, f"{table}.parquet")).drop_duplicates(id_col)
        for r in t.itertuples():
            ra, dec = getattr(r, "ra"), getattr(r, "dec")
            if ra is None or dec is None or not (math.isfinite(ra) and math.isfinite(dec)) or abs(dec) > 90:
                continue
            p1, p2 = math.radians(2.2), math.radians(dec)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(ra % 360 - 150.1) / 2) ** 2
            if 2 * math.asin(math.sqrt(min(1.0, h))) <= math.radians(0.5):
                want.add((name, getattr(r, id_col)))
    assert got == want and len(want) > 0


def test_group_job_with_crowded_position(spark, tmp_dir):
    import os

    rng = random.Random(9)
    rows = []
    # Made-up optical sources: 60 at one identical position, a chain, and loners.
    for i in range(60):
        rows.append((1000 + i, 150.1, 2.2))
    for j in range(4):
        rows.append((2000 + j, 150.1 + (j + 1) * 0.7 / 3600, 2.2))
    for k in range(30):
        rows.append((3000 + k, rng.uniform(0, 360), rng.uniform(-80, 80)))
    df = spark.createDataFrame(rows, "obj_id long, ra double, dec double").withColumn("field_id", F.lit(None).cast("long"))
    folder = os.path.join(tmp_dir, "cat")
    df.write.parquet(os.path.join(folder, "deep_sources.parquet"))
    got = {r.obj_id: (r.group_id, r.group_size) for r in mj.group_close_sources(spark, folder).collect()}
    assert got == _brute_groups(rows, m.ARCSEC)
    assert got[1059] == (1000, 64)


def test_nearest_counts_crowded_position(spark, tmp_dir):
    import os

    folder = os.path.join(tmp_dir, "cat")
    # Made-up catalogues: 50 optical sources at one position, one a little away, two infrared sources.
    deep = [(500 + i, 10.0, 20.0) for i in range(50)] + [(1, 10.0 + 1.0 / 3600, 20.0)]
    ir = [(7, 10.0 + 0.5 / 3600, 20.0), (8, 200.0, -30.0)]
    spark.createDataFrame(deep, "obj_id long, ra double, dec double").write.parquet(os.path.join(folder, "deep_sources.parquet"))
    spark.createDataFrame(ir, "src_id long, ra double, dec double").write.parquet(os.path.join(folder, "ir_sources.parquet"))
    near = {r.src_id: (r.obj_id, r.n_within) for r in mj.match_nearest(spark, folder).collect()}
    assert near == {7: (1, 51)} or near == {7: (500, 51)}
    hist = {r.n_counterparts: r.n_sources for r in mj.match_multiplicity(spark, folder).collect()}
    assert hist == {51: 1, 0: 1}
    assert [r.src_id for r in mj.unmatched_sources(spark, folder).collect()] == [8]


def test_a_long_chain_with_shuffled_ids_is_one_group(spark):
    ids = list(range(1000))
    random.Random(4).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = groups.connected_components(edges).collect()
    assert len(got) == 1000 and {r.group_id for r in got} == {0}


@pytest.mark.parametrize("task_edges", [7, 1 << 20])
def test_components_do_not_depend_on_what_a_task_holds(spark, task_edges):
    """Chains, a hub, a loop, a repeated edge and a null end, contracted in many tasks or in one."""
    rng = np.random.default_rng(5)
    names = rng.permutation(400) - 200
    chain = [(int(names[i]), int(names[i + 1])) for i in range(120)]
    hub = [(int(names[200]), int(names[i])) for i in range(201, 260)]
    edges = spark.createDataFrame([*chain, *hub, hub[0], (7, 7), (None, 3)], "a long, b long").repartition(6)
    got = {r.node: r.group_id for r in groups.connected_components(edges, task_edges=task_edges).collect()}
    first, second = int(names[:121].min()), int(names[200:260].min())
    assert got == {**{int(n): first for n in names[:121]}, **{int(n): second for n in names[200:260]}}
    assert groups.connected_components(edges.where("a = b"), task_edges=task_edges).isEmpty()
