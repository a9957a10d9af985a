"""Footprints: goldens, the grouped view, row assignment and brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from skyspark.operators import cells
from skyspark.operators import footprint as fpm

# The 59 ids of a small order-2 sample: 0-6, 9, 11-31, 38, 48-69, with 3
# four times and 0, 6, 11, 16 twice.
SMALL_IDS = (
    list(range(0, 7)) + [9] + list(range(11, 32)) + [38] + list(range(48, 70)) + [3, 3, 3, 0, 6, 11, 16]
)


def _frame(spark, ids, partitions=8):
    rows = [(i, p) for i, p in enumerate(ids)]
    return spark.createDataFrame(rows, "id long, pix long").repartition(partitions)


def _as_sets(fp):
    out = {}
    for r in fp.collect():
        out.setdefault(r.cell_order, set()).add(r.pix)
    return out


def test_small_sample_footprint(spark):
    fp = fpm.footprint(_frame(spark, SMALL_IDS), leaf_order=2, min_order=0, order=2)
    assert _as_sets(fp) == {2: {4, 5, 6, 9, 11, 38, 68, 69}, 1: {0, 3, 16}, 0: {1, 3}}
    totals = {r.cell_order: r.n_sources for r in fpm.level_totals(fp).collect()}
    assert totals == {2: 10, 1: 16, 0: 33}


def test_small_sample_grouped(spark):
    g = fpm.footprint_grouped(_frame(spark, SMALL_IDS), leaf_order=2, min_order=0, order=2)
    got = {(r.parent_order, r.parent): (r.counts, r.full) for r in g.collect()}
    assert got == {
        (1, 1): ([1, 1, 2, 0], False),
        (1, 2): ([0, 1, 0, 2], False),
        (1, 9): ([0, 0, 1, 0], False),
        (1, 17): ([1, 1, 0, 0], False),
        (0, 0): ([1, 0, 0, 1], False),
        (0, 4): ([1, 0, 0, 0], False),
        (0, 1): ([1, 1, 1, 1], True),
        (0, 3): ([1, 1, 1, 1], True),
    }


def test_small_sample_histogram_on_several_partitions(spark):
    for parts in (1, 8):
        h = cells.child_histogram(_frame(spark, SMALL_IDS, parts), parent_order=0, id_col="id", order=2)
        got = {r.parent: r.counts for r in h.collect()}
        assert got == {0: [8, 4, 3, 4], 1: [5, 4, 4, 4], 2: [0, 1, 0, 0], 3: [4, 4, 4, 4], 4: [4, 2, 0, 0]}


def test_integer_footprint(spark):
    ids = list(range(1, 25)) + [2, 3, 4, 5, 6]
    fp = fpm.footprint(_frame(spark, ids), leaf_order=2, min_order=0, order=2)
    assert _as_sets(fp) == {2: {1, 2, 3, 24}, 1: {1, 2, 3, 4, 5}}


def _brute_footprint(leaves: set[int], leaf_order: int, min_order: int) -> set[tuple[int, int]]:
    out = set()
    for leaf in leaves:
        best = (leaf_order, leaf)
        for k in range(leaf_order - 1, min_order - 1, -1):
            cell = leaf >> (2 * (leaf_order - k))
            span = 4 ** (leaf_order - k)
            if all(x in leaves for x in range(cell * span, (cell + 1) * span)):
                best = (k, cell)
            else:
                break
        out.add(best)
    return out


def test_random_footprints_match_brute_force(spark):
    rng = random.Random(7)
    for density in (0.3, 0.8, 0.97):
        leaves = {p for p in range(12 * 4**3) if rng.random() < density}
        ids = sorted(leaves) + rng.sample(sorted(leaves), 20)
        df = _frame(spark, ids)
        fp = fpm.footprint(df, leaf_order=3, min_order=1, order=3)
        got = {(r.cell_order, r.pix) for r in fp.collect()}
        assert got == _brute_footprint(leaves, 3, 1)
        assert fp.agg(F.sum("n_sources")).first()[0] == len(ids)
        assigned = fpm.assign_footprint_level(df, leaf_order=3, min_order=1, order=3)
        assert assigned.count() == len(ids)
        regrouped = assigned.groupBy("cell_order", "cell").count().collect()
        assert {(r.cell_order, r.cell) for r in regrouped} == got


def test_whole_sky_and_single_order(spark):
    ids = list(range(12 * 4**2))
    fp = fpm.footprint(_frame(spark, ids), leaf_order=2, min_order=0, order=2)
    assert _as_sets(fp) == {0: set(range(12))}
    same = fpm.footprint(_frame(spark, [5, 6]), leaf_order=2, min_order=2, order=2)
    assert _as_sets(same) == {2: {5, 6}}


def test_overlap_and_difference(spark):
    a = _frame(spark, list(range(0, 16)) + [40])
    b = _frame(spark, [0, 1, 2, 3, 4, 5, 40, 41])
    ov = {(r.cell_order, r.pix) for r in fpm.overlap(a, b, 2, 0, 2).collect()}
    assert ov == {(1, 0), (2, 4), (2, 5), (2, 40)}
    diff = {(r.cell_order, r.pix, r.n_leaves) for r in fpm.difference(a, b, 2, 0, 2).collect()}
    assert diff == {(2, 6, 1), (2, 7, 1), (1, 2, 4), (1, 3, 4)}
