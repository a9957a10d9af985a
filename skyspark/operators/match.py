"""Cross-matching catalogues by angular distance.

Two strategies:

* **Same cell** (``same_cell_pairs``): pair sources sharing a NESTED cell, an
  equi-join on ``pix``. Cheap, but pairs straddling a cell edge are lost; kept
  for parity with existing pipelines together with their ``legacy_sep``
  distance, a planar formula applied to radian coordinates.
* **Exact** (``exact_pairs``): every pair closer than a radius, wherever cell
  edges fall. Positions become unit vectors bucketed on a 3-D grid whose cube
  side is twice the chord of the radius, so a search ball touches at most two
  cubes per axis. One side is expanded to the (at most eight) cubes its ball
  touches, the other stays in its own cube, and an equi-join on the packed
  cube key is followed by the exact great-circle test. Each pair is found
  once; RA wrap and the poles need no special case.

Both are plain shuffle joins; adaptive execution splits crowded keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp

# One arcsecond in radians.
ARCSEC = math.pi / 648000.0
# The parity radius used by the legacy matcher, in radians (about 7.16").
LEGACY_RADIUS = 0.000034722

_KEY_BITS = 21
_KEY_OFFSET = 1 << (_KEY_BITS - 1)


def legacy_sep(phi_l: Column, theta_l: Column, phi_r: Column, theta_r: Column) -> Column:
    """Planar distance as the legacy matcher computes it on radian inputs.

    ``sqrt(((phi_l - phi_r) * cos(radians((theta_l + theta_r) / 2)))^2 + (theta_l - theta_r)^2)``:
    the formula expects degrees and declination, so the cosine factor is
    nearly 1 and RA wrap is ignored. Kept only to reproduce that output.
    """
    d_phi = (phi_l - phi_r) * F.cos(F.radians((theta_l + theta_r) / F.lit(2.0)))
    return F.sqrt(d_phi * d_phi + (theta_l - theta_r) * (theta_l - theta_r))


def great_circle(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Great-circle distance in radians between positions in degrees (haversine)."""
    d1, d2 = F.radians(dec1), F.radians(dec2)
    s_dec = F.sin((d2 - d1) / F.lit(2.0))
    s_ra = F.sin(F.radians(ra2 - ra1) / F.lit(2.0))
    h = s_dec * s_dec + F.cos(d1) * F.cos(d2) * s_ra * s_ra
    return F.lit(2.0) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def same_cell_pairs(left: DataFrame, right: DataFrame, pix: str = "pix") -> DataFrame:
    """All pairs sharing a cell: an inner equi-join on ``pix``."""
    return left.join(right, pix, "inner")


def _grid(radius: float) -> tuple[float, float]:
    if not radius > 0:
        raise ValueError("radius must be positive")
    chord = 2.0 * math.sin(min(radius, math.pi) / 2.0)
    reach = chord * (1.0 + 1e-9) + 1e-15
    side = max(2.0 * reach, 1.0 / (_KEY_OFFSET - 3))  # larger cubes serve a tiny radius as well
    return side, reach


def _xyz(ra: Column, dec: Column) -> tuple[Column, Column, Column]:
    a, d = F.radians(ra), F.radians(dec)
    return F.cos(d) * F.cos(a), F.cos(d) * F.sin(a), F.sin(d)


def _pack(ix: Column, iy: Column, iz: Column) -> Column:
    off = F.lit(_KEY_OFFSET)
    return (
        F.shiftleft(ix + off, 2 * _KEY_BITS)
        .bitwiseOR(F.shiftleft(iy + off, _KEY_BITS))
        .bitwiseOR(iz + off)
    )


def grid_home(df: DataFrame, ra: str, dec: str, radius: float, key: str = "__cube") -> DataFrame:
    """Add the cube key holding each position."""
    side, _ = _grid(radius)
    x, y, z = _xyz(F.col(ra), F.col(dec))
    cell = [F.floor(c / F.lit(side)).cast("long") for c in (x, y, z)]
    return df.withColumn(key, _pack(*cell))


def grid_probe(df: DataFrame, ra: str, dec: str, radius: float, key: str = "__cube") -> DataFrame:
    """One row per cube the search ball of each position touches (one to eight)."""
    side, reach = _grid(radius)
    x, y, z = _xyz(F.col(ra), F.col(dec))
    staged = df.withColumns({"__gx": x, "__gy": y, "__gz": z})
    for axis in ("x", "y", "z"):
        c = F.col(f"__g{axis}")
        lo = F.floor((c - F.lit(reach)) / F.lit(side)).cast("long")
        hi = F.floor((c + F.lit(reach)) / F.lit(side)).cast("long")
        staged = staged.withColumn(f"__i{axis}", F.explode(F.sequence(lo, hi)))
    out = staged.withColumn(key, _pack(F.col("__ix"), F.col("__iy"), F.col("__iz")))
    return out.drop("__gx", "__gy", "__gz", "__ix", "__iy", "__iz")


def exact_pairs(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    left_pos: tuple[str, str],
    right_pos: tuple[str, str],
    sep: str = "sep",
) -> DataFrame:
    """All pairs with great-circle separation strictly below ``radius`` (radians).

    ``left`` and ``right`` must have disjoint column names; ``left_pos`` and
    ``right_pos`` name their RA and Dec columns (degrees). Pass the smaller
    input as ``left``: it is the side expanded to up to eight rows.
    """
    return pairs_by_cube(grid_probe(left, *left_pos, radius), grid_home(right, *right_pos, radius), radius, left_pos, right_pos, sep)


def pairs_by_cube(
    probes: DataFrame,
    homes: DataFrame,
    radius: float,
    left_pos: tuple[str, str],
    right_pos: tuple[str, str],
    sep: str = "sep",
    key: str = "__cube",
) -> DataFrame:
    """``exact_pairs`` of inputs that ``grid_probe`` and ``grid_home`` have given their cubes for this ``radius``."""
    joined = probes.join(homes, key)
    d = great_circle(F.col(left_pos[0]), F.col(left_pos[1]), F.col(right_pos[0]), F.col(right_pos[1]))
    return joined.withColumn(sep, d).where(F.col(sep) < F.lit(radius)).drop(key)


def self_pairs(df: DataFrame, id_col: str, radius: float, ra: str = "ra", dec: str = "dec") -> DataFrame:
    """Unordered pairs of different rows closer than ``radius``: ``<id>_a < <id>_b, sep``.

    Each row probes only the touched cubes whose key is not below its own
    cube's key. Two close points touch each other's cubes, so a pair in
    different cubes is found exactly once, from the lower cube, and a pair in
    one cube once more by ordering the ids: about half the probe rows and
    half the join output of probing every touched cube.
    """
    a = grid_home(
        df.select(F.col(id_col).alias("id_a"), F.col(ra).alias("ra_a"), F.col(dec).alias("dec_a")),
        "ra_a", "dec_a", radius, key="__home",
    )
    probes = grid_probe(a, "ra_a", "dec_a", radius).where(F.col("__cube") >= F.col("__home"))
    b = grid_home(
        df.select(F.col(id_col).alias("id_b"), F.col(ra).alias("ra_b"), F.col(dec).alias("dec_b")),
        "ra_b", "dec_b", radius,
    )
    joined = probes.join(b, "__cube").where(
        (F.col("__cube") != F.col("__home")) | (F.col("id_a") < F.col("id_b"))
    )
    d = great_circle(F.col("ra_a"), F.col("dec_a"), F.col("ra_b"), F.col("dec_b"))
    pairs = joined.withColumn("sep", d).where((F.col("sep") < F.lit(radius)) & (F.col("id_a") != F.col("id_b")))
    return pairs.select(
        F.least("id_a", "id_b").alias(f"{id_col}_a"), F.greatest("id_a", "id_b").alias(f"{id_col}_b"), "sep"
    )


def collapse_positions(df: DataFrame, id_col: str, ra: str = "ra", dec: str = "dec") -> DataFrame:
    """One row per distinct position: its smallest id and ``n_here``, the rows sharing it.

    Matching against collapsed positions keeps "nearest, ties by smaller id",
    counts (sum ``n_here``) and existence exact, while a position shared by
    a huge number of rows costs one row instead of that many pairs. The
    grouping combines map-side, so the crowded position never meets one task.
    """
    return df.groupBy(ra, dec).agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("n_here"))


def nearest(
    pairs: DataFrame, left_id: str, right_id: str, sep: str = "sep", weight: str | None = None
) -> DataFrame:
    """Per left id the nearest right id (ties by smaller id), its ``sep`` and ``n_within``.

    ``weight`` names a column counting how many right rows each pair stands
    for (see ``collapse_positions``); without it every pair counts once.
    """
    best = F.min(F.struct(F.col(sep).alias("s"), F.col(right_id).alias("r")))
    n = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return pairs.groupBy(left_id).agg(best.alias("__b"), n.alias("n_within")).select(
        left_id, F.col("__b.r").alias(right_id), F.col("__b.s").alias(sep), "n_within"
    )


def counterpart_counts(left: DataFrame, pairs: DataFrame, left_id: str, weight: str | None = None) -> DataFrame:
    """Every left row with ``k``, its number of partners (zero included)."""
    n = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    k = pairs.groupBy(left_id).agg(n.alias("k"))
    return left.join(k, left_id, "left").fillna(0, ["k"])


METRICS = ("haversine", "planar", "planar_radians", "legacy")


def separation(metric: str, ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Distance between two positions under a named metric.

    Inputs are RA and Dec in degrees, except ``legacy``, which takes
    ``phi, theta, phi, theta`` in radians as the legacy pipeline stored them.

    * ``haversine``: great-circle distance in radians (the correct one);
    * ``planar``: ``sqrt((dRA cos(mean Dec))^2 + dDec^2)`` in degrees, RA wrap ignored;
    * ``planar_radians``: ``planar`` converted to radians;
    * ``legacy``: the planar formula applied to radian coordinates.
    """
    if metric == "haversine":
        return great_circle(ra1, dec1, ra2, dec2)
    if metric in ("planar", "planar_radians"):
        d_ra = (ra1 - ra2) * F.cos(F.radians((dec1 + dec2) / F.lit(2.0)))
        planar = F.sqrt(d_ra * d_ra + (dec1 - dec2) * (dec1 - dec2))
        return planar if metric == "planar" else F.radians(planar)
    if metric == "legacy":
        return legacy_sep(ra1, dec1, ra2, dec2)
    raise ValueError(f"metric must be one of {METRICS}")


def match_sources(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    left_id: str,
    right_id: str,
    mode: str = "exact",
    metric: str = "haversine",
    order: int = 15,
) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows (each ``<id>, ra, dec`` in degrees) closer than ``radius``.

    ``mode='exact'`` finds every pair on the sphere (grid join, haversine
    only); ``mode='same_cell'`` pairs only rows sharing a NESTED cell at
    ``order`` and measures them with ``metric`` (``radius`` in that metric's
    unit). Returns ``<left_id>, <right_id>, sep`` plus both positions as
    ``ra_left, dec_left, ra_right, dec_right``. Only pairs strictly below the
    radius are kept; all of them, not only the nearest.
    """
    lpos = left.select(left_id, F.col("ra").alias("ra_left"), F.col("dec").alias("dec_left"))
    rpos = right.select(right_id, F.col("ra").alias("ra_right"), F.col("dec").alias("dec_right"))
    if mode == "exact":
        if metric != "haversine":
            raise ValueError("exact mode measures great-circle distance")
        return exact_pairs(lpos, rpos, radius, ("ra_left", "dec_left"), ("ra_right", "dec_right"))
    if mode != "same_cell":
        raise ValueError("mode must be 'exact' or 'same_cell'")
    li = hp.with_radec_pix(lpos, "ra_left", "dec_left", order)
    ri = hp.with_radec_pix(rpos, "ra_right", "dec_right", order)
    pairs = same_cell_pairs(li, ri)
    if metric == "legacy":
        d = legacy_sep(
            hp.phi_from_ra(F.col("ra_left")), hp.theta_from_dec(F.col("dec_left")),
            hp.phi_from_ra(F.col("ra_right")), hp.theta_from_dec(F.col("dec_right")),
        )
    else:
        d = separation(metric, F.col("ra_left"), F.col("dec_left"), F.col("ra_right"), F.col("dec_right"))
    return pairs.withColumn("sep", d).where(F.col("sep") < F.lit(radius))
