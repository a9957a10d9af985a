"""HEALPix NESTED cell ids as native Spark column expressions.

The sphere is cut into 12 base faces, each split into ``4**order`` equal-area
cells (Gorski et al. 2005, ApJ 622, 759). A cell id at ``order`` is
``face * 4**order + interleave(x, y)`` with ``x`` on the even bits, so that
every coarser ancestor is a right shift of the id and every cell's
descendants form one contiguous id range.

Everything here is built from ``pyspark.sql.functions``: the index runs
inside whole-stage code generation, never in Python. Intermediate values are
staged as separate projections (``with_pix``) so that Catalyst evaluates each
once instead of inlining a tree that doubles at every bit-spreading step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ORDER = 29
HALF_PI = math.pi / 2.0
TWO_PI = 2.0 * math.pi
# Full sphere in square degrees, 4 pi (180 / pi)^2 = 129600 / pi.
SPHERE_SQ_DEG = 41252.96124941928

# SPREAD_BYTE[b] holds the 8 bits of b moved to the even bit positions
# 0, 2, ..., 14: reading b's binary digits as a base-4 number does exactly that.
SPREAD_BYTE = tuple(int(format(b, "b"), 4) for b in range(256))


def _check_order(order: int) -> None:
    if not isinstance(order, int) or not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be an int in 0..{MAX_ORDER}, got {order!r}")


def n_cells(order: int) -> int:
    """Number of cells on the sphere at ``order``."""
    _check_order(order)
    return 12 * 4**order


def cell_area_sq_deg(order: int) -> float:
    """Area of one cell at ``order`` in square degrees."""
    return SPHERE_SQ_DEG / n_cells(order)


def ancestor(pix: Column | str, order: int, to_order: int) -> Column:
    """Ancestor at ``to_order`` of a cell id at ``order``."""
    _check_order(order)
    _check_order(to_order)
    if to_order > order:
        raise ValueError("to_order must not exceed order")
    return F.shiftright(F.col(pix) if isinstance(pix, str) else pix, 2 * (order - to_order))


def quadrant(pix: Column | str, order: int, parent_order: int) -> Column:
    """Digit (0..3) at ``parent_order + 1`` of a cell id at ``order``."""
    if parent_order >= order:
        raise ValueError("parent_order must be below order")
    p = F.col(pix) if isinstance(pix, str) else pix
    return F.shiftright(p, 2 * (order - parent_order - 1)).bitwiseAND(F.lit(3))


def cell_range(cell: int, cell_order: int, order: int) -> tuple[int, int]:
    """Inclusive id range at ``order`` of the descendants of ``cell``."""
    shift = 2 * (order - cell_order)
    return cell << shift, ((cell + 1) << shift) - 1


def phi_from_ra(ra: Column) -> Column:
    """Longitude in radians in [0, 2 pi) of a right ascension in degrees."""
    return F.radians(wrap_ra(ra))


def theta_from_dec(dec: Column) -> Column:
    """Colatitude in radians of a declination in degrees."""
    return F.radians(F.lit(90.0) - dec)


def wrap_ra(ra: Column) -> Column:
    """Right ascension taken modulo 360 into [0, 360)."""
    # pmod of doubles computes ((a % n) + n) % n, which stays below n.
    return F.pmod(ra, F.lit(360.0))


def with_pix(
    df: DataFrame,
    theta: str,
    phi: str,
    order: int = 15,
    out: str = "pix",
) -> DataFrame:
    """Add the NESTED cell id at ``order`` of (colatitude, longitude) in radians.

    ``theta`` in [0, pi] and ``phi`` any finite longitude. Callers filter
    unusable positions first; a null input gives the id -1, never a valid cell.
    """
    _check_order(order)
    nside = float(1 << order)
    nside_l = 1 << order
    t = "__hp_"
    th, ph = F.col(theta), F.col(phi)
    staged = df.withColumns(
        {
            f"{t}z": F.cos(th),
            f"{t}sth": F.sin(th),
            # pmod of doubles lands in [0, 4): a tiny negative wraps to 0.
            f"{t}tt": F.pmod(ph / F.lit(HALF_PI), F.lit(4.0)),
        }
    )
    z, sth, tt = F.col(f"{t}z"), F.col(f"{t}sth"), F.col(f"{t}tt")
    za = F.abs(z)
    equatorial = za <= F.lit(2.0 / 3.0)

    # Equatorial belt: indices along the two diagonal edge directions.
    eq_jp = F.floor(F.lit(nside) * (F.lit(0.5) + tt) - F.lit(0.75 * nside) * z)
    eq_jm = F.floor(F.lit(nside) * (F.lit(0.5) + tt) + F.lit(0.75 * nside) * z)
    # Polar caps: sin(theta) / sqrt((1 + |z|) / 3) equals sqrt(3 (1 - |z|))
    # without the cancellation near the poles.
    ntt = F.least(F.floor(tt), F.lit(3.0))
    tp = tt - ntt
    tmp = F.lit(nside) * sth / F.sqrt((F.lit(1.0) + za) / F.lit(3.0))
    pol_jp = F.least(F.floor(tp * tmp), F.lit(nside - 1.0))
    pol_jm = F.least(F.floor((F.lit(1.0) - tp) * tmp), F.lit(nside - 1.0))

    staged = staged.withColumns(
        {
            f"{t}eq": equatorial,
            f"{t}jp": F.when(equatorial, eq_jp).otherwise(pol_jp).cast("long"),
            f"{t}jm": F.when(equatorial, eq_jm).otherwise(pol_jm).cast("long"),
            f"{t}ntt": ntt.cast("long"),
            f"{t}north": z >= 0,
        }
    )
    eq_c, jp, jm = F.col(f"{t}eq"), F.col(f"{t}jp"), F.col(f"{t}jm")
    ntt_c, north = F.col(f"{t}ntt"), F.col(f"{t}north")
    mask = F.lit(nside_l - 1)
    ifp = F.shiftright(jp, order)
    ifm = F.shiftright(jm, order)
    eq_face = (
        F.when(ifp == ifm, ifp.bitwiseOR(F.lit(4)))
        .when(ifp < ifm, ifp)
        .otherwise(ifm + F.lit(8))
    )
    face = F.when(eq_c, eq_face).when(north, ntt_c).otherwise(ntt_c + F.lit(8))
    ix = (
        F.when(eq_c, jm.bitwiseAND(mask))
        .when(north, F.lit(nside_l - 1) - jm)
        .otherwise(jp)
    )
    iy = (
        F.when(eq_c, F.lit(nside_l - 1) - jp.bitwiseAND(mask))
        .when(north, F.lit(nside_l - 1) - jp)
        .otherwise(jm)
    )
    staged = staged.withColumns({f"{t}face": face, f"{t}x": ix, f"{t}y": iy})
    pix = (
        F.shiftleft(F.col(f"{t}face"), 2 * order)
        + spread_bits(F.col(f"{t}x"), order)
        + F.shiftleft(spread_bits(F.col(f"{t}y"), order), 1)
    )
    # Non-nullable, so joins on the cell infer no null filter that Catalyst
    # would push down through (and re-inline) the staged projections.
    pix = F.coalesce(pix, F.lit(-1).cast("long"))
    staged = staged.withColumn(out, pix)
    return staged.drop(*[c for c in staged.columns if c.startswith(t)])


def spread_bits(v: Column, order: int) -> Column:
    """Bits of ``v`` (below ``2**order``) moved to even positions, one table lookup per byte."""
    if order == 0:
        return F.lit(0).cast("long")
    table = F.array(*[F.lit(x).cast("long") for x in SPREAD_BYTE])
    out = None
    for k in range((order + 7) // 8):
        byte = F.shiftright(v, 8 * k).bitwiseAND(F.lit(255)).cast("int")
        part = F.shiftleft(F.element_at(table, byte + F.lit(1)), 16 * k)
        out = part if out is None else out + part
    return out


def with_radec_pix(
    df: DataFrame, ra: str = "ra", dec: str = "dec", order: int = 15, out: str = "pix"
) -> DataFrame:
    """Add the NESTED cell id at ``order`` of a position in degrees."""
    t = "__hp_ang_"
    staged = df.withColumns(
        {f"{t}theta": theta_from_dec(F.col(dec)), f"{t}phi": phi_from_ra(F.col(ra))}
    )
    return with_pix(staged, f"{t}theta", f"{t}phi", order, out).drop(f"{t}theta", f"{t}phi")


def with_center(df: DataFrame, order: int, pix: str = "pix", ra: str = "ra", dec: str = "dec") -> DataFrame:
    """Add the centre of each cell, in degrees."""
    _check_order(order)
    p = F.col(pix)
    x, y = (sum((F.shiftright(p, 2 * k + odd).bitwiseAND(F.lit(1)) * F.lit(1 << k) for k in range(order)), F.lit(0)) for odd in (0, 1))
    face = F.shiftright(p, 2 * order)
    side = F.lit(float(1 << order))
    out = df.withColumns({"__face": face, "__x": (x + F.lit(0.5)) / side, "__y": (y + F.lit(0.5)) / side})
    # Distance from the north pole and the face's middle longitude, in units of a face's half diagonal.
    down = F.floor(F.col("__face") / 4) + 2 - F.col("__x") - F.col("__y")
    middle = F.col("__face") % 4 * 2 + F.when(F.floor(F.col("__face") / 4) == 1, 0).otherwise(1)
    out = out.withColumns({"__down": down, "__middle": middle})
    ring = F.least(F.col("__down"), 4 - F.col("__down"), F.lit(1.0))  # shorter than 1 in the polar caps
    cap = F.lit(1.0) - ring * ring / 3
    z = F.when(F.col("__down") < 1, cap).when(F.col("__down") > 3, -cap).otherwise((2 - F.col("__down")) * 2 / 3)
    turn = (F.col("__middle") + (F.col("__x") - F.col("__y")) / ring) * 45
    return out.withColumns({ra: wrap_ra(turn), dec: F.degrees(F.asin(z))}).drop("__face", "__x", "__y", "__down", "__middle")


def pix_of_point(ra_deg: float, dec_deg: float, order: int) -> int:
    """Cell id of one fixed position, e.g. a region named by a query parameter.

    A plain-Python twin of ``with_pix`` for a single constant, so that a cell
    parameter can become a literal range predicate that reaches the file scan.
    """
    _check_order(order)
    nside = 1 << order
    theta = math.radians(90.0 - dec_deg)
    phi = math.radians(ra_deg % 360.0)
    z = math.cos(theta)
    za = abs(z)
    tt = (phi / HALF_PI) % 4.0
    if za <= 2.0 / 3.0:
        jp = math.floor(nside * (0.5 + tt) - 0.75 * nside * z)
        jm = math.floor(nside * (0.5 + tt) + 0.75 * nside * z)
        ifp, ifm = jp >> order, jm >> order
        face = (ifp | 4) if ifp == ifm else (ifp if ifp < ifm else ifm + 8)
        ix, iy = jm & (nside - 1), nside - 1 - (jp & (nside - 1))
    else:
        ntt = min(math.floor(tt), 3)
        tp = tt - ntt
        tmp = nside * math.sin(theta) / math.sqrt((1.0 + za) / 3.0)
        jp = min(math.floor(tp * tmp), nside - 1)
        jm = min(math.floor((1.0 - tp) * tmp), nside - 1)
        if z >= 0:
            face, ix, iy = ntt, nside - 1 - jm, nside - 1 - jp
        else:
            face, ix, iy = ntt + 8, jp, jm
    bits = 0
    for b in range(order):
        bits |= ((ix >> b) & 1) << (2 * b)
        bits |= ((iy >> b) & 1) << (2 * b + 1)
    return (face << (2 * order)) + bits
