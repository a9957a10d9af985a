"""The NESTED cell id as DuckDB SQL, for reference queries that check the Spark jobs.

``cell_ctes`` renders common-table-expression stages that add a cell column
to a source relation with ``theta``/``phi`` columns (radians). It follows the
same published formulas as ``healpix.with_pix`` but is evaluated by DuckDB's
own arithmetic and bit operations.
"""

from __future__ import annotations

USABLE = "isfinite(ra) AND dec >= -90 AND dec <= 90"
RA_WRAPPED = "(((ra % 360.0) + 360.0) % 360.0)"


def cell_ctes(src: str, order: int, out: str = "pix", prefix: str = "c") -> tuple[str, str]:
    """CTE text (without ``WITH``) adding ``out`` to ``src``, and the name of the last CTE."""
    n = 1 << order
    a, b, c, d = (f"{prefix}_{out}_{i}" for i in range(4))
    # Bit-spreading steps: shift and mask moving bit b of a coordinate to bit 2b.
    spread = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
              (2, 0x3333333333333333), (1, 0x5555555555555555))
    steps = [
        f"""{a} AS (SELECT *, cos(theta) AS _z, sin(theta) AS _sth,
            (((phi / (pi() / 2)) % 4.0) + 4.0) % 4.0 AS _tt FROM {src})""",
        f"""{b} AS (SELECT *,
            abs(_z) <= 2.0 / 3.0 AS _eq, _z >= 0 AS _north,
            CAST(least(floor(_tt), 3) AS BIGINT) AS _ntt,
            CAST(CASE WHEN abs(_z) <= 2.0 / 3.0 THEN floor({n}.0 * (0.5 + _tt) - {0.75 * n} * _z)
                 ELSE least(floor((_tt - least(floor(_tt), 3)) * ({n}.0 * _sth / sqrt((1 + abs(_z)) / 3.0))), {n - 1})
                 END AS BIGINT) AS _jp,
            CAST(CASE WHEN abs(_z) <= 2.0 / 3.0 THEN floor({n}.0 * (0.5 + _tt) + {0.75 * n} * _z)
                 ELSE least(floor((1 - (_tt - least(floor(_tt), 3))) * ({n}.0 * _sth / sqrt((1 + abs(_z)) / 3.0))), {n - 1})
                 END AS BIGINT) AS _jm
            FROM {a})""",
        f"""{c} AS (SELECT *,
            CASE WHEN _eq THEN
                CASE WHEN (_jp >> {order}) = (_jm >> {order}) THEN (_jp >> {order}) | 4
                     WHEN (_jp >> {order}) < (_jm >> {order}) THEN (_jp >> {order})
                     ELSE (_jm >> {order}) + 8 END
                 WHEN _north THEN _ntt ELSE _ntt + 8 END AS _face,
            CASE WHEN _eq THEN _jm & {n - 1} WHEN _north THEN {n - 1} - _jm ELSE _jp END AS _x0,
            CASE WHEN _eq THEN {n - 1} - (_jp & {n - 1}) WHEN _north THEN {n - 1} - _jp ELSE _jm END AS _y0
            FROM {b})""",
    ]
    prev = c
    for i, (shift, mask) in enumerate(spread):
        name = f"{prefix}_{out}_s{i}"
        steps.append(
            f"""{name} AS (SELECT * EXCLUDE (_x{i}, _y{i}),
                ((_x{i} | (_x{i} << {shift})) & {mask}) AS _x{i + 1},
                ((_y{i} | (_y{i} << {shift})) & {mask}) AS _y{i + 1} FROM {prev})"""
        )
        prev = name
    steps.append(
        f"""{d} AS (SELECT * EXCLUDE (_z, _sth, _tt, _eq, _north, _ntt, _jp, _jm, _face, _x5, _y5),
            (_face << {2 * order}) + _x5 + (_y5 << 1) AS {out} FROM {prev})"""
    )
    return ",\n".join(steps), d


def usable_sources(table: str, id_col: str, extra: str = "") -> str:
    """SQL for the distinct usable sources of a catalogue with wrapped RA, phi and theta."""
    more = f", {extra}" if extra else ""
    return f"""SELECT DISTINCT {id_col}, {RA_WRAPPED} AS ra, dec{more},
        radians({RA_WRAPPED}) AS phi, radians(90 - dec) AS theta
        FROM {table} WHERE {USABLE}"""


def indexed_sources(table: str, id_col: str, order: int = 15, extra: str = "", name: str = "src") -> tuple[str, str]:
    """CTE text for usable sources of ``table`` with their cell ``pix``, and the final CTE name."""
    base = f"{name}_base AS ({usable_sources(table, id_col, extra)})"
    ctes, last = cell_ctes(f"{name}_base", order, "pix", name)
    return base + ",\n" + ctes, last
