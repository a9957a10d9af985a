"""Catalogue tables: loading, position validation, de-duplication, cleaning.

Both survey catalogues arrive with exact repeated rows, right ascensions
outside [0, 360) and unusable declinations. Every job starts from the same
validated view: one row per source id with a finite RA wrapped into [0, 360)
and a finite Dec within [-90, 90]. Rows failing that go to a quarantine with a
reason instead of disappearing silently.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyspark.functions import healpix as hp

INF = float("inf")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``, with a given schema if there is one."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_finite(c: Column) -> Column:
    """True for a finite double; false for NaN and infinities; null for null.

    Spark orders NaN above +infinity, so two plain comparisons reject NaN and
    both infinities, and plain comparisons push down to the Parquet scan. In a
    filter a null counts as false.
    """
    return (c > F.lit(-INF)) & (c < F.lit(INF))


def usable_position(ra: str | Column = "ra", dec: str | Column = "dec") -> Column:
    """A position that can be indexed: finite RA, finite Dec within [-90, 90].

    Written as comparisons so that it reaches the Parquet scan; null inputs
    give null (false in a filter). Wrap in ``coalesce`` to use it as a value.
    """
    ra_c = F.col(ra) if isinstance(ra, str) else ra
    dec_c = F.col(dec) if isinstance(dec, str) else dec
    return is_finite(ra_c) & (dec_c >= F.lit(-90.0)) & (dec_c <= F.lit(90.0))


def is_usable(ra: str | Column = "ra", dec: str | Column = "dec") -> Column:
    """``usable_position`` as a non-null boolean value."""
    return F.coalesce(usable_position(ra, dec), F.lit(False))


def position_problem(ra: str = "ra", dec: str = "dec") -> Column:
    """Why a position cannot be used, or null when it can."""
    ra_c, dec_c = F.col(ra), F.col(dec)
    return (
        F.when(ra_c.isNull(), F.lit("ra_null"))
        .when(~is_finite(ra_c), F.lit("ra_not_finite"))
        .when(dec_c.isNull(), F.lit("dec_null"))
        .when(~is_finite(dec_c), F.lit("dec_not_finite"))
        .when(~dec_c.between(-90.0, 90.0), F.lit("dec_out_of_range"))
    )


def near_point(ra0: float, dec0: float, radius_deg: float, ra: str = "ra", dec: str = "dec") -> Column:
    """A coarse RA/Dec box around a point that contains the cone of ``radius_deg``.

    Plain range predicates on the stored columns, so Parquet skips row groups
    outside it. Stored RA may be off by a multiple of 360, so the RA range is
    tested at the three windings; near a pole only Dec is constrained.
    """
    lo, hi = dec0 - radius_deg, dec0 + radius_deg
    cond = (F.col(dec) >= F.lit(lo)) & (F.col(dec) <= F.lit(hi))
    edge = max(abs(lo), abs(hi))
    if edge >= 89.0:
        return cond
    half = radius_deg / math.cos(math.radians(edge))
    if half >= 180.0:
        return cond
    ra0 = ra0 % 360.0
    wound = None
    for shift in (-360.0, 0.0, 360.0):
        r = (F.col(ra) >= F.lit(ra0 - half + shift)) & (F.col(ra) <= F.lit(ra0 + half + shift))
        wound = r if wound is None else wound | r
    return cond & wound


def positions(df: DataFrame, id_col: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per id with a usable position: ``id, ra`` (wrapped) ``, dec`` and ``extra``.

    Repeated rows of one id are exact copies, so the filter runs first (and
    reaches the Parquet scan) and a distinct on the few kept columns follows.
    """
    cols = [id_col, "ra", "dec", *extra]
    return (
        df.select(*cols)
        .where(usable_position())
        .dropDuplicates([id_col])
        .withColumn("ra", hp.wrap_ra(F.col("ra")))
    )


def with_spherical(df: DataFrame, ra: str = "ra", dec: str = "dec") -> DataFrame:
    """Add ``phi`` = radians(ra mod 360) and ``theta`` = radians(90 - dec)."""
    return df.withColumns(
        {"phi": hp.phi_from_ra(F.col(ra)), "theta": hp.theta_from_dec(F.col(dec))}
    )


def indexed(df: DataFrame, order: int = 15, ra: str = "ra", dec: str = "dec", out: str = "pix") -> DataFrame:
    """Add ``phi``, ``theta`` and the NESTED cell at ``order``."""
    return hp.with_pix(with_spherical(df, ra, dec), "theta", "phi", order, out)


def deep_positions(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct usable optical sources: ``obj_id, ra, dec`` plus ``extra``."""
    return positions(read_table(spark, data_dir, "deep_sources"), "obj_id", extra)


def ir_positions(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct usable near-infrared sources: ``src_id, ra, dec`` plus ``extra``."""
    return positions(read_table(spark, data_dir, "ir_sources"), "src_id", extra)


def strip_ws(c: Column) -> Column:
    """Leading and trailing white space removed, Unicode spaces included.

    ``trim`` removes only the ASCII space; catalogue text also carries tabs
    and no-break spaces.
    """
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalise_type(c: Column) -> Column:
    """Object type trimmed and upper-cased; empty becomes null."""
    t = F.upper(strip_ws(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


DEEP_COLUMNS = (
    "obj_id", "field_id", "run", "camcol", "ra", "dec", "ra_err", "dec_err",
    "mag_u", "mag_g", "mag_r", "mag_i", "mag_z", "obj_type", "flags", "obs_time", "loaded_at",
)
IR_COLUMNS = ("src_id", "designation", "ra", "dec", "j_mag", "h_mag", "k_mag", "ph_qual", "obs_time")


def judge_deep(df: DataFrame) -> DataFrame:
    """One row per optical object with the ``reason`` why its position is unusable, null if it is usable."""
    return df.select(*DEEP_COLUMNS).dropDuplicates(["obj_id"]).withColumn("reason", position_problem())


def judge_ir(df: DataFrame) -> DataFrame:
    """One row per near-infrared source with the ``reason`` why its position is unusable, null if it is usable."""
    return df.select(*IR_COLUMNS).dropDuplicates(["src_id"]).withColumn("reason", position_problem())


def accepted_sources(judged: DataFrame) -> DataFrame:
    """The judged rows with a usable position, RA wrapped and object types normalised."""
    clean = judged.where(F.col("reason").isNull()).drop("reason").withColumn("ra", hp.wrap_ra(F.col("ra")))
    return clean.withColumn("obj_type", normalise_type(F.col("obj_type"))) if "obj_type" in clean.columns else clean


def rejected_sources(judged: DataFrame) -> DataFrame:
    """``<id>, ra, dec, reason`` of the judged rows whose position is unusable; the id is the first column."""
    return judged.where(F.col("reason").isNotNull()).select(judged.columns[0], "ra", "dec", "reason")
