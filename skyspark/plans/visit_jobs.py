"""Jobs over repeated visits: completeness, vanished and moving objects, and the calibration of brightness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.functions import healpix_sql as hsql
from skyspark.operators import tracks
from skyspark.operators import visits as vis
from skyspark.operators.match import ARCSEC, LEGACY_RADIUS
from skyspark.sources import catalogs as cat

MIN_VISITS = 3
TRACK_HOURS = 4.0
TRACK_RATE = 60.0  # arcsec per hour; main-belt asteroids move at about half of that


def measured_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usable sources of all visits: ``source_id, ra, dec, visit_id, mag``."""
    return cat.positions(cat.read_table(spark, data_dir, "visit_sources"), "source_id", ("visit_id", "mag"))


def bright_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usable optical objects whose brightness is known: ``obj_id, ra, dec, mag_r``."""
    return cat.deep_positions(spark, data_dir, ("mag_r",)).where(cat.is_finite(F.col("mag_r")))


def visit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit and whole magnitude, the share of the catalogued objects in view that the visit found.

    A visit whose share falls at magnitudes that others reach was disturbed, by cloud for example.
    """
    visits = cat.read_table(spark, data_dir, "visits")
    return vis.completeness(visits, measured_sources(spark, data_dir), bright_objects(spark, data_dir), LEGACY_RADIUS)


def vanished_objects(spark: SparkSession, data_dir: str, min_visits: int = MIN_VISITS) -> DataFrame:
    """Catalogued objects that several visits were deep enough to show, though none found anything there."""
    visits = cat.read_table(spark, data_dir, "visits")
    return vis.vanished(visits, measured_sources(spark, data_dir), bright_objects(spark, data_dir), LEGACY_RADIUS, min_visits)


def calibrate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brightness offset of every visit, from the objects that several visits measured."""
    measured = measured_sources(spark, data_dir).where(cat.is_finite(F.col("mag")))
    return vis.zero_points(vis.assign_objects(measured, cat.deep_positions(spark, data_dir), LEGACY_RADIUS))


def link_moving_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving objects such as asteroids: three sources of one night, unknown to the catalogue, that advance steadily."""
    times = cat.read_table(spark, data_dir, "visits").select("visit_id", F.col("start_time").alias("time"))
    unknown = tracks.without_object(measured_sources(spark, data_dir), cat.deep_positions(spark, data_dir), LEGACY_RADIUS)
    return tracks.link_tracks(unknown.join(times, "visit_id"), TRACK_HOURS, TRACK_RATE, LEGACY_RADIUS, ARCSEC)


# ---- reference SQL (DuckDB, tables as views under their names) --------------------


def _apart(a: str, ra: str, dec: str) -> str:
    """Great-circle distance in radians from ``a``'s position."""
    return (
        f"2 * asin(sqrt(least(1.0, pow(sin(radians({a}.dec - {dec}) / 2), 2)"
        f" + cos(radians({a}.dec)) * cos(radians({dec})) * pow(sin(radians({a}.ra - {ra}) / 2), 2))))"
    )


_OBJECTS = f"""objects AS (SELECT DISTINCT obj_id, {hsql.RA_WRAPPED} AS ra, dec, mag_r FROM deep_sources
      WHERE {hsql.USABLE} AND isfinite(mag_r)),
    sources AS (SELECT DISTINCT source_id, visit_id, {hsql.RA_WRAPPED} AS ra, dec FROM visit_sources WHERE {hsql.USABLE}),
    seen AS (SELECT o.*, v.visit_id, v.start_time, v.mag_limit FROM objects o JOIN visits v
      ON o.dec BETWEEN v.dec_center - v.radius_deg - 0.001 AND v.dec_center + v.radius_deg + 0.001
      WHERE {_apart("o", "v.ra_center", "v.dec_center")} <= radians(v.radius_deg)),
    hits AS (SELECT DISTINCT o.obj_id, s.visit_id FROM objects o JOIN sources s ON s.dec BETWEEN o.dec - 0.002 AND o.dec + 0.002
      WHERE {_apart("o", "s.ra", "s.dec")} < {LEGACY_RADIUS})"""
VISIT_COMPLETENESS_SQL = f"""WITH {_OBJECTS}
    SELECT s.visit_id, CAST(floor(s.mag_r) AS INTEGER) AS mag_step, count(*) AS n_objects, count(h.obj_id) AS n_found,
    count(h.obj_id) / count(*) AS share FROM seen s LEFT JOIN hits h ON h.obj_id = s.obj_id AND h.visit_id = s.visit_id GROUP BY 1, 2"""
VANISHED_OBJECTS_SQL = f"""WITH {_OBJECTS}
    SELECT obj_id, count(*) AS n_visits, max(start_time) AS last_visit FROM seen
    WHERE mag_r < mag_limit AND obj_id NOT IN (SELECT obj_id FROM hits) GROUP BY 1 HAVING count(*) >= {MIN_VISITS}"""


def _chord(a: str, x: str, y: str, z: str) -> str:
    """Angle in radians between the unit vectors of ``a`` and ``(x, y, z)``."""
    return f"2 * asin(least(1.0, sqrt(pow({a}.x - {x}, 2) + pow({a}.y - {y}, 2) + pow({a}.z - {z}, 2)) / 2))"


_WAY = [f"(sin((1 - part) * sep) * x1.{c} + sin(part * sep) * x3.{c}) / sin(sep)" for c in "xyz"]
LINK_MOVING_OBJECTS_SQL = f"""WITH sources AS (SELECT DISTINCT source_id, visit_id, {hsql.RA_WRAPPED} AS ra, dec FROM visit_sources WHERE {hsql.USABLE}),
    objects AS (SELECT DISTINCT {hsql.RA_WRAPPED} AS ra, dec FROM deep_sources WHERE {hsql.USABLE}),
    known AS (SELECT DISTINCT s.source_id FROM sources s JOIN objects o ON o.dec BETWEEN s.dec - 0.002 AND s.dec + 0.002
      WHERE {_apart("o", "s.ra", "s.dec")} < {LEGACY_RADIUS}),
    unknown AS (SELECT source_id, epoch_us(start_time) / 3600e6 AS hour, cos(radians(ra)) * cos(radians(dec)) AS x,
      sin(radians(ra)) * cos(radians(dec)) AS y, sin(radians(dec)) AS z
      FROM sources JOIN visits USING (visit_id) WHERE source_id NOT IN (SELECT source_id FROM known)),
    pairs AS (SELECT x1, x3, {_chord("x1", "x3.x", "x3.y", "x3.z")} AS sep FROM unknown x1 JOIN unknown x3
      ON x3.hour > x1.hour AND x3.hour <= x1.hour + {TRACK_HOURS}
      WHERE sep >= {LEGACY_RADIUS} AND sep <= {TRACK_RATE * ARCSEC} * (x3.hour - x1.hour)),
    three AS (SELECT x1, x2, x3, sep, (x2.hour - x1.hour) / (x3.hour - x1.hour) AS part FROM pairs JOIN unknown x2
      ON x2.hour > x1.hour AND x2.hour < x3.hour)
    SELECT x1.source_id AS source_id_1, x2.source_id AS source_id_2, x3.source_id AS source_id_3, sep / {ARCSEC} / (x3.hour - x1.hour) AS rate
    FROM three WHERE {_chord("x2", *_WAY)} < {ARCSEC}"""
