"""Tracks of moving objects: three sources that follow each other along a great circle at one speed.

First and last source of a track are paired within the distance that the fastest
object covers, among sources of neighbouring spans of time only. The source between them is
then looked up along the way: time is cut into short slices, and a pair has one place
for each slice that it crosses, so a crowded field never compares all triples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyspark.operators import match as m

SLICE_HOURS = 1 / 6
SLACK = 1e-9  # radians


def without_object(sources: DataFrame, objects: DataFrame, radius: float) -> DataFrame:
    """The sources that have none of ``objects`` closer than ``radius`` (radians); both have ``ra, dec``."""
    places = sources.select(F.col("ra").alias("s_ra"), F.col("dec").alias("s_dec")).distinct()
    pairs = m.exact_pairs(places, objects.select("ra", "dec").distinct(), radius, ("s_ra", "s_dec"), ("ra", "dec"))
    known = pairs.select(F.col("s_ra").alias("ra"), F.col("s_dec").alias("dec")).distinct()
    return sources.join(known, ["ra", "dec"], "left_anti")


def _on_the_way(pairs: DataFrame, hour: Column) -> DataFrame:
    """Add ``way_ra, way_dec``: where the object of a pair is at ``hour``."""
    part = (hour - F.col("hour_1")) / (F.col("hour_3") - F.col("hour_1"))
    staged = pairs.withColumns({"w1": F.sin((1 - part) * F.col("sep")), "w3": F.sin(part * F.col("sep"))})
    x, y, z = (
        sum(F.col(f"w{i}") * f(F.radians(f"ra_{i}"), F.radians(f"dec_{i}")) for i in (1, 3))
        for f in (lambda a, d: F.cos(a) * F.cos(d), lambda a, d: F.sin(a) * F.cos(d), lambda _, d: F.sin(d))
    )
    staged = staged.withColumns({"way_x": x, "way_y": y, "way_z": z})
    placed = staged.withColumns({"way_ra": F.degrees(F.atan2("way_y", "way_x")), "way_dec": F.degrees(F.atan2("way_z", F.hypot("way_x", "way_y")))})
    return placed.drop("w1", "w3", "way_x", "way_y", "way_z")


def link_tracks(sources: DataFrame, max_hours: float, max_rate: float, min_sep: float, tolerance: float) -> DataFrame:
    """``source_id_1, source_id_2, source_id_3, rate`` of every three sources in steady motion.

    ``sources`` has ``source_id, ra, dec, time``, a row per source. The last is seen at most ``max_hours``
    after the first and lies at least ``min_sep`` radians from it; ``rate``, at most ``max_rate``, is in arcsec
    per hour. The middle one is closer than ``tolerance`` radians to where the object was at its time. Tracks
    may share sources.
    """
    seen = sources.select("source_id", "ra", "dec", (F.unix_micros("time") / F.lit(3600e6)).alias("hour"))
    first, middle, last = (seen.select(*(F.col(c).alias(f"{c}_{i}") for c in seen.columns)) for i in (1, 2, 3))

    reach = max_rate * max_hours * m.ARCSEC + SLACK
    span = F.floor(F.col("hour_1") / max_hours)
    probes = m.grid_probe(first, "ra_1", "dec_1", reach).withColumn("span", F.explode(F.array(span, span + 1)))
    homes = m.grid_home(last, "ra_3", "dec_3", reach).withColumn("span", F.floor(F.col("hour_3") / max_hours))
    hours = F.col("hour_3") - F.col("hour_1")
    met = probes.join(homes, ["__cube", "span"]).where((hours > 0) & (hours <= max_hours + 1e-9)).drop("__cube", "span")
    met = met.withColumn("sep", m.great_circle(F.col("ra_1"), F.col("dec_1"), F.col("ra_3"), F.col("dec_3")))
    pairs = met.withColumn("rate", F.col("sep") / m.ARCSEC / hours).where((F.col("sep") >= min_sep) & (F.col("rate") <= max_rate))

    def number(hour: str) -> Column:
        return F.floor(F.col(hour) / SLICE_HOURS)

    near = max_rate * SLICE_HOURS / 2 * m.ARCSEC + tolerance + SLACK
    sliced = pairs.withColumn("slice", F.explode(F.sequence(number("hour_1"), number("hour_3"))))
    ways = m.grid_home(_on_the_way(sliced, (F.col("slice") + 0.5) * SLICE_HOURS), "way_ra", "way_dec", near).drop("way_ra", "way_dec")
    between = m.grid_probe(middle, "ra_2", "dec_2", near).withColumn("slice", number("hour_2"))
    three = ways.join(between, ["__cube", "slice"]).where("hour_1 < hour_2 and hour_2 < hour_3")
    off = m.great_circle(F.col("way_ra"), F.col("way_dec"), F.col("ra_2"), F.col("dec_2"))
    return _on_the_way(three, F.col("hour_2")).where(off < tolerance).select("source_id_1", "source_id_2", "source_id_3", "rate")
