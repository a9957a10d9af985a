"""Matching of stars that moved between two surveys.

A moving star is where it was seen only at one time, so it can't be keyed by a
single place. Time is cut into bins so short that a star moves at most the
match radius within half of one; fast stars get short bins, slow ones long
ones. For each bin the star is looked up around its place in the middle of
it. The rows per star grow with the length of its path in match radii.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyspark.operators import match as m

LONGEST_BIN = 6  # bins last 2**level years, at most 64


def years(time: Column) -> Column:
    """Years of 365.25 days since 1970."""
    return F.unix_micros(time) / F.lit(365.25 * 86400e6)


def moved(df: DataFrame, span: Column, ra: str = "moved_ra", dec: str = "moved_dec") -> DataFrame:
    """Add where ``star_ra, star_dec`` has got after ``span`` years, along a great circle.

    ``pm_ra`` (eastward) and ``pm_dec`` (northward) are in arcsec per year.
    """
    a, d = F.radians("star_ra"), F.radians("star_dec")
    speed = F.hypot("pm_ra", "pm_dec")
    arc = speed * F.lit(m.ARCSEC) * span
    part = F.when(speed > 0, F.sin(arc) / speed).otherwise(0.0)
    staged = df.withColumns({"__out": F.cos(arc) * F.cos(d) - part * F.col("pm_dec") * F.sin(d), "__east": part * F.col("pm_ra"), "__z": F.cos(arc) * F.sin(d) + part * F.col("pm_dec") * F.cos(d)})
    turned = F.degrees(a + F.atan2("__east", "__out"))
    height = F.degrees(F.atan2(F.col("__z"), F.hypot("__out", "__east")))
    return staged.withColumns({ra: turned, dec: height}).drop("__out", "__east", "__z")


def match_moving(stars: DataFrame, sources: DataFrame, radius: float) -> DataFrame:
    """Pairs at least ``radius`` apart as catalogued, but closer once the star has moved to the source's time.

    ``stars`` has ``star_id, star_ra, star_dec, pm_ra, pm_dec, star_year``, ``sources``
    ``src_id, ra, dec, year``. Returns ``src_id, star_id, sep, moved_sep`` (radians).
    """
    first, last = sources.agg(F.min("year"), F.max("year")).first()
    reach = 2.0 * radius * (1.0 + 1e-9)
    speed = F.hypot("pm_ra", "pm_dec") * F.lit(m.ARCSEC)
    level = F.when(speed > 0, F.least(F.floor(F.log2(F.lit(2.0 * radius) / speed)), F.lit(LONGEST_BIN))).otherwise(LONGEST_BIN)
    stars = stars.withColumn("level", level.cast("int"))
    levels = [r.level for r in stars.select("level").distinct().collect()]  # one for each doubling of speed
    if first is None:
        first = last = 0.0  # no sources, no pairs
    width = F.pow(F.lit(2.0), F.col("level"))
    bins = F.sequence(F.floor(F.lit(first) / width), F.floor(F.lit(last) / width))
    placed = moved(stars.withColumn("bin", F.explode(bins)), (F.col("bin") + 0.5) * width - F.col("star_year"))
    probes = m.grid_probe(placed, "moved_ra", "moved_dec", reach).drop("moved_ra", "moved_dec")
    homes = m.grid_home(sources, "ra", "dec", reach).withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    met = probes.join(homes.withColumn("bin", F.floor(F.col("year") / width)), ["level", "bin", "__cube"])
    seen = met.withColumn("sep", m.great_circle(F.col("star_ra"), F.col("star_dec"), F.col("ra"), F.col("dec"))).where(F.col("sep") >= radius)
    there = moved(seen, F.col("year") - F.col("star_year"))
    there = there.withColumn("moved_sep", m.great_circle(F.col("moved_ra"), F.col("moved_dec"), F.col("ra"), F.col("dec")))
    return there.where(F.col("moved_sep") < radius).select("src_id", "star_id", "sep", "moved_sep")
