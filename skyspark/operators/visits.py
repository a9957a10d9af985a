"""What repeated visits of the sky saw: objects in view, objects found, and zero points.

A visit looks at a cone on the sky and measures sources in it. Objects at one
position are in view and found together, so the joins work on distinct
positions and a crowded one costs no more than any other.

Zero points are solved for all visits at once. Objects that the same visits
measured equally often add up to one equation, so the system no longer grows with the
number of objects. It is solved by conjugate gradients over Spark tables; only
single numbers pass through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyspark.operators import match as m
from skyspark.operators.groups import connected_components
from skyspark.session import ensure_checkpoint_dir

TOLERANCE = 1e-9  # largest remaining correction of a zero point, in magnitudes
MAX_STEPS = 10_000


def in_view(visits: DataFrame, places: DataFrame) -> DataFrame:
    """Every pair of a visit and a place (``ra, dec``) at most ``radius_deg`` from the visit's centre.

    Both sides keep their columns, which must have different names.
    """
    widest = visits.agg(F.max("radius_deg")).first()[0] or 0.0
    pairs = m.exact_pairs(visits, places, math.radians(widest) + 1e-12, ("ra_center", "dec_center"), ("ra", "dec"))
    return pairs.where(F.col("sep") <= F.radians("radius_deg")).drop("sep")


def found_places(measured: DataFrame, places: DataFrame, radius: float, by: tuple[str, ...] = ()) -> DataFrame:
    """The places with a measured source closer than ``radius`` (radians), once for each value of ``by``."""
    sources = measured.select(*by, F.col("ra").alias("m_ra"), F.col("dec").alias("m_dec")).distinct()
    pairs = m.exact_pairs(sources, places.select("ra", "dec").distinct(), radius, ("m_ra", "m_dec"), ("ra", "dec"))
    return pairs.select(*by, "ra", "dec").distinct()


def completeness(visits: DataFrame, measured: DataFrame, objects: DataFrame, radius: float) -> DataFrame:
    """Per visit and whole magnitude: objects in view, those the visit found, and their share.

    ``objects`` has ``ra, dec, mag_r``, a row per object; ``measured`` has ``visit_id, ra, dec``.
    """
    places = objects.groupBy("ra", "dec", F.floor("mag_r").cast("int").alias("mag_step")).agg(F.count("*").alias("n"))
    seen = in_view(visits.select("visit_id", "ra_center", "dec_center", "radius_deg"), places)
    found = found_places(measured, places, radius, ("visit_id",)).withColumn("found", F.lit(True))
    counted = seen.join(found, ["visit_id", "ra", "dec"], "left").groupBy("visit_id", "mag_step").agg(
        F.sum("n").alias("n_objects"), F.sum(F.when(F.col("found"), F.col("n")).otherwise(0)).alias("n_found")
    )
    return counted.withColumn("share", F.col("n_found") / F.col("n_objects"))


def vanished(visits: DataFrame, measured: DataFrame, objects: DataFrame, radius: float, min_visits: int) -> DataFrame:
    """Objects that at least ``min_visits`` visits should show, though no visit measured anything there.

    ``objects`` has ``obj_id, ra, dec, mag_r``. Only those without a measured source meet the visits.
    """
    missing = objects.join(found_places(measured, objects, radius), ["ra", "dec"], "left_anti")
    due = in_view(visits.select("ra_center", "dec_center", "radius_deg", "start_time", "mag_limit"), missing).where("mag_r < mag_limit")
    shown = due.groupBy("obj_id").agg(F.count("*").alias("n_visits"), F.max("start_time").alias("last_visit"))
    return shown.where(F.col("n_visits") >= min_visits)


def assign_objects(measured: DataFrame, objects: DataFrame, radius: float) -> DataFrame:
    """``visit_id, obj_id, mag``: each measured source with its nearest object, ties by smaller id; none without one."""
    sources = measured.select("source_id", "visit_id", "mag", F.col("ra").alias("m_ra"), F.col("dec").alias("m_dec"))
    places = m.collapse_positions(objects, "obj_id").select("obj_id", "ra", "dec")
    pairs = m.exact_pairs(sources, places, radius, ("m_ra", "m_dec"), ("ra", "dec"))
    best = pairs.groupBy("source_id", "visit_id", "mag").agg(F.min(F.struct("sep", "obj_id")).alias("best"))
    return best.select("visit_id", "best.obj_id", F.col("mag").cast("double"))


def _equations(measured: DataFrame) -> DataFrame:
    """A row per visit in each set of visits that share objects: ``n`` measurements of each of ``objects``, ``total`` of their magnitudes.

    ``k1, k2`` name the set; ``n_all`` and ``total_all`` are its sums. An object seen by one visit alone says nothing and is left out.
    """
    seen = measured.groupBy("obj_id", "visit_id").agg(F.count("*").alias("n"), F.sum("mag").alias("total"))
    sets = seen.groupBy("obj_id").agg(
        F.expr("bit_xor(xxhash64(visit_id, n))").alias("k1"), F.expr("bit_xor(xxhash64(visit_id, n, 'second'))").alias("k2"), F.count("*").alias("visits")
    )
    shared = seen.join(sets.where("visits > 1"), "obj_id")
    rows = shared.groupBy("k1", "k2", "visit_id", "n").agg(F.count("*").alias("objects"), F.sum("total").alias("total"))
    whole = Window.partitionBy("k1", "k2")
    return rows.withColumns({"n_all": F.sum("n").over(whole), "total_all": F.sum("total").over(whole), "first_visit": F.min("visit_id").over(whole)})


def _solve(equations: DataFrame) -> DataFrame:
    """``visit_id, x``: zero points that leave the least squares, up to a constant for each linked group."""
    whole = Window.partitionBy("k1", "k2")
    state = equations.groupBy("visit_id").agg(
        F.sum(F.expr("total - n * total_all / n_all")).alias("r"), F.sum(F.expr("objects * (n - n * n / n_all)")).alias("d")
    ).selectExpr("visit_id", "double(0) as x", "r", "d", "r / d as p").checkpoint()
    size, worst = state.agg(F.sum(F.expr("r * r / d")), F.max(F.expr("abs(r / d)"))).first()
    steps = 0
    while worst and worst > TOLERANCE:
        if steps == MAX_STEPS:
            raise RuntimeError(f"zero points still change by {worst} after {steps} steps")
        steps += 1
        spread = equations.join(state.select("visit_id", "p"), "visit_id").withColumn("mean", F.sum(F.expr("n * p")).over(whole) / F.col("n_all"))
        q = spread.groupBy("visit_id").agg(F.sum(F.expr("objects * n * (p - mean)")).alias("q"))
        state = state.join(q, "visit_id").checkpoint()
        step = size / state.agg(F.sum(F.expr("p * q"))).first()[0]
        state = state.withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") - step * F.col("q")}).drop("q")
        new_size, worst = state.agg(F.sum(F.expr("r * r / d")), F.max(F.expr("abs(r / d)"))).first()
        state = state.withColumn("p", F.expr("r / d") + new_size / size * F.col("p"))
        size = new_size
    return state.select("visit_id", "x")


def zero_points(measured: DataFrame) -> DataFrame:
    """Per visit its brightness offset, its number of measurements, and the smallest visit it is linked to.

    ``measured`` has ``visit_id, obj_id, mag``. The offsets and one brightness per object
    together fit all measurements with the least squares; in each linked group the offsets sum to 0.
    """
    ensure_checkpoint_dir(measured.sparkSession)
    measured = measured.checkpoint()
    equations = _equations(measured).checkpoint()
    groups = connected_components(equations, "visit_id", "first_visit").withColumnRenamed("node", "visit_id")
    solved = _solve(equations).join(groups, "visit_id")
    centred = solved.join(solved.groupBy("group_id").agg(F.avg("x").alias("middle")), "group_id")
    counts = measured.groupBy("visit_id").agg(F.count("*").alias("n_measured"))
    return counts.join(centred, "visit_id", "left").select(
        "visit_id", F.expr("coalesce(x - middle, 0d)").alias("zero_point"), "n_measured", F.coalesce("group_id", "visit_id").alias("group_id")
    )
