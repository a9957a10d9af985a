"""Detections from repeated exposures: de-duplication, matching, summaries.

These operators take plain (batch) DataFrames, so the streaming jobs apply
the very same logic to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.operators import match as m
from skyspark.sources.catalogs import is_usable, strip_ws, usable_position

DETECTION_COLUMNS = [
    "det_id", "exposure_id", "ra", "dec", "flux", "flux_err", "band", "event_time", "arrival_time",
]


def first_arrivals(df: DataFrame) -> DataFrame:
    """One row per ``det_id``: the copy with the earliest ``arrival_time``.

    Re-deliveries agree in everything but the arrival time; ``min`` over a
    struct led by it picks the first copy and combines map-side.
    """
    fields = [F.col(c).alias(c) for c in ["arrival_time", *[c for c in DETECTION_COLUMNS if c not in ("det_id", "arrival_time")]]]
    return df.groupBy("det_id").agg(F.min(F.struct(*fields)).alias("f")).select(
        "det_id", *[F.col(f"f.{c}").alias(c) for c in DETECTION_COLUMNS if c != "det_id"]
    )


def delay_seconds(arrival: Column, event: Column) -> Column:
    """``arrival - event`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(arrival) - F.unix_micros(event)).cast("double") / F.lit(1e6)


def utc_hour(ts: Column) -> Column:
    """The UTC hour holding a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3600))


def late(df: DataFrame, limit_s: float = 3600.0) -> DataFrame:
    """Detections whose first arrival came more than ``limit_s`` after the exposure."""
    d = df.withColumn("delay_s", delay_seconds(F.col("arrival_time"), F.col("event_time")))
    return d.where(F.col("delay_s") > F.lit(limit_s)).select(
        "det_id", "exposure_id", "event_time", "arrival_time", "delay_s"
    )


def normalised_band(c: Column) -> Column:
    """Band trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def usable(df: DataFrame) -> DataFrame:
    """Detections with a finite position and Dec within [-90, 90], RA wrapped."""
    return df.where(usable_position("ra", "dec")).withColumn("ra", hp.wrap_ra(F.col("ra")))


def catalogue_pairs(dets: DataFrame, catalogue: DataFrame, radius: float) -> DataFrame:
    """Detection-object pairs closer than ``radius``: ``det_id, obj_id, sep``.

    ``dets`` holds ``det_id, ra, dec`` (usable), ``catalogue`` holds
    ``obj_id, ra, dec``.
    """
    left = dets.select("det_id", F.col("ra").alias("d_ra"), F.col("dec").alias("d_dec"))
    right = catalogue.select("obj_id", F.col("ra").alias("o_ra"), F.col("dec").alias("o_dec"))
    return m.exact_pairs(left, right, radius, ("d_ra", "d_dec"), ("o_ra", "o_dec")).select("det_id", "obj_id", "sep")


def catalogue_homes(catalogue: DataFrame, radius: float, partitions: int) -> DataFrame:
    """The catalogue keyed by grid cube and hash-partitioned on it, ready to be persisted.

    A stream matches many small batches against one catalogue: laid out once
    this way (and persisted), each batch shuffles only its own probes, since
    the join reuses the catalogue's partitioning.
    """
    right = catalogue.select("obj_id", F.col("ra").alias("o_ra"), F.col("dec").alias("o_dec"))
    return m.grid_home(right, "o_ra", "o_dec", radius).repartition(partitions, "__cube")


def nearest_in_homes(dets: DataFrame, homes: DataFrame, radius: float) -> DataFrame:
    """Per usable detection the nearest object of a ``catalogue_homes`` layout, and ``sep``."""
    left = usable(dets).select("det_id", F.col("ra").alias("d_ra"), F.col("dec").alias("d_dec"))
    probes = m.grid_probe(left, "d_ra", "d_dec", radius)
    d = m.great_circle(F.col("d_ra"), F.col("d_dec"), F.col("o_ra"), F.col("o_dec"))
    pairs = probes.join(homes, "__cube").withColumn("sep", d).where(F.col("sep") < F.lit(radius))
    return m.nearest(pairs.select("det_id", "obj_id", "sep"), "det_id", "obj_id").drop("n_within")


def nearest_objects(dets: DataFrame, catalogue: DataFrame, radius: float) -> DataFrame:
    """Per detection with a partner: the nearest object (ties by smaller id) and ``sep``."""
    return m.nearest(catalogue_pairs(dets, catalogue, radius), "det_id", "obj_id").drop("n_within")


def match_to_catalogue(dets: DataFrame, catalogue: DataFrame, radius: float) -> DataFrame:
    """Every detection with ``obj_id, sep`` of its nearest object, both null when none."""
    near = nearest_objects(usable(dets), catalogue, radius)
    return dets.select("det_id").join(near, "det_id", "left").select("det_id", "obj_id", "sep")


def transients(dets: DataFrame, catalogue: DataFrame, radius: float, cell_order: int = 16, min_exposures: int = 2) -> DataFrame:
    """Cells where detections without a catalogue partner recur in several exposures."""
    u = usable(dets)
    unmatched = u.join(catalogue_pairs(u, catalogue, radius).select("det_id"), "det_id", "left_anti")
    cells = hp.with_radec_pix(unmatched, "ra", "dec", cell_order, out="cell")
    return (
        cells.groupBy("cell")
        .agg(
            F.count(F.lit(1)).alias("n_detections"),
            F.count_distinct("exposure_id").alias("n_exposures"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        .where(F.col("n_exposures") >= min_exposures)
    )


def light_curves(dets: DataFrame, catalogue: DataFrame, radius: float) -> DataFrame:
    """Per matched object its detections ordered by time, then id."""
    u = usable(dets)
    near = nearest_objects(u, catalogue, radius)
    pts = u.join(near, "det_id").select(
        "obj_id",
        F.struct(
            F.col("event_time").alias("event_time"), F.col("det_id").alias("det_id"),
            normalised_band(F.col("band")).alias("band"), F.col("flux").alias("flux"),
            F.col("flux_err").alias("flux_err"),
        ).alias("p"),
    )
    ordered = F.transform(
        F.sort_array(F.collect_list("p")),
        lambda p: F.struct(
            p["det_id"].alias("det_id"), p["event_time"].alias("event_time"), p["band"].alias("band"),
            p["flux"].alias("flux"), p["flux_err"].alias("flux_err"),
        ),
    )
    return pts.groupBy("obj_id").agg(F.count(F.lit(1)).alias("n_points"), ordered.alias("points"))


def exposure_summary(dets: DataFrame, catalogue: DataFrame, radius: float) -> DataFrame:
    """Per exposure: detections, matched ones, bands, order-8 cells, time span and largest lag."""
    u = usable(dets)
    matched = catalogue_pairs(u, catalogue, radius).select("det_id").distinct().withColumn("m", F.lit(True))
    ok = is_usable("ra", "dec")
    at = {"__ok": ok, "__ra": F.when(ok, F.col("ra")).otherwise(0.0), "__dec": F.when(ok, F.col("dec")).otherwise(0.0)}
    placed = hp.with_radec_pix(dets.withColumns(at), "__ra", "__dec", 8, out="__cell")
    rows = placed.withColumn("cell8", F.when(F.col("__ok"), F.col("__cell"))).join(matched, "det_id", "left")
    return rows.groupBy("exposure_id").agg(
        F.count(F.lit(1)).alias("n_detections"),
        F.count_if(F.coalesce(F.col("m"), F.lit(False))).alias("n_matched"),
        F.sort_array(F.collect_set(normalised_band(F.col("band")))).alias("bands"),
        F.count_distinct("cell8").alias("n_cells8"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.max(delay_seconds(F.col("arrival_time"), F.col("event_time"))).alias("max_delay_s"),
    )


def cell_hour_counts(dets: DataFrame, cell_order: int = 8) -> DataFrame:
    """Distinct detections and exposures per (cell, UTC hour of exposure).

    ``dets`` holds one row per detection id (see ``first_arrivals``).
    """
    u = hp.with_radec_pix(usable(dets), "ra", "dec", cell_order, out="cell")
    return u.groupBy("cell", utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count_distinct("det_id").alias("n_detections"), F.count_distinct("exposure_id").alias("n_exposures")
    )
