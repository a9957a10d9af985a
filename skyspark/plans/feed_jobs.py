"""Jobs over the correction feed and the detection stream, in batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.functions import healpix_sql as hsql
from skyspark.operators import detections as det
from skyspark.operators import match as m
from skyspark.operators import updates as upd
from skyspark.operators.match import LEGACY_RADIUS
from skyspark.plans.catalog_jobs import ORDER
from skyspark.session import scratch_path
from skyspark.sources import catalogs as cat
from skyspark.sources import writers


def base_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usable optical objects with the columns the correction feed can change."""
    return cat.deep_positions(spark, data_dir, extra=("mag_r", "obj_type"))


def merged_catalogue(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The catalogue after the correction feed, and the quarantined updates."""
    valid, rejected = upd.split_updates(cat.read_table(spark, data_dir, "deep_updates"))
    merged = upd.apply_updates(base_catalogue(spark, data_dir), upd.latest_updates(valid))
    return merged.select(*upd.CATALOG_COLUMNS), rejected


def apply_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge upserts and deletes into the optical catalogue and write the current table.

    The table is written with overwrite, so a rerun on the same inputs gives
    the same table.
    """
    merged, rejected = merged_catalogue(spark, data_dir)
    root = scratch_path(spark, "apply_catalog_updates")
    writers.write_table(rejected, f"{root}/quarantine")
    writers.write_table(merged, f"{root}/catalog")
    return spark.read.parquet(f"{root}/catalog")


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each optical object with its time span, written as a table; open spans are the current catalogue."""
    valid, _ = upd.split_updates(cat.read_table(spark, data_dir, "deep_updates"))
    path = scratch_path(spark, "catalog_history")
    writers.write_table(upd.versions(base_catalogue(spark, data_dir), valid), path)
    return spark.read.parquet(path)


def catalog_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release: upserts, deletes, rejected rows and objects touched."""
    return upd.change_log(cat.read_table(spark, data_dir, "deep_updates"))


def moved_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose order-15 cell changes (or appears, or vanishes) under the corrections."""
    before = hp.with_radec_pix(base_catalogue(spark, data_dir).select("obj_id", "ra", "dec"), order=ORDER, out="old_pix")
    valid, _ = upd.split_updates(cat.read_table(spark, data_dir, "deep_updates"))
    # Only updated objects can move; a deleted one has no cell afterwards.
    winners = upd.latest_updates(valid).select("obj_id", "kind", F.coalesce("ra", F.lit(0.0)).alias("ra"), F.coalesce("dec", F.lit(0.0)).alias("dec"))
    placed = hp.with_radec_pix(winners, order=ORDER, out="__pix")
    after = placed.select("obj_id", F.when(F.col("kind") != "delete", F.col("__pix")).alias("new_pix"))
    j = after.join(before.select("obj_id", "old_pix"), "obj_id", "left")
    return j.where(~F.col("old_pix").eqNullSafe(F.col("new_pix"))).select("obj_id", "old_pix", "new_pix")


def distinct_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per detection id, first arrival kept."""
    return det.first_arrivals(cat.read_table(spark, data_dir, "detections"))


def late_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections that first arrived more than an hour after their exposure."""
    return det.late(distinct_detections(spark, data_dir))


def catalogue_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct optical positions with their smallest ``obj_id``: what detections are matched to.

    Nearest-with-ties-by-smaller-id and existence are the same against
    distinct positions, and a crowded position costs one candidate per probe.
    """
    return m.collapse_positions(cat.deep_positions(spark, data_dir), "obj_id").select("obj_id", "ra", "dec")


def transient_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-16 cells where unmatched detections recur in two or more exposures."""
    return det.transients(distinct_detections(spark, data_dir), catalogue_positions(spark, data_dir), LEGACY_RADIUS)


def light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per optical object the time-ordered detections matched to it."""
    return det.light_curves(distinct_detections(spark, data_dir), catalogue_positions(spark, data_dir), LEGACY_RADIUS)


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exposure: counts, bands, cells, matched share and arrival lag."""
    return det.exposure_summary(
        distinct_detections(spark, data_dir), catalogue_positions(spark, data_dir), LEGACY_RADIUS
    )


# ---- reference SQL (DuckDB, tables as views under their names) --------------------

_WS = r"'^[\s\pZ]+|[\s\pZ]+$'"
_MERGED = f"""base AS (SELECT DISTINCT obj_id, {hsql.RA_WRAPPED} AS ra, dec, mag_r, obj_type FROM deep_sources
      WHERE {hsql.USABLE}),
    up AS (SELECT *, upper(regexp_replace(op, {_WS}, '', 'g')) AS opn FROM deep_updates),
    valid AS (SELECT * FROM up WHERE opn = 'DELETE' OR (opn = 'UPSERT' AND {hsql.USABLE})),
    win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY obj_id ORDER BY updated_at DESC, update_id DESC) AS rn
            FROM valid) WHERE rn = 1),
    merged AS (
      SELECT coalesce(b.obj_id, w.obj_id) AS obj_id,
        CASE WHEN w.opn = 'UPSERT' THEN (((w.ra % 360.0) + 360.0) % 360.0) ELSE b.ra END AS ra,
        CASE WHEN w.opn = 'UPSERT' THEN w.dec ELSE b.dec END AS dec,
        CASE WHEN w.opn = 'UPSERT' THEN w.mag_r ELSE b.mag_r END AS mag_r,
        nullif(upper(regexp_replace(CASE WHEN w.opn = 'UPSERT' THEN w.obj_type ELSE b.obj_type END, {_WS}, '', 'g')), '') AS obj_type,
        CASE WHEN w.opn = 'UPSERT' THEN w.release END AS release,
        CASE WHEN w.opn = 'UPSERT' THEN w.updated_at END AS updated_at
      FROM base b FULL OUTER JOIN win w ON b.obj_id = w.obj_id
      WHERE (w.obj_id IS NULL) OR w.opn = 'UPSERT')"""

APPLY_CATALOG_UPDATES_SQL = f"WITH {_MERGED} SELECT obj_id, ra, dec, mag_r, obj_type, release, updated_at FROM merged"
CATALOG_CHANGE_LOG_SQL = f"""WITH up AS (SELECT *, upper(regexp_replace(op, {_WS}, '', 'g')) AS opn FROM deep_updates)
    SELECT release, count(*) FILTER (WHERE opn = 'UPSERT' AND {hsql.USABLE}) AS n_upserts,
    count(*) FILTER (WHERE opn = 'DELETE') AS n_deletes,
    count(*) FILTER (WHERE NOT (opn = 'DELETE' OR (opn = 'UPSERT' AND coalesce({hsql.USABLE}, false)))) AS n_rejected,
    count(DISTINCT obj_id) AS n_objects FROM up GROUP BY release"""
_FIRST = """firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY det_id ORDER BY arrival_time) AS rn
      FROM detections) WHERE rn = 1)"""
STREAM_DEDUPE_DETECTIONS_SQL = f"""WITH {_FIRST}
    SELECT det_id, exposure_id, ra, dec, flux, flux_err, band, event_time, arrival_time FROM firsts"""
LATE_DETECTIONS_SQL = f"""WITH {_FIRST}, d AS (SELECT det_id, exposure_id, event_time, arrival_time,
      (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay_s FROM firsts)
    SELECT * FROM d WHERE delay_s > 3600"""
_M, _ML = hsql.cell_ctes("mp", 15, "new_pix", "m")
_B, _BL = hsql.cell_ctes("bp", 15, "old_pix", "b")
MOVED_SOURCES_SQL = f"""WITH {_MERGED},
    mp AS (SELECT obj_id, radians(ra) AS phi, radians(90 - dec) AS theta FROM merged), {_M},
    bp AS (SELECT obj_id, radians(ra) AS phi, radians(90 - dec) AS theta FROM base), {_B}
    SELECT coalesce(b.obj_id, m.obj_id) AS obj_id, b.old_pix, m.new_pix FROM {_BL} b FULL OUTER JOIN {_ML} m
    ON b.obj_id = m.obj_id WHERE b.old_pix IS DISTINCT FROM m.new_pix"""

# Detections: first arrivals, usable positions, nearest catalogue object within the radius.
_DET = f"""{_FIRST},
    du AS (SELECT det_id, exposure_id, {hsql.RA_WRAPPED} AS ra, dec, flux, flux_err, band, event_time, arrival_time
           FROM firsts WHERE {hsql.USABLE}),
    cat AS ({hsql.usable_sources('deep_sources', 'obj_id')}),
    dp AS (SELECT du.det_id, cat.obj_id, 2 * asin(sqrt(least(1.0, pow(sin((radians(cat.dec) - radians(du.dec)) / 2), 2)
             + cos(radians(du.dec)) * cos(radians(cat.dec)) * pow(sin(radians(cat.ra - du.ra) / 2), 2)))) AS sep
           FROM du JOIN cat ON cat.dec BETWEEN du.dec - 0.002 AND du.dec + 0.002),
    near AS (SELECT det_id, obj_id, sep FROM (SELECT *, row_number() OVER (PARTITION BY det_id ORDER BY sep, obj_id) AS rn
             FROM dp WHERE sep < {LEGACY_RADIUS}) WHERE rn = 1)"""
MATCH_DETECTIONS_SQL = f"""WITH {_DET} SELECT f.det_id, n.obj_id, n.sep FROM firsts f LEFT JOIN near n ON n.det_id = f.det_id"""
_T, _TL = hsql.cell_ctes("um", 16, "cell", "t")
TRANSIENT_CANDIDATES_SQL = f"""WITH {_DET},
    um AS (SELECT *, radians(ra) AS phi, radians(90 - dec) AS theta FROM du WHERE det_id NOT IN (SELECT det_id FROM near)),
    {_T}
    SELECT cell, count(*) AS n_detections, count(DISTINCT exposure_id) AS n_exposures,
    min(event_time) AS first_event, max(event_time) AS last_event FROM {_TL} GROUP BY cell
    HAVING count(DISTINCT exposure_id) >= 2"""
_E, _EL = hsql.cell_ctes("ec", 8, "cell8", "e")
EXPOSURE_SUMMARY_SQL = f"""WITH {_DET},
    ec AS (SELECT det_id, radians(ra) AS phi, radians(90 - dec) AS theta FROM du), {_E}
    SELECT f.exposure_id, count(*) AS n_detections, count(n.det_id) AS n_matched,
    list_sort(list(DISTINCT lower(regexp_replace(f.band, {_WS}, '', 'g')))) AS bands,
    count(DISTINCT c.cell8) AS n_cells8, min(f.event_time) AS first_event, max(f.event_time) AS last_event,
    max((epoch_us(f.arrival_time) - epoch_us(f.event_time)) / 1e6) AS max_delay_s
    FROM firsts f LEFT JOIN near n ON n.det_id = f.det_id LEFT JOIN {_EL} c ON c.det_id = f.det_id
    GROUP BY f.exposure_id"""
LIGHT_CURVES_SQL = f"""WITH {_DET}
    SELECT n.obj_id, count(*) AS n_points,
    list({{'det_id': du.det_id, 'event_time': du.event_time, 'band': lower(regexp_replace(du.band, {_WS}, '', 'g')),
          'flux': du.flux, 'flux_err': du.flux_err}} ORDER BY du.event_time, du.det_id) AS points
    FROM near n JOIN du ON du.det_id = n.det_id GROUP BY n.obj_id"""
_H, _HL = hsql.cell_ctes("hc", 8, "cell", "h")
STREAM_CELL_HOUR_COUNTS_SQL = f"""WITH {_DET},
    hc AS (SELECT det_id, exposure_id, event_time, radians(ra) AS phi, radians(90 - dec) AS theta FROM du), {_H}
    SELECT cell, date_trunc('hour', event_time) AS hour, count(DISTINCT det_id) AS n_detections,
    count(DISTINCT exposure_id) AS n_exposures FROM {_HL} GROUP BY 1, 2"""
_L, _LL = hsql.cell_ctes("lc", 10, "leaf", "l")
_DET_FP = f"""lv AS (SELECT leaf, count(*) AS n FROM {_LL} GROUP BY 1),
    anc AS (SELECT k AS cell_order, leaf >> (2 * (10 - k)) AS pix, n FROM lv, range(0, 11) AS t(k)),
    fc AS (SELECT cell_order, pix, CAST(sum(n) AS BIGINT) AS n FROM anc GROUP BY 1, 2
           HAVING count(*) = CAST(pow(4, 10 - cell_order) AS BIGINT)),
    fp AS (SELECT CAST(cell_order AS INTEGER) AS cell_order, pix, n AS n_detections FROM fc f WHERE f.cell_order = 0
           OR NOT EXISTS (SELECT 1 FROM fc p WHERE p.cell_order = f.cell_order - 1 AND p.pix = f.pix >> 2))"""
STREAM_FOOTPRINT_DETECTIONS_SQL = f"""WITH {_DET},
    lc AS (SELECT det_id, radians(ra) AS phi, radians(90 - dec) AS theta FROM du), {_L}, {_DET_FP}
    SELECT cell_order, pix, n_detections FROM fp"""
