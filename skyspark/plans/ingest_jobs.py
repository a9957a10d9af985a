"""Ingest jobs: raw and indexed text deliveries to typed, indexed tables.

Valid lines become indexed rows; invalid ones go to a quarantine table next
to them with the reason, so nothing is dropped silently.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.functions import healpix_sql as hsql
from skyspark.operators.register import with_lasting_ids
from skyspark.plans.catalog_jobs import ORDER, indexed_ir
from skyspark.session import lasting_path, scratch_path
from skyspark.sources import catalogs as cat
from skyspark.sources import lines as ln
from skyspark.sources import writers

IR_LINE_COLUMNS = ["path", "line_no", "ra", "dec", "phi", "theta", "pix"]
DEEP_LINE_COLUMNS = ["path", "line_no", "obj_key", "ra", "dec", "phi", "theta", "pix"]


def _persist(spark: SparkSession, name: str, good: DataFrame, bad: DataFrame) -> DataFrame:
    root = scratch_path(spark, name)
    writers.write_table(good, f"{root}/catalog")
    writers.write_table(bad, f"{root}/quarantine")
    return spark.read.parquet(f"{root}/catalog")


def _persist_staged(spark: SparkSession, name: str, staged: DataFrame, good, bad) -> DataFrame:
    """Write both outputs of one pass; the staged rows are kept (memory, then disk) meanwhile."""
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _persist(spark, name, good(staged), bad(staged))
    finally:
        staged.unpersist()


def ingest_ir_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw near-infrared lines to the indexed catalogue table, bad lines quarantined."""
    staged = ln.stage_ir_lines(cat.read_table(spark, data_dir, "ir_lines", ln.LINE_SCHEMA))
    return _persist_staged(
        spark, "ingest_ir_lines", staged, lambda s: ln.accepted_rows(s, ORDER).select(*IR_LINE_COLUMNS), ln.rejected_rows
    )


def ingest_survey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of any survey, read by its declared column layout, to one indexed table; bad lines quarantined."""
    lines = spark.read.schema(ln.SURVEY_LINE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/survey_lines.parquet")
    staged = ln.stage_survey_lines(lines, cat.read_table(spark, data_dir, "survey_layouts"))
    columns = ("path", "line_no", "survey_id", "ra", "dec", "phi", "theta", "pix")
    return _persist_staged(spark, "ingest_survey_lines", staged, lambda s: ln.accepted_rows(s, ORDER).select(*columns), ln.rejected_rows)


def ingest_deep_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw optical lines (RA, Dec in fields 1, 2) to the indexed table, bad lines quarantined."""
    staged = ln.stage_deep_lines(cat.read_table(spark, data_dir, "deep_lines", ln.LINE_SCHEMA))
    return _persist_staged(
        spark, "ingest_deep_lines", staged, lambda s: ln.accepted_rows(s, ORDER).select(*DEEP_LINE_COLUMNS), ln.rejected_rows
    )


def read_indexed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed text, flat or nested, to typed rows; malformed lines quarantined."""
    staged = ln.stage_indexed_lines(cat.read_table(spark, data_dir, "cell_lines", ln.LINE_SCHEMA))
    return _persist_staged(spark, "read_indexed_lines", staged, ln.indexed_accepted, ln.indexed_rejected)


def assign_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source of the indexed text with an id that it keeps in later runs, written as a table.

    A source is a line of a file. The register of ids lies in the shared folder, so a
    later delivery, or the same one again, finds the ids given before.
    """
    sources, _ = ln.parse_indexed_lines(cat.read_table(spark, data_dir, "cell_lines", ln.LINE_SCHEMA))
    numbered = with_lasting_ids(sources, lasting_path(spark, "source_ids"), ["path", "line_no"], "source_id")
    path = scratch_path(spark, "assign_source_ids")
    writers.write_table(numbered.select("path", "line_no", "source_id", "pix", "phi", "theta"), path)
    return spark.read.parquet(path)


def verify_cell_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed rows whose stored cell disagrees with the cell of their coordinates.

    ``observe`` reports how many lines were checked and keeps the comparison
    from being inlined into the index projections.
    """
    good, _ = ln.parse_indexed_lines(cat.read_table(spark, data_dir, "cell_lines", ln.LINE_SCHEMA))
    checked = hp.with_pix(good, "theta", "phi", ORDER, out="expected_pix").observe(
        "verified_lines", F.count(F.lit(1)).alias("n_checked")
    )
    return checked.where(F.col("pix") != F.col("expected_pix")).select("path", "line_no", "pix", "expected_pix")


def ingest_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected lines per delivered file, for all three deliveries."""
    rules = (
        ("ir", "ir_lines", ln.ir_line_is_valid),
        ("deep", "deep_lines", ln.deep_line_is_valid),
        ("cell", "cell_lines", ln.indexed_line_is_valid),
    )
    parts = []
    for source, table, rule in rules:
        lines = cat.read_table(spark, data_dir, table, ln.LINE_SCHEMA)
        judged = lines.select("path", "line_no", rule(F.col("line")).alias("ok")).distinct()  # the text stays behind
        parts.append(judged.select(F.lit(source).alias("source"), "path", "ok"))
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allp.groupBy("source", "path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("ok").alias("n_valid"),
        F.count_if(~F.col("ok")).alias("n_invalid"),
    )


def write_indexed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-infrared catalogue written as CRLF ``(pix,phi,theta)`` text; the lines read back."""
    root = scratch_path(spark, "write_indexed_text")
    writers.write_indexed_text(indexed_ir(spark, data_dir), root)
    return writers.read_text_lines(spark, root, "\r\n")


def clean_deep_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated optical catalogue table; unusable positions quarantined."""
    judged = cat.judge_deep(cat.read_table(spark, data_dir, "deep_sources"))
    return _persist_staged(spark, "clean_deep_catalog", judged, cat.accepted_sources, cat.rejected_sources)


def clean_ir_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated near-infrared catalogue table; unusable positions quarantined."""
    judged = cat.judge_ir(cat.read_table(spark, data_dir, "ir_sources"))
    return _persist_staged(spark, "clean_ir_catalog", judged, cat.accepted_sources, cat.rejected_sources)


# ---- reference SQL (DuckDB, tables as views under their names) --------------------

CLEAN_IR_CATALOG_SQL = f"""SELECT DISTINCT src_id, designation, {hsql.RA_WRAPPED} AS ra, dec, j_mag, h_mag, k_mag, ph_qual,
    obs_time FROM ir_sources WHERE {hsql.USABLE}"""

_WS = r"'^[\s\pZ]+|[\s\pZ]+$'"
_NUM = r"'^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$'"


def _raw_lines_sql(table: str, ra_field: int, min_fields: int, key: bool) -> tuple[str, str]:
    """CTEs parsing a raw delivery: valid lines with ``ra, dec, phi, theta, pix``; the last CTE name."""
    key_col = f", regexp_replace(f[{ra_field}], {_WS}, '', 'g') AS obj_key" if key else ""
    key_out = ", obj_key" if key else ""
    head = f"""lines AS (SELECT DISTINCT path, line_no, line FROM {table}),
    split_ AS (SELECT path, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM lines),
    fields AS (SELECT path, line_no, len(f) AS n{key_col},
        regexp_replace(f[{ra_field + 1}], {_WS}, '', 'g') AS a, regexp_replace(f[{ra_field + 2}], {_WS}, '', 'g') AS b
        FROM split_),
    nums AS (SELECT path, line_no{key_out},
        CASE WHEN regexp_full_match(a, {_NUM}) THEN TRY_CAST(a AS DOUBLE) END AS ra0,
        CASE WHEN regexp_full_match(b, {_NUM}) THEN TRY_CAST(b AS DOUBLE) END AS dec FROM fields WHERE n >= {min_fields}),
    valid AS (SELECT path, line_no{key_out}, ((ra0 % 360.0) + 360.0) % 360.0 AS ra, dec,
        radians(((ra0 % 360.0) + 360.0) % 360.0) AS phi, radians(90 - dec) AS theta
        FROM nums WHERE isfinite(ra0) AND isfinite(dec) AND dec >= -90 AND dec <= 90)"""
    ctes, last = hsql.cell_ctes("valid", 15, "pix", "v")
    return head + ",\n" + ctes, last


_IRL, _IRL_LAST = _raw_lines_sql("ir_lines", 0, 2, key=False)
_DPL, _DPL_LAST = _raw_lines_sql("deep_lines", 1, 3, key=True)
INGEST_IR_LINES_SQL = f"WITH {_IRL} SELECT path, line_no, ra, dec, phi, theta, pix FROM {_IRL_LAST}"
INGEST_DEEP_LINES_SQL = f"WITH {_DPL} SELECT path, line_no, obj_key, ra, dec, phi, theta, pix FROM {_DPL_LAST}"

_IDX_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_IDX = rf"'^\(([+-]?[0-9]+),(?:({_IDX_NUM}),({_IDX_NUM})|\(({_IDX_NUM}),({_IDX_NUM})\))\)$'"
_INDEXED = f"""lines AS (SELECT DISTINCT path, line_no, line FROM cell_lines),
    body AS (SELECT path, line_no, regexp_replace(regexp_replace(line, '\\r$', ''), {_WS}, '', 'g') AS b FROM lines),
    parts AS (SELECT path, line_no, regexp_extract(b, {_IDX}, ['p', 'x1', 'y1', 'x2', 'y2']) AS g
        FROM body WHERE regexp_full_match(b, {_IDX})),
    idx AS (SELECT path, line_no, TRY_CAST(g.p AS BIGINT) AS pix,
        TRY_CAST(CASE WHEN g.x1 <> '' THEN g.x1 ELSE g.x2 END AS DOUBLE) AS phi,
        TRY_CAST(CASE WHEN g.y1 <> '' THEN g.y1 ELSE g.y2 END AS DOUBLE) AS theta FROM parts)"""
READ_INDEXED_LINES_SQL = f"""WITH {_INDEXED} SELECT path, line_no, pix, phi, theta FROM idx
    WHERE pix IS NOT NULL AND phi IS NOT NULL AND theta IS NOT NULL"""
_VER, _VER_LAST = hsql.cell_ctes("chk", 15, "expected_pix", "x")
VERIFY_CELL_IDS_SQL = f"""WITH {_INDEXED},
    chk AS (SELECT * FROM idx WHERE pix IS NOT NULL AND phi IS NOT NULL AND theta IS NOT NULL), {_VER}
    SELECT path, line_no, pix, expected_pix FROM {_VER_LAST} WHERE pix <> expected_pix"""
