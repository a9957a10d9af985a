"""Cross-match jobs between the near-infrared (left) and optical (right) catalogues."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp
from skyspark.functions import healpix_sql as hsql
from skyspark.operators import groups
from skyspark.operators import match as m
from skyspark.operators import motion
from skyspark.plans.catalog_jobs import ORDER, indexed_deep, indexed_ir
from skyspark.plans.ingest_jobs import _persist_staged
from skyspark.session import scratch_path
from skyspark.sources import catalogs as cat
from skyspark.sources import lines as ln
from skyspark.sources import writers

RADIUS = m.LEGACY_RADIUS


def _left(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexed_ir(spark, data_dir).select(
        "src_id", F.col("pix"), F.col("phi").alias("phi_left"), F.col("theta").alias("theta_left")
    )


def _right(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexed_deep(spark, data_dir).select(
        "obj_id", F.col("pix"), F.col("phi").alias("phi_right"), F.col("theta").alias("theta_right")
    )


def _legacy(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "sep", m.legacy_sep(F.col("phi_left"), F.col("theta_left"), F.col("phi_right"), F.col("theta_right"))
    )


def same_cell_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-cell pairs under the legacy radius, with both positions in radians."""
    pairs = _legacy(m.same_cell_pairs(_left(spark, data_dir), _right(spark, data_dir)))
    return pairs.where(F.col("sep") < F.lit(RADIUS))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All near-infrared and optical pairs sharing an order-15 cell."""
    left = indexed_ir(spark, data_dir).select("src_id", "pix")
    right = indexed_deep(spark, data_dir).select("obj_id", "pix")
    return m.same_cell_pairs(left, right).select("src_id", "obj_id", "pix")


def match_same_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parity match: same-cell pairs with legacy separation below the radius."""
    return same_cell_matches(spark, data_dir).select("src_id", "obj_id", "pix", "sep")


def write_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parity match pairs saved as a table and read back."""
    root = scratch_path(spark, "write_matches")
    pairs = same_cell_matches(spark, data_dir).select(
        "src_id", "obj_id", "pix", "sep", "phi_left", "theta_left", "phi_right", "theta_right"
    )
    writers.write_table(pairs, root)
    return spark.read.parquet(root)


def exact_matches(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """All pairs closer than ``radius`` on the sphere: ``src_id, obj_id, sep, ir_ra, ir_dec, deep_ra, deep_dec``."""
    left = cat.ir_positions(spark, data_dir).select(
        "src_id", F.col("ra").alias("ir_ra"), F.col("dec").alias("ir_dec")
    )
    right = cat.deep_positions(spark, data_dir).select(
        "obj_id", F.col("ra").alias("deep_ra"), F.col("dec").alias("deep_dec")
    )
    return m.exact_pairs(left, right, radius, ("ir_ra", "ir_dec"), ("deep_ra", "deep_dec"))


def match_radius_profile(spark: SparkSession, data_dir: str, n_steps: int = 20, step_arcsec: float = 0.5) -> DataFrame:
    """Pairs of both catalogues per step of separation, and how many chance alone would give.

    Chance is measured by matching again after moving one catalogue north by
    60 arcsec, farther than any real pair.
    """
    right = cat.deep_positions(spark, data_dir).select("obj_id", F.col("ra").alias("deep_ra"), F.col("dec").alias("deep_dec"))
    steps = spark.range(n_steps).select(F.col("id").cast("int").alias("step"))
    for name, shift in (("n_pairs", 0.0), ("n_chance", 60.0)):
        moved = F.col("dec") + F.lit(shift / 3600.0)
        left = cat.ir_positions(spark, data_dir).where(moved <= 90.0).select("src_id", F.col("ra").alias("ir_ra"), moved.alias("ir_dec"))
        pairs = m.exact_pairs(left, right, n_steps * step_arcsec * m.ARCSEC, ("ir_ra", "ir_dec"), ("deep_ra", "deep_dec"))
        counts = pairs.groupBy(F.floor(F.col("sep") / (step_arcsec * m.ARCSEC)).cast("int").alias("step")).agg(F.count("*").alias(name))
        steps = steps.join(counts, "step", "left")
    return steps.fillna(0, ["n_pairs", "n_chance"])


def merge_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master catalogue: sources that are each other's nearest within the radius as one row, all others kept.

    The result is written as a table and read back.
    """
    pairs = exact_matches(spark, data_dir).select("src_id", "obj_id", "sep")
    of_src = pairs.groupBy("src_id").agg(F.min(F.struct("sep", "obj_id")).alias("n")).select("src_id", "n.obj_id", "n.sep")
    of_obj = pairs.groupBy("obj_id").agg(F.min(F.struct("sep", "src_id")).alias("n")).select("obj_id", "n.src_id")
    mutual = of_src.join(of_obj, ["src_id", "obj_id"])
    ir = cat.ir_positions(spark, data_dir, ("k_mag",)).select("src_id", F.col("ra").alias("ir_ra"), F.col("dec").alias("ir_dec"), "k_mag")
    deep = cat.deep_positions(spark, data_dir, ("mag_r",))
    columns = ("src_id", "obj_id", "sep", "ra", "dec", "mag_r", "k_mag")
    optical = deep.join(mutual.join(ir, "src_id"), "obj_id", "left").select(*columns)
    alone = ir.join(mutual, "src_id", "left_anti").withColumnsRenamed({"ir_ra": "ra", "ir_dec": "dec"})
    merged = optical.unionByName(alone, allowMissingColumns=True)
    root = scratch_path(spark, "merge_catalogs")
    writers.write_table(merged, root)
    return spark.read.parquet(root)


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair under the radius wherever cell edges fall, with both positions."""
    return exact_matches(spark, data_dir).select("src_id", "obj_id", "sep", "ir_ra", "ir_dec", "deep_ra", "deep_dec")


def collapsed_matches(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Pairs of near-infrared sources and distinct optical positions under ``radius``.

    Each optical position carries its smallest ``obj_id`` and ``n_here``, the
    sources sharing it, so crowded positions cost one pair per probe.
    """
    left = cat.ir_positions(spark, data_dir).select(
        "src_id", F.col("ra").alias("ir_ra"), F.col("dec").alias("ir_dec")
    )
    right = m.collapse_positions(cat.deep_positions(spark, data_dir), "obj_id").select(
        "obj_id", "n_here", F.col("ra").alias("deep_ra"), F.col("dec").alias("deep_dec")
    )
    return m.exact_pairs(left, right, radius, ("ir_ra", "ir_dec"), ("deep_ra", "deep_dec"))


def match_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per near-infrared source: nearest optical counterpart and how many lie within the radius."""
    return m.nearest(collapsed_matches(spark, data_dir), "src_id", "obj_id", weight="n_here")


def unmatched_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-infrared sources without an optical source within the radius."""
    left = cat.ir_positions(spark, data_dir)
    return left.join(collapsed_matches(spark, data_dir).select("src_id"), "src_id", "left_anti").select(
        "src_id", "ra", "dec"
    )


def match_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of optical counterparts per near-infrared source, zero included."""
    left = cat.ir_positions(spark, data_dir).select("src_id")
    k = m.counterpart_counts(left, collapsed_matches(spark, data_dir), "src_id", weight="n_here")
    return k.groupBy(F.col("k").alias("n_counterparts")).agg(F.count(F.lit(1)).alias("n_sources"))


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per near-infrared source, its sorted legacy separations to all same-cell optical sources.

    The report is also written as text: a ``== <src_id>`` line per source
    followed by its distances.
    """
    left = _left(spark, data_dir)
    pairs = _legacy(left.join(_right(spark, data_dir), "pix", "left"))  # no separation without a partner
    seps = pairs.groupBy("src_id", "pix").agg(F.sort_array(F.collect_list("sep")).alias("seps"))
    report = seps.select("src_id", "pix", F.size("seps").cast("long").alias("n_candidates"), "seps")
    root = scratch_path(spark, "match_report")
    writers.write_table(report, f"{root}/table")
    out = spark.read.parquet(f"{root}/table")
    writers.write_report(out, f"{root}/text", "src_id")
    return out


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: input rows, usable sources, same-cell candidates and matches of both modes.

    Each input is read once for its row count and its distinct usable ids;
    one same-cell join yields both the candidate and the legacy match count,
    and the exact grid join the third. The one-row tallies are stacked and
    pivoted into a single row.
    """
    def input_counts(table: str, id_col: str, rows: str, usable: str) -> DataFrame:
        raw = cat.read_table(spark, data_dir, table)
        agg = raw.agg(
            F.count(F.lit(1)).alias(rows),
            F.count_distinct(F.when(cat.is_usable("ra", "dec"), F.col(id_col))).alias(usable),
        )
        return agg.select(F.explode(F.array(
            F.struct(F.lit(rows).alias("k"), F.col(rows).alias("n")),
            F.struct(F.lit(usable).alias("k"), F.col(usable).alias("n")),
        )).alias("t")).select("t.*")

    pairs = _legacy(m.same_cell_pairs(_left(spark, data_dir), _right(spark, data_dir)))
    same = pairs.agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("sep") < F.lit(RADIUS)).alias("s")
    ).select(F.explode(F.array(
        F.struct(F.lit("n_candidates").alias("k"), F.col("c").alias("n")),
        F.struct(F.lit("n_same_cell").alias("k"), F.col("s").alias("n")),
    )).alias("t")).select("t.*")
    exact = exact_matches(spark, data_dir).agg(F.count(F.lit(1)).alias("n")).select(F.lit("n_exact").alias("k"), "n")
    tallies = (
        input_counts("ir_sources", "src_id", "n_left_rows", "n_left")
        .unionByName(input_counts("deep_sources", "obj_id", "n_right_rows", "n_right"))
        .unionByName(same)
        .unionByName(exact)
    )
    names = ["n_left_rows", "n_right_rows", "n_left", "n_right", "n_candidates", "n_same_cell", "n_exact"]
    return tallies.groupBy().pivot("k", names).agg(F.first("n")).select(*names)


def self_match_ir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct near-infrared sources within the radius: likely double entries."""
    return m.self_pairs(cat.ir_positions(spark, data_dir), "src_id", RADIUS)


def group_close_sources(spark: SparkSession, data_dir: str, limit_rad: float = m.ARCSEC) -> DataFrame:
    """Optical sources in chains of neighbours closer than one arcsecond, labelled by smallest id.

    Sources at one identical position are collapsed into one node first (its
    smallest id), so a crowded position costs one node instead of a number of
    pairs growing with the square of its sources. Close pairs of distinct
    positions form the edges; connected components label the positions; each
    source takes its position's label, and groups of one source are dropped.
    """
    pos = cat.deep_positions(spark, data_dir)
    nodes = pos.groupBy("ra", "dec").agg(F.min("obj_id").alias("node"))
    edges = m.self_pairs(nodes.select(F.col("node").alias("obj_id"), "ra", "dec"), "obj_id", limit_rad)
    comp = groups.connected_components(edges, "obj_id_a", "obj_id_b")
    labelled = (
        pos.join(nodes, ["ra", "dec"])
        .join(comp, "node", "left")
        .select("obj_id", F.coalesce(F.col("group_id"), F.col("node")).alias("group_id"))
    )
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return labelled.join(sizes, "group_id").select("obj_id", "group_id", "group_size")


def match_raw_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw lines of both surveys and pair same-cell lines under the legacy radius.

    Near-infrared lines come in two deliveries. All deliveries are ingested (with quarantines) and the matched pairs are
    written as a table, which is returned.
    """
    cols = ["path", "line_no", "phi", "theta", "pix"]
    ir_lines, field_lines = (cat.read_table(spark, data_dir, t, ln.LINE_SCHEMA) for t in ("ir_lines", "ir_field_lines"))
    ir_tab = _persist_staged(
        spark, "match_raw_ir", ln.stage_ir_lines(ir_lines.union(field_lines)),
        lambda s: ln.accepted_rows(s, ORDER).select(*cols), ln.rejected_rows,
    )
    deep_tab = _persist_staged(
        spark, "match_raw_deep", ln.stage_deep_lines(cat.read_table(spark, data_dir, "deep_lines", ln.LINE_SCHEMA)),
        lambda s: ln.accepted_rows(s, ORDER).select(*cols), ln.rejected_rows,
    )
    left = ir_tab.select(
        F.col("path").alias("left_path"), F.col("line_no").alias("left_line_no"), "pix",
        F.col("phi").alias("phi_left"), F.col("theta").alias("theta_left"),
    )
    right = deep_tab.select(
        F.col("path").alias("right_path"), F.col("line_no").alias("right_line_no"), "pix",
        F.col("phi").alias("phi_right"), F.col("theta").alias("theta_right"),
    )
    pairs = _legacy(m.same_cell_pairs(left, right)).where(F.col("sep") < F.lit(RADIUS))
    root = scratch_path(spark, "match_raw_catalogs")
    writers.write_table(
        pairs.select("left_path", "left_line_no", "right_path", "right_line_no", "pix", "sep"), root
    )
    return spark.read.parquet(root)


def check_ir_designations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-infrared sources whose designation does not encode their position within 1 arcsecond."""
    pattern = r"^J([0-9]{2})([0-9]{2})([0-9]{2}\.[0-9]{2})([+-])([0-9]{2})([0-9]{2})([0-9]{2}\.[0-9])$"
    src = cat.read_table(spark, data_dir, "ir_sources").select("src_id", "designation", "ra", "dec").dropDuplicates(
        ["src_id"]
    )
    d = F.col("designation")

    def g(i: int):
        return F.regexp_extract(d, pattern, i).try_cast("double")  # empty if malformed

    ok_form = F.coalesce(d.rlike(pattern), F.lit(False))
    dec_sign = F.when(F.regexp_extract(d, pattern, 4) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    staged = src.withColumns(
        {
            "__ok": ok_form,
            "__ra": F.lit(15.0) * (g(1) + g(2) / 60.0 + g(3) / 3600.0),
            "__dec": dec_sign * (g(5) + g(6) / 60.0 + g(7) / 3600.0),
            "__pos": cat.is_usable("ra", "dec"),
        }
    )
    sep = F.when(
        F.col("__ok") & F.col("__pos"),
        m.great_circle(F.col("__ra"), F.col("__dec"), hp.wrap_ra(F.col("ra")), F.col("dec")) / F.lit(m.ARCSEC),
    )
    out = staged.withColumn("sep_arcsec", sep)
    return out.where(
        ~F.col("__ok") | ~F.col("__pos") | (F.col("sep_arcsec") > 1.0)
    ).select("src_id", "designation", "sep_arcsec")


def field_cone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sources of each catalogue inside each survey field's cone.

    Each field is a cone query: the field list is one side of an exact
    distance join whose radius is the largest field radius, then each pair
    is held to its own field's radius.
    """
    fields = cat.read_table(spark, data_dir, "sky_fields").select(
        "field_id", F.col("ra_center").alias("f_ra"), F.col("dec_center").alias("f_dec"), "radius_deg"
    )
    max_r = fields.agg(F.max("radius_deg")).first()[0]
    if max_r is None:
        return fields.select("field_id", F.lit(0).cast("long").alias("n_deep"), F.lit(0).cast("long").alias("n_ir"))
    reach = math.radians(float(max_r)) + 1e-12

    def per_catalog(pos: DataFrame, id_col: str, name: str) -> DataFrame:
        right = pos.select(id_col, F.col("ra").alias("s_ra"), F.col("dec").alias("s_dec"))
        pairs = m.exact_pairs(fields, right, reach, ("f_ra", "f_dec"), ("s_ra", "s_dec"))
        inside = pairs.where(F.col("sep") <= F.radians(F.col("radius_deg")))
        return inside.groupBy("field_id").agg(F.count(id_col).alias(name))

    deep = per_catalog(cat.deep_positions(spark, data_dir), "obj_id", "n_deep")
    ir = per_catalog(cat.ir_positions(spark, data_dir), "src_id", "n_ir")
    return (
        fields.select("field_id")
        .join(deep, "field_id", "left")
        .join(ir, "field_id", "left")
        .fillna(0, ["n_deep", "n_ir"])
    )


def match_proper_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-infrared sources and stars too far apart for a normal match that the star's motion brings together."""
    stars = cat.positions(cat.read_table(spark, data_dir, "motion_stars"), "star_id", ("pm_ra", "pm_dec", "obs_time"))
    stars = stars.where((F.abs("pm_ra") < math.inf) & (F.abs("pm_dec") < math.inf))
    stars = stars.select("star_id", F.col("ra").alias("star_ra"), F.col("dec").alias("star_dec"), "pm_ra", "pm_dec", motion.years(F.col("obs_time")).alias("star_year"))
    sources = cat.ir_positions(spark, data_dir, ("obs_time",)).select("src_id", "ra", "dec", motion.years(F.col("obs_time")).alias("year"))
    return motion.match_moving(stars, sources, RADIUS)


# ---- reference SQL (DuckDB, tables as views under their names) --------------------

_D, _DL = hsql.indexed_sources("deep_sources", "obj_id", name="d")
_I, _IL = hsql.indexed_sources("ir_sources", "src_id", name="i")
_LEGACY = "sqrt(pow((i.phi - d.phi) * cos(radians((i.theta + d.theta) / 2)), 2) + pow(i.theta - d.theta, 2))"


def _haversine(ra1: str, dec1: str, ra2: str, dec2: str) -> str:
    return (
        f"2 * asin(sqrt(least(1.0, pow(sin((radians({dec2}) - radians({dec1})) / 2), 2) + cos(radians({dec1})) * "
        f"cos(radians({dec2})) * pow(sin(radians({ra2} - {ra1}) / 2), 2))))"
    )


# The radius is 0.00199 degrees of arc, so a Dec band of 0.002 degrees holds every candidate.
_EXACT = f"""ip AS ({hsql.usable_sources('ir_sources', 'src_id')}),
    dp AS ({hsql.usable_sources('deep_sources', 'obj_id')}),
    ex AS (SELECT ip.src_id, dp.obj_id, {_haversine('ip.ra', 'ip.dec', 'dp.ra', 'dp.dec')} AS sep,
           ip.ra AS ir_ra, ip.dec AS ir_dec, dp.ra AS deep_ra, dp.dec AS deep_dec
           FROM ip JOIN dp ON dp.dec BETWEEN ip.dec - 0.002 AND ip.dec + 0.002),
    pairs AS (SELECT * FROM ex WHERE sep < {RADIUS})"""

CANDIDATE_PAIRS_SQL = f"WITH {_D}, {_I} SELECT i.src_id, d.obj_id, i.pix FROM {_IL} i JOIN {_DL} d ON i.pix = d.pix"
MATCH_SAME_CELL_SQL = f"""WITH {_D}, {_I} SELECT * FROM (SELECT i.src_id, d.obj_id, i.pix, {_LEGACY} AS sep
    FROM {_IL} i JOIN {_DL} d ON i.pix = d.pix) WHERE sep < {RADIUS}"""
WRITE_MATCHES_SQL = f"""WITH {_D}, {_I} SELECT * FROM (SELECT i.src_id, d.obj_id, i.pix, {_LEGACY} AS sep,
    i.phi AS phi_left, i.theta AS theta_left, d.phi AS phi_right, d.theta AS theta_right
    FROM {_IL} i JOIN {_DL} d ON i.pix = d.pix) WHERE sep < {RADIUS}"""
MATCH_REPORT_SQL = f"""WITH {_D}, {_I},
    r AS (SELECT i.src_id, i.pix, list_sort(list({_LEGACY}) FILTER (WHERE d.obj_id IS NOT NULL)) AS seps
          FROM {_IL} i LEFT JOIN {_DL} d ON i.pix = d.pix GROUP BY i.src_id, i.pix)
    SELECT src_id, pix, CAST(len(coalesce(seps, [])) AS BIGINT) AS n_candidates, coalesce(seps, []) AS seps FROM r"""
MATCH_EXACT_SQL = f"WITH {_EXACT} SELECT src_id, obj_id, sep, ir_ra, ir_dec, deep_ra, deep_dec FROM pairs"
MATCH_NEAREST_SQL = f"""WITH {_EXACT},
    ranked AS (SELECT src_id, obj_id, sep, row_number() OVER (PARTITION BY src_id ORDER BY sep, obj_id) AS rn,
               count(*) OVER (PARTITION BY src_id) AS n_within FROM pairs)
    SELECT src_id, obj_id, sep, n_within FROM ranked WHERE rn = 1"""
UNMATCHED_SOURCES_SQL = f"""WITH {_EXACT} SELECT src_id, ra, dec FROM ip
    WHERE src_id NOT IN (SELECT src_id FROM pairs)"""
MATCH_MULTIPLICITY_SQL = f"""WITH {_EXACT},
    k AS (SELECT ip.src_id, count(pairs.obj_id) AS k FROM ip LEFT JOIN pairs ON pairs.src_id = ip.src_id GROUP BY ip.src_id)
    SELECT k AS n_counterparts, count(*) AS n_sources FROM k GROUP BY k"""
SELF_MATCH_IR_SQL = f"""WITH a AS ({hsql.usable_sources('ir_sources', 'src_id')}),
    p AS (SELECT x.src_id AS src_id_a, y.src_id AS src_id_b, {_haversine('x.ra', 'x.dec', 'y.ra', 'y.dec')} AS sep
          FROM a x JOIN a y ON y.dec BETWEEN x.dec - 0.002 AND x.dec + 0.002 AND x.src_id < y.src_id)
    SELECT src_id_a, src_id_b, sep FROM p WHERE sep < {RADIUS}"""
FIELD_CONE_COUNTS_SQL = f"""WITH ip AS ({hsql.usable_sources('ir_sources', 'src_id')}),
    dp AS ({hsql.usable_sources('deep_sources', 'obj_id')}),
    nd AS (SELECT f.field_id, count(DISTINCT dp.obj_id) AS n FROM sky_fields f JOIN dp
           ON dp.dec BETWEEN f.dec_center - f.radius_deg - 1e-6 AND f.dec_center + f.radius_deg + 1e-6
           AND {_haversine('f.ra_center', 'f.dec_center', 'dp.ra', 'dp.dec')} <= radians(f.radius_deg) GROUP BY 1),
    ni AS (SELECT f.field_id, count(DISTINCT ip.src_id) AS n FROM sky_fields f JOIN ip
           ON ip.dec BETWEEN f.dec_center - f.radius_deg - 1e-6 AND f.dec_center + f.radius_deg + 1e-6
           AND {_haversine('f.ra_center', 'f.dec_center', 'ip.ra', 'ip.dec')} <= radians(f.radius_deg) GROUP BY 1)
    SELECT f.field_id, coalesce(nd.n, 0) AS n_deep, coalesce(ni.n, 0) AS n_ir FROM sky_fields f
    LEFT JOIN nd ON nd.field_id = f.field_id LEFT JOIN ni ON ni.field_id = f.field_id"""
MATCH_SUMMARY_SQL = f"""WITH {_D}, {_I}, {_EXACT},
    sc AS (SELECT {_LEGACY} AS sep FROM {_IL} i JOIN {_DL} d ON i.pix = d.pix)
    SELECT (SELECT count(*) FROM ir_sources) AS n_left_rows, (SELECT count(*) FROM deep_sources) AS n_right_rows,
    (SELECT count(*) FROM ip) AS n_left, (SELECT count(*) FROM dp) AS n_right,
    (SELECT count(*) FROM sc) AS n_candidates, (SELECT count(*) FROM sc WHERE sep < {RADIUS}) AS n_same_cell,
    (SELECT count(*) FROM pairs) AS n_exact"""


def cone_search(
    spark: SparkSession, data_dir: str, ra: float = 150.1, dec: float = 2.2, radius_deg: float = 0.5
) -> DataFrame:
    """All usable sources of both catalogues within ``radius_deg`` of a position.

    A coarse RA/Dec box around the cone is pushed to the Parquet scans, so
    only row groups near the cone are read; each remaining source is then held
    to the exact great-circle distance. Returns ``catalog, id, ra, dec, sep_deg``.
    """
    box = cat.near_point(ra, dec, radius_deg * (1.0 + 1e-9) + 1e-9)
    limit = math.radians(radius_deg)
    parts = []
    for name, table, id_col in (("deep", "deep_sources", "obj_id"), ("ir", "ir_sources", "src_id")):
        raw = cat.read_table(spark, data_dir, table).where(box)
        pos = cat.positions(raw, id_col)
        sep = m.great_circle(F.lit(ra), F.lit(dec), F.col("ra"), F.col("dec"))
        parts.append(
            pos.withColumn("sep", sep).where(F.col("sep") <= F.lit(limit)).select(
                F.lit(name).alias("catalog"), F.col(id_col).alias("id"), "ra", "dec",
                F.degrees("sep").alias("sep_deg"),
            )
        )
    return parts[0].unionByName(parts[1])
