"""Sinks: indexed interchange text, the sky tree, footprints, match tables, reports.

Every writer is paired with a reader, and the readers give back exactly what
was written (checked by round-trip tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.functions import healpix as hp


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def indexed_text_lines(df: DataFrame, pix: str = "pix", phi: str = "phi", theta: str = "theta") -> DataFrame:
    """``(pix,phi,theta)`` text, one ``line`` per row.

    Doubles are rendered by Spark's double-to-string cast, the shortest
    decimal that parses back to the same value, so the text is lossless.
    """
    return df.select(
        F.concat(
            F.lit("("), F.col(pix).cast("string"), F.lit(","), F.col(phi).cast("string"), F.lit(","),
            F.col(theta).cast("string"), F.lit(")"),
        ).alias("line")
    )


def write_indexed_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``(pix,phi,theta)`` lines ending in CR LF."""
    indexed_text_lines(df).write.mode(mode).option("lineSep", "\r\n").text(path)


def read_text_lines(spark: SparkSession, path: str, line_sep: str = "\r\n") -> DataFrame:
    """Read lines split on ``line_sep``: one ``line`` per line."""
    return spark.read.option("lineSep", line_sep).text(path).withColumnRenamed("value", "line")


def write_sky_tree(
    df: DataFrame, root: str, orders: tuple[int, int] = (0, 5), mode: str = "append",
    order: int = 15, pix: str = "pix", tiebreak: str | None = None,
) -> None:
    """Lay rows out as ``c<a>=<cell>/c<b>=<cell>/part-*.parquet``, sorted by ``pix`` in each part.

    Rows are range-partitioned on ``pix`` itself, so every task writes one
    contiguous stretch of sky and a crowded region is split over several
    tasks (and part files) instead of landing in one. The number of ranges is
    ``spark.sql.shuffle.partitions`` (sized to the cluster), fixed so that
    adaptive execution does not merge small ranges into a few tasks that would
    each write thousands of region files. ``mode`` is ``append`` (add a batch,
    leaving existing files) or ``overwrite``. ``tiebreak`` (for example the
    source id) joins ``pix`` in the range key, so even rows sharing one cell
    id can be spread over several writers.
    """
    a, b = orders
    cols = [f"c{a}", f"c{b}"]
    staged = df.withColumns({cols[0]: hp.ancestor(pix, order, a), cols[1]: hp.ancestor(pix, order, b)})
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        staged.repartitionByRange(n, *([F.col(pix)] + ([F.col(tiebreak)] if tiebreak else [])))
        .sortWithinPartitions(*cols, pix)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")  # replaces regions that have no new rows, too
        .partitionBy(*cols)
        .parquet(root)
    )


def read_sky_tree(spark: SparkSession, root: str, orders: tuple[int, int] = (0, 5)) -> DataFrame:
    """The whole tree back as one table; the layout columns are ``bigint``."""
    a, b = orders
    df = spark.read.parquet(root)
    return df.withColumns({f"c{a}": F.col(f"c{a}").cast("long"), f"c{b}": F.col(f"c{b}").cast("long")})


def read_sky_region(
    spark: SparkSession, root: str, cell: int, cell_order: int, orders: tuple[int, int] = (0, 5)
) -> DataFrame:
    """Rows of one region at the tree's second order, reading only that region's folder.

    The region's folder path follows from its id, so it is read directly
    (with ``basePath`` keeping the layout columns); no other folder of the
    tree is listed or opened.
    """
    a, b = orders
    if cell_order != b:
        raise ValueError(f"the tree is keyed by order {b}")
    top = cell >> (2 * (b - a))
    folder = f"{root.rstrip('/')}/c{a}={top}/c{b}={cell}"
    if not path_exists(spark, folder):
        schema = spark.read.parquet(root).schema
        return spark.createDataFrame([], schema).withColumns(
            {f"c{a}": F.col(f"c{a}").cast("long"), f"c{b}": F.col(f"c{b}").cast("long")}
        )
    df = spark.read.option("basePath", root).parquet(folder)
    return df.withColumns({f"c{a}": F.col(f"c{a}").cast("long"), f"c{b}": F.col(f"c{b}").cast("long")})


def write_partitioned(df: DataFrame, root: str, by: str, mode: str = "overwrite") -> None:
    """Write one folder per value of ``by``; ``overwrite`` replaces earlier output."""
    df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(by).parquet(root)


def read_partitioned(spark: SparkSession, root: str, by: str, cast: str = "int") -> DataFrame:
    """All folders of a partitioned table back as one table."""
    return spark.read.parquet(root).withColumn(by, F.col(by).cast(cast))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table; ``overwrite`` replaces earlier output."""
    df.write.mode(mode).parquet(path)


def report_text(df: DataFrame, id_col: str, seps: str = "seps") -> DataFrame:
    """A text block per source: ``== <id>`` then one distance per line."""
    header = F.concat(F.lit("== "), F.col(id_col).cast("string"))
    lines = F.concat(F.array(header), F.transform(F.col(seps), lambda s: s.cast("string")))
    return df.select(F.array_join(lines, "\n").alias("value"))


def write_report(df: DataFrame, path: str, id_col: str, seps: str = "seps") -> None:
    """Write the per-source report as text."""
    report_text(df, id_col, seps).write.mode("overwrite").text(path)
