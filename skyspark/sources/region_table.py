"""A table stored in one folder per sky region, of which single regions can be replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyspark.session import scratch_path


class RegionTable:
    """Rows filed by their region, the columns ``by``, and sorted by ``order`` within it.

    The table makes its own folder in the shared location. Rows are dealt to
    writers by ranges of region and ``order``, so each writes few regions and a crowded one is spread over
    several of them; end ``order`` with an id if very many rows can share a position.
    """

    def __init__(self, rows: DataFrame, name: str, by: list[str], order: list[str]) -> None:
        self.spark, self.by, self.order, self.schema = rows.sparkSession, by, order, rows.schema
        self.root = scratch_path(self.spark, name)
        self._write(rows, "errorifexists")

    def _write(self, rows: DataFrame, mode: str) -> None:
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_rows = rows.repartitionByRange(tasks, *self.by, *self.order).sortWithinPartitions(*self.by, *self.order)
        sorted_rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*self.by).parquet(self.root)

    def read(self) -> DataFrame:
        """The table as it is now; a filter on the region columns opens only those folders."""
        table = self.spark.read.schema(self.schema).parquet(self.root)  # a table without rows has no file to tell it
        return table.withColumns({c: F.col(c).cast("long") for c in self.by})

    def read_regions(self, regions: list[tuple[int, ...]]) -> DataFrame:
        """The rows of some regions; the folders of the others stay closed."""
        wanted = F.lit(False)
        for lead in {r[:-1] for r in regions}:
            same = F.col(self.by[-1]).isin([r[-1] for r in regions if r[:-1] == lead])
            for name, value in zip(self.by, lead, strict=False):
                same &= F.col(name) == value
            wanted |= same
        return self.read().where(wanted)

    def replace(self, regions: list[tuple[int, ...]], rows: DataFrame) -> None:
        """Replace the contents of ``regions`` by ``rows``, which lie in them; regions without rows are removed.

        ``rows`` may be derived from the table itself. No file of another region is touched.
        """
        staged = scratch_path(self.spark, "staged_regions")
        rows.write.parquet(staged)
        rows = self.spark.read.parquet(staged)
        filled = {tuple(r) for r in rows.select(*(F.col(c).cast("long") for c in self.by)).distinct().collect()}
        if filled:
            self._write(rows, "overwrite")
        files = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for region in set(regions) - filled:
            folder = files.Path("/".join([self.root, *(f"{c}={v}" for c, v in zip(self.by, region, strict=True))]))
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
