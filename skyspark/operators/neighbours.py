"""Distance to the k-th nearest neighbour, however near or far it is.

There is no search radius to choose: each source finds its own. Sources are sorted along a
space-filling curve through the cube around the sphere, and those next to a
source on the curve give a distance within which k others lie for certain. The
ball of that size touches at most eight cubes of the curve's grid, of a size that fits the ball, and
each cube is one stretch of the curve. So crowded and empty sky are
searched alike, and the poles and RA 0/360 need no special case.

Spark sorts the sources into ranges of the curve and deals every stretch to the ranges
that it meets; tasks then look it up in their sorted range.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyspark.session import scratch_path

AXIS_BITS = 21
PAIR_BLOCK = 1 << 20  # distances computed at once


def great_circle(ra1: np.ndarray, dec1: np.ndarray, ra2: np.ndarray, dec2: np.ndarray) -> np.ndarray:
    """Great-circle distance in radians between positions in degrees (haversine)."""
    s_dec = np.sin(np.radians(dec2 - dec1) / 2)
    s_ra = np.sin(np.radians(ra2 - ra1) / 2)
    h = s_dec * s_dec + np.cos(np.radians(dec1)) * np.cos(np.radians(dec2)) * s_ra * s_ra
    return 2 * np.arcsin(np.sqrt(np.minimum(h, 1)))


def _unit(ra: np.ndarray, dec: np.ndarray) -> np.ndarray:
    """Position on the unit sphere, moved into the cube from 0 to 2: three rows."""
    a, d = np.radians(ra), np.radians(dec)
    return 1 + np.array([np.cos(d) * np.cos(a), np.cos(d) * np.sin(a), np.sin(d)])


def _interleave(axes: np.ndarray) -> np.ndarray:
    """The bits of three coordinates in turn: the place on the curve."""
    place = np.zeros(axes.shape[1], np.int64)
    for bit in range(AXIS_BITS):
        for k in range(3):
            place |= (axes[k] >> bit & 1) << (3 * bit + k)
    return place


def curve_place(ra: np.ndarray, dec: np.ndarray) -> np.ndarray:
    cells = 1 << AXIS_BITS
    return _interleave(np.minimum((_unit(ra, dec) * (cells / 2)).astype(np.int64), cells - 1))


def stretches(ra: np.ndarray, dec: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of the curve that hold all within ``reach`` radians of each position: its number, first and last place."""
    chord = 2 * np.sin(np.minimum(reach, np.pi) / 2) * (1 + 1e-9) + 1e-12
    level = np.clip(np.floor(-np.log2(chord)), 0, AXIS_BITS).astype(np.int64)  # cubes at least twice as wide as the chord
    width = 2.0 / (1 << level)
    unit, most = _unit(ra, dec), (1 << level) - 1
    low, high = (np.clip(np.floor((unit + side * chord) / width).astype(np.int64), 0, most) for side in (-1, 1))
    below = 3 * (AXIS_BITS - level)
    for upper in product((False, True), repeat=3):
        up = np.array(upper)[:, None]
        some = np.flatnonzero(np.all(~up | (low != high), axis=0))
        first = _interleave(np.where(up, high, low)[:, some]) << below[some]
        yield some, first, first + ((np.int64(1) << below[some]) - 1)


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i] .. starts[i] + counts[i] - 1`` of every i, in order."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def _certain_reach(ra: np.ndarray, dec: np.ndarray, k: int) -> np.ndarray:
    """For each of the sorted positions, a distance within which at least ``k`` others lie; pi if there are fewer."""
    found = np.full((2 * k, len(ra)), np.inf)
    for step in range(1, min(k, len(ra) - 1) + 1):
        apart = great_circle(ra[:-step], dec[:-step], ra[step:], dec[step:])
        found[step - 1, :-step] = apart
        found[k + step - 1, step:] = apart
    return np.minimum(np.partition(found, k - 1, axis=0)[k - 1], np.pi)


def _sorted_sources(sources: DataFrame, id_col: str, k: int) -> DataFrame:
    """``id, ra, dec, place, part, reach``, written in ranges of the curve."""
    spark = sources.sparkSession

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = curve_place(batch.column(1).to_numpy(), batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=["id", "ra", "dec", "place"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros((2, 0))  # the last positions of the batch before
        for batch in batches:
            here = np.array([batch.column(1).to_numpy(), batch.column(2).to_numpy()])
            both = np.concatenate([before, here], axis=1)
            reach = _certain_reach(*both, k)[before.shape[1] :]
            before = both[:, -k:]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach)], names=[*batch.schema.names, "reach"])

    placed = sources.select(F.col(id_col).alias("id"), "ra", "dec").mapInArrow(locate, "id long, ra double, dec double, place long")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id lets a position that very many sources share spread over several ranges.
    ranges = placed.repartitionByRange(tasks, "place", "id").sortWithinPartitions("place", "id").withColumn("part", F.spark_partition_id())
    path = scratch_path(spark, "sorted_sources")
    ranges.mapInArrow(measure, "id long, ra double, dec double, place long, part int, reach double").write.parquet(path)
    return spark.read.parquet(path)


def _homes(batches: list[pa.RecordBatch], copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted places and positions of a range; of very many sources at one position only ``copies`` can matter."""
    table = pa.Table.from_batches(batches)
    place, ra, dec = (table.column(c).to_numpy() for c in ("place", "ra", "dec"))
    order = np.lexsort((dec, ra, place))
    place, homes = place[order], np.array([ra[order], dec[order]])
    again = np.zeros(len(place), bool)
    again[copies:] = np.all(homes[:, copies:] == homes[:, :-copies], axis=0)
    return place[~again], homes[:, ~again]


def _nearest(ra: np.ndarray, dec: np.ndarray, first: np.ndarray, count: np.ndarray, homes: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` smallest distances of each position to ``count`` homes from ``first`` on: how many, and all in order."""
    ends = np.cumsum(count)
    sizes, found = [], []
    for some in np.split(np.arange(len(count)), np.searchsorted(ends, np.arange(PAIR_BLOCK, ends[-1] if len(ends) else 0, PAIR_BLOCK))):
        one = np.repeat(np.arange(len(some)), count[some])
        other = _spans(first[some], count[some])
        apart = great_circle(ra[some][one], dec[some][one], homes[0][other], homes[1][other])
        order = np.lexsort((apart, one))
        rank = np.arange(len(one)) - np.repeat(np.cumsum(count[some]) - count[some], count[some])
        found.append(apart[order][rank < keep])
        sizes.append(np.minimum(count[some], keep))
    return np.concatenate(sizes), np.concatenate(found)


def kth_neighbour(sources: DataFrame, id_col: str, k: int = 5) -> DataFrame:
    """``<id_col>, dist`` for every source: radians to its ``k``-th nearest other one, null if there are fewer.

    ``sources`` has unique ids and usable positions ``ra, dec`` in degrees. Sources at the same position count one by one, at distance 0.
    """
    held = _sorted_sources(sources, id_col, k)
    borders = held.groupBy("part").agg(F.min("place").alias("low"), F.max("place").alias("high")).orderBy("part").collect()  # a row per task
    parts, low, high = (np.array([r[c] for r in borders], np.int64) for c in ("part", "low", "high"))
    names = ["part", "kind", "place", "last", "id", "ra", "dec"]
    schema = "part int, kind int, place long, last long, id long, ra double, dec double"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ra, dec, reach = (batch.column(c).to_numpy() for c in range(4))
            for some, first, last in stretches(ra, dec, reach):
                begin = np.searchsorted(high, first)
                met = np.maximum(np.searchsorted(low, last, "right") - begin, 0)
                row = np.repeat(np.arange(len(some)), met)
                part = parts[_spans(begin, met)]
                at = some[row]
                columns = [part.astype(np.int32), np.ones(len(row), np.int32), first[row], last[row], ids[at], ra[at], dec[at]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, place, homes = [], None, None
        for batch in batches:
            split = int(np.searchsorted(batch.column(1).to_numpy(), 1))  # homes come first
            kept.append(batch.slice(0, split))
            if split < batch.num_rows:
                if homes is None:
                    place, homes = _homes(kept, k + 1)
                    kept.clear()
                asked = batch.slice(split)
                first = np.searchsorted(place, asked.column(2).to_numpy())
                count = np.searchsorted(place, asked.column(3).to_numpy(), "right") - first
                sizes, near = _nearest(asked.column(5).to_numpy(), asked.column(6).to_numpy(), first, count, homes, k + 1)
                listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(near))
                yield pa.RecordBatch.from_arrays([asked.column(4), listed], names=["id", "near"])

    homes = held.selectExpr("part", "0 as kind", "place", "place as last", "id", "ra", "dec")
    asked = held.where("reach > 0").select("id", "ra", "dec", "reach").mapInArrow(ask, schema)
    tasks = int(parts.max()) + 1 if len(parts) else 1
    dealt = homes.unionByName(asked).repartitionById(tasks, F.col("part")).sortWithinPartitions("kind", "place")
    near = dealt.mapInArrow(answer, "id long, near array<double>").groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("near"))).alias("near"))
    # A source finds itself as well, at distance 0.
    dist = F.when(F.col("reach") == 0, F.lit(0.0)).otherwise(F.get("near", F.lit(k)))
    return held.select("id", "reach").join(near, "id", "left").select(F.col("id").alias(id_col), dist.alias("dist"))
