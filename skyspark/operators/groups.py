"""Connected components of a pair list, as iterated Spark joins.

Used to group sources into chains of close neighbours. First every task contracts
the edges it holds to stars. If one task could hold all edges, that is the result;
else edges are contracted by alternating two steps until only stars are left. In the first, every vertex links
its larger neighbours to its smallest neighbour; in the second, its smaller
ones. Both keep the components, and in the end every vertex hangs directly on
the smallest one of its component. Chains shrink by a constant factor per
round, whatever the order of their ids.

Every round ends in a reliable checkpoint (in ``spark.checkpoint.dir``), so
the lineage stays one round long and a lost executor costs one round. No step
gathers the neighbours of a vertex: a hub meets its minimum in a join, which
adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyspark.session import checkpointed, ensure_checkpoint_dir

TASK_EDGES = 1 << 20  # edges that one task contracts in its memory


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every vertex but the smallest of its component, and that smallest one."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while len(u):
        np.minimum.at(root, np.maximum(u, v), np.minimum(u, v))
        while np.any(root != root[root]):
            root = root[root]
        u, v = root[u], root[v]
        u, v = u[u != v], v[u != v]
    leaf = root != np.arange(len(ids))
    return ids[leaf], ids[root[leaf]]


def _contract_in_tasks(edges: DataFrame, tasks: int) -> DataFrame:
    """The same components with the edges of each task contracted to stars."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if held:
            hi, lo = stars(*(np.concatenate(x) for x in zip(*held, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(hi), pa.array(lo)], names=["hi", "lo"])

    return edges.coalesce(tasks).mapInArrow(contract, "hi long, lo long")


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges ``hi > lo``: larger neighbours first, then smaller ones."""
    both = edges.selectExpr("inline(array(named_struct('u', hi, 'v', lo), named_struct('u', lo, 'v', hi)))")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
    least = large.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = large.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", F.col("m").alias("lo"))).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every vertex with a smaller neighbour has only that one, and no larger ones."""
    ends = edges.selectExpr("inline(array(named_struct('v', hi, 'up', 1, 'down', 0), named_struct('v', lo, 'up', 0, 'down', 1)))")
    return ends.groupBy("v").agg(F.sum("up").alias("ups"), F.max("down").alias("down")).where("ups + down > 1 and ups > 0").isEmpty()


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b", task_edges: int = TASK_EDGES) -> DataFrame:
    """``node, group_id`` for every vertex of an undirected edge list.

    ``group_id`` is the smallest vertex id of the component. Loops and edges
    with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col(src).cast("long"), F.col(dst).cast("long")
    edges = checkpointed(edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")))
    tasks = -(-edges.count() // task_edges) or 1
    current = _contract_in_tasks(edges, tasks)
    current = checkpointed(current if tasks == 1 else current.distinct())
    while tasks > 1 and not _settled(current):
        current = checkpointed(_contract(current))
    roots = current.select(F.col("lo").alias("node")).distinct()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("group_id")).union(roots.select("node", F.col("node").alias("group_id")))
