"""Groups of similar sets among candidates that share a key.

Candidate generation (signature bands, rare tokens) yields members: a key and
the set that has it. Two sets are compared only if they share a key, and only
as long as they aren't known to belong together: small keys have all their
pairs compared at once; in a large one a few pivots are compared with the
others, leave, and the rest goes on to the next round. So a large group of
near copies costs about one comparison per copy, and no pair of different
groups is left out. Sets that differ can share many keys: from the second round on
they meet only in the first key that both still have.

Before two full sets meet, their parity sketches do: each element flips one of
256 bits, so two sketches differ in at most as many bits as the sets do in
elements. That rules out most pairs that share little more than a key, and
never a similar one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyspark.operators.groups import connected_components
from skyspark.session import checkpointed, ensure_checkpoint_dir

# For each round: up to how many members of a key have all their pairs compared, and
# the pivots of a larger key. Few at first, until most near copies are linked; the
# last entry holds for all further rounds.
ROUNDS = ((8, 1), (64, 8), (1024, 256))

SKETCH = ("bits0", "bits1", "bits2", "bits3")


def pack_sets(nodes: np.ndarray, items: np.ndarray, begin: np.ndarray) -> pa.RecordBatch:
    """``node, size, bits0-3, items`` of non-empty sets; set i has the elements from ``begin[i]`` to ``begin[i + 1]``."""
    flips = np.uint64(1) << ((items >> np.uint64(56)) & np.uint64(63))
    word = items >> np.uint64(62)
    bits = [np.bitwise_xor.reduceat(np.where(word == k, flips, np.uint64(0)), begin[:-1]) if len(nodes) else flips for k in range(len(SKETCH))]
    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(nodes), [None, pa.py_buffer(begin.astype(np.int64) * 8), pa.py_buffer(np.ascontiguousarray(items))])
    columns = [pa.array(nodes, pa.int64()), pa.array(np.diff(begin), pa.int64()), *(pa.array(b.view(np.int64)) for b in bits), packed.cast(pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["node", "size", *SKETCH, "items"])


PACKED = f"node long, size long, {', '.join(f'{c} long' for c in SKETCH)}, items binary"


def overlaps(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two packed sets of 64-bit hashes have at least that Jaccard similarity."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    common = len(x) + len(y) - len(np.union1d(x, y))
    return 100 * common >= percent * (len(x) + len(y) - common)


def verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets (``node, items``) are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, x, y = batch.columns
            same = [overlaps(p.as_buffer(), q.as_buffer(), percent) for p, q in zip(x, y, strict=True)]
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(same, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def _pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of a pivot and another member of its key that may be similar and differ in label.

    The sizes bound the similarity, and so do the sketches and the places of the common
    key in the two ordered sets: what comes before them isn't common.
    """
    fields = ("node", "label", "size", "place", *SKETCH)
    differ = " + ".join(f"bit_count({c} ^ p_{c})" for c in SKETCH)
    once = ""
    if "keys" in members.columns:
        fields, once = (*fields, "keys"), " and key = array_min(array_intersect(keys, p_keys))"
    pivots = members.where("pivot").select("key", *(F.col(c).alias(f"p_{c}") for c in fields))
    met = members.join(pivots, "key").where(
        f"(p_node < node or not pivot) and p_node != node and p_label != label"
        f" and 100 * least(size, p_size) >= {percent} * greatest(size, p_size)"
        f" and {100 + percent} * least(size - place, p_size - p_place) >= {percent} * (size + p_size)"
        f" and {100 + percent} * ({differ}) <= {100 - percent} * (size + p_size){once}"
    )
    return met.select(F.least("p_node", "node").alias("a"), F.greatest("p_node", "node").alias("b")).distinct()


def similar_groups(members: DataFrame, sets: DataFrame, percent: int = 80) -> DataFrame:
    """``node, group_id`` of every set that is similar to another, linked through any chain.

    ``members`` has ``key, node`` and the ``place`` of the key in the set if keys are
    elements in a common order (0 otherwise); ``sets`` has the rows of ``pack_sets`` for
    every node that shares a key.
    """
    ensure_checkpoint_dir(members.sparkSession)
    sets = checkpointed(sets)
    columns = ("key", "node", "size", "place", *SKETCH)
    members = members.select("key", "node", "place").join(sets.select("node", "size", *SKETCH).distinct(), "node").select(*columns)
    groups, number = None, 0
    while True:
        small, pivots = ROUNDS[min(number, len(ROUNDS) - 1)]
        labelled = members.withColumn("label", F.col("node"))
        if groups is not None:
            labelled = members.join(groups, "node", "left").select(*columns, F.coalesce("group_id", "node").alias("label"))
        keys = labelled.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("least"), F.min("label").alias("l0"), F.max("label").alias("l1")).where("l0 < l1")
        drawn = F.pmod(F.xxhash64("node", F.lit(number)), F.col("n")) < pivots - 1  # about that many, and one for certain
        live = checkpointed(labelled.join(keys.select("key", "n", "least"), "key").select(*columns, "label", ((F.col("n") <= small) | (F.col("node") == F.col("least")) | drawn).alias("pivot")))
        compared = live if groups is None else live.join(live.groupBy("node").agg(F.collect_list("key").alias("keys")), "node")
        links = verify_pairs(_pairs(compared, percent), sets, percent)
        if groups is not None:
            links = links.union(groups.where("node != group_id"))
        groups = connected_components(links)
        members = live.where(~F.col("pivot")).select(*columns)
        if members.isEmpty():
            return groups
        number += 1
