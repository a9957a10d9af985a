"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A fingerprint has 64 bits: the majority, bit by bit, among the hashes of a document's shingles.
Documents are linked if theirs differ in two bits at most.

Each fingerprint's Hamming distances to a set of reference fingerprints, the pivots,
form its row of the pivot table. By the triangle inequality two fingerprints differ
in at least as many bits as any of their coordinates do. So rows are sorted by
the first coordinate, only those within two of each other meet, the other coordinates
rule out most of these, and the bits decide about the rest.

To spread that over tasks, fingerprints are dealt by their bits: of six parts at
least four agree between two linked fingerprints, so each goes to one group for every four parts.
A group has 20 to 22 bits left to differ in, which bounds its size whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.llm.row_groups import whole_groups
from skyspark.llm.textops import mix, ragged
from skyspark.operators.groups import connected_components, stars
from skyspark.session import ensure_checkpoint_dir

MAX_BITS = 2
SEED = 42
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64))
PART_BITS = (11, 11, 11, 11, 10, 10)
PAIR_BLOCK = 1 << 20  # pairs compared at once


def fingerprint(text: str | None, size: int = 3) -> int:
    """SimHash of the runs of ``size`` words, repeats included; 0 without words.

    A-Z count as a-z. A text with fewer words, but at least one, has its whole word sequence as its only run.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    starts = [0, *(e + 1 for e in ends)]
    runs = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :], strict=False)] or [xxhash.xxh64_intdigest(joined, SEED)]
    bits = np.unpackbits(np.array(runs, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(runs), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id, node`` of every row; node is the fingerprint as a signed number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), size) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "node"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, node long")


def pivot_table(values: np.ndarray) -> np.ndarray:
    """Hamming distance of each fingerprint to each pivot, a row per pivot."""
    return np.bitwise_count(values[None, :] ^ PIVOTS[:, None])


def close_pairs(group: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of the links between fingerprints of one group that differ in at most ``MAX_BITS`` bits.

    Returned are pairs of values, as signed numbers, with the same connected parts as all links have.
    """
    table = pivot_table(values)
    place = np.unique(group, return_inverse=True)[1] * 128 + table[0]
    order = np.argsort(place, kind="stable")
    place, values, table = place[order], values[order], table[1:, order]
    count = np.searchsorted(place, place + MAX_BITS, "right") - np.arange(len(place)) - 1
    ends = np.cumsum(count)
    high, low = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for some in np.split(np.arange(len(count)), np.searchsorted(ends, np.arange(PAIR_BLOCK, ends[-1] if len(ends) else 0, PAIR_BLOCK))):
        a, b = np.repeat(some, count[some]), ragged(some + 1, count[some])
        for distance in table:
            near = np.abs(distance[a].astype(np.int8) - distance[b].astype(np.int8)) <= MAX_BITS
            a, b = a[near], b[near]
        near = np.bitwise_count(values[a] ^ values[b]) <= MAX_BITS
        high, low = stars(np.concatenate([high, values[a[near]].view(np.int64)]), np.concatenate([low, values[b[near]].view(np.int64)]))
    return high, low


def links(nodes: DataFrame) -> DataFrame:
    """``a, b``: links between the distinct fingerprints ``node`` that connect all those within ``MAX_BITS`` bits."""
    shifts = [0, *accumulate(PART_BITS)]
    masks = [sum(((1 << PART_BITS[k]) - 1) << shifts[k] for k in four) for four in combinations(range(len(PART_BITS)), len(PART_BITS) - MAX_BITS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = nodes.select(F.explode(F.array(*(F.xxhash64(F.lit(k), F.col("node").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))).alias("key"), "node")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            a, b = close_pairs(table.column(0).to_numpy(), table.column(1).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(meet, "a long, b long")


def fingerprint_groups(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id linked through any chain, and that document is kept.
    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows stay repeated and share
    their verdict; rows without an id are linked too, but never give a group its id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = fingerprints(docs, size).checkpoint()
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("least"))
    groups = connected_components(links(nodes.select("node")))
    grouped = nodes.join(groups, "node")
    heads = grouped.groupBy("group_id").agg(F.min("least").alias("head"))
    named = nodes.join(groups.join(heads, "group_id").select("node", "head"), "node", "left").select("node", F.coalesce("head", "least").alias("component_id"))
    shown = F.lower(F.lpad(F.hex("node"), 16, "0"))
    return signed.join(named, "node").select("doc_id", shown.alias("fingerprint"), "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents of a data folder, by three-word shingles."""
    return fingerprint_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
