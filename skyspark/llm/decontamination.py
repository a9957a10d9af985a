"""Documents that contain benchmark items, exactly or edited.

Each item's rarest words are seeds, as many as it takes that every copy that reaches
the minimum score has one. Where a document has a seed, the words around it are
aligned with the item by Smith-Waterman, and the score tells how much of the item
is there, allowing for changed, added and dropped words.
Benchmarks are a stated query set: they are taken in blocks of bounded size, and
each block meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.llm.textops import Words, chunks, mix, ragged, text_bytes, words

BLOCK_ITEMS = 20_000
MIN_SCORE = 0.5  # of a perfect copy's score
MATCH, MISMATCH, GAP = 2, -1, -1
PASSAGE_WORDS = 1 << 20  # words of candidate passages looked at together; a longer passage is taken alone
_FILTER_BITS = 22


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item's score with itself."""
    if not len(item) or not len(passage):
        return 0.0
    slope = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH), out=new[1:])
        row = np.maximum.accumulate(new + slope) - slope  # gaps in the item
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


@dataclass(frozen=True)
class Seeds:
    """Sorted seed hashes with the item and word where each lies, and a bit table that rules most words out."""

    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray

    def hits(self, hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an index into ``hashes`` and an index into the seeds with equal hashes."""
        at = np.flatnonzero(table[hashes >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        n = high - low
        total = np.cumsum(n)
        seed = np.arange(total[-1] if len(n) else 0) - np.repeat(total - n - low, n)
        return np.repeat(at, n), seed

    def table(self) -> np.ndarray:
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return table


def _item_words(texts: list[str | None]) -> Words:
    return words(*text_bytes(pa.array(texts, pa.string())))


def _needed(own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of the item's rarest words, as many as it takes that no passage without them reaches the minimum.

    Every other word adds at most a match to an alignment, and each of these costs
    at least a mismatch or a gap inside it.
    """
    order = np.lexsort((own, counts))
    rank = np.empty(len(own), np.int64)
    rank[order] = np.cumsum(np.append(0, own[order][1:] != own[order][:-1]))  # equal words come together
    low, high = 0, int(rank.max())
    while low < high:
        middle = (low + high) // 2
        gain = np.append(0, np.cumsum(np.where(rank <= middle, max(MISMATCH, GAP), MATCH)))
        if (gain - np.minimum.accumulate(gain)).max() < MIN_SCORE * MATCH * len(own):
            high = middle
        else:
            low = middle + 1
    return np.flatnonzero(rank <= low)


def choose_seeds(docs: DataFrame, texts: list[str | None]) -> Seeds:
    """The needed words of each item, the rarest ones by their count over all documents."""
    items = _item_words(texts)
    wanted = np.unique(items.hashes)
    every = Seeds(wanted, wanted, wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, table = np.zeros(len(wanted), np.int64), every.table()
        for part in chunks(batches):
            _, seed = every.hits(words(*text_bytes(part.column(0))).hashes, table)
            counts += np.bincount(seed, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["seed", "n"])

    found = docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(wanted), np.int64)
    counts[found["seed"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    counts = counts[np.searchsorted(wanted, items.hashes)]
    spans = [slice(a, b) for a, b in zip(items.first[:-1], items.first[1:], strict=True)]
    places = [_needed(items.hashes[own], counts[own]) if own.start < own.stop else np.zeros(0, np.int64) for own in spans]
    item = np.repeat(np.arange(len(texts)), [len(p) for p in places])
    place = np.concatenate([np.zeros(0, np.int64), *places])
    hashes = items.hashes[items.first[item] + place]
    order = np.argsort(hashes, kind="stable")
    return Seeds(hashes[order], item[order], place[order])


def _item_keys(item: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix(hashes + mix(item.astype(np.uint64)))


def _promising(w: Words, items: Words, keys: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which passages have enough words of their item, close enough together, to reach the minimum in any order."""
    size = high - low
    passage = np.repeat(np.arange(len(size)), size)
    own = _item_keys(item[passage], w.hashes[ragged(low, size)])
    shared = keys[np.minimum(np.searchsorted(keys, own), len(keys) - 1)] == own
    worth = np.where(shared, MATCH, max(MISMATCH, GAP))
    gain = np.cumsum(worth)
    apart = passage * (2 * MATCH * len(worth) + 1)  # lets the running minimum start anew in each passage
    best = np.maximum.reduceat(gain - np.minimum.accumulate(gain - worth - apart) - apart, np.cumsum(size) - size)
    return best >= MIN_SCORE * MATCH * np.diff(items.first)[item]


def item_scores(column: pa.Array, seeds: Seeds, table: np.ndarray, items: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and best score over the whole text of every pair that reaches the minimum, text by text."""
    w = words(*text_bytes(column))
    at, seed = seeds.hits(w.hashes, table)
    text, item = np.searchsorted(w.first, at, "right") - 1, seeds.items[seed]
    size = np.diff(items.first)[item]
    # An alignment that reaches the minimum has fewer added words than the item has words.
    start = at - seeds.places[seed]  # where the item would begin
    low, high = np.maximum(w.first[text], start - size), np.minimum(w.first[text + 1], start + 2 * size)
    order = np.lexsort((low, item, text))
    text, item, low, high = text[order], item[order], low[order], high[order]
    new = np.ones(len(order), bool)  # passages that overlap become one
    new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (low[1:] > high[:-1])
    first = np.flatnonzero(new)
    text, item, low, high = text[first], item[first], low[first], high[np.append(first[1:], len(new))[: len(first)] - 1]
    keys = np.unique(_item_keys(np.repeat(np.arange(len(items.first) - 1), np.diff(items.first)), items.hashes))
    found: dict[tuple[int, int], float] = {}
    ends = np.cumsum(high - low)
    for some in np.split(np.arange(len(first)), np.searchsorted(ends, np.arange(PASSAGE_WORDS, ends[-1] if len(ends) else 0, PASSAGE_WORDS))):
        if not len(some):
            continue
        for k in some[_promising(w, items, keys, item[some], low[some], high[some])].tolist():
            score = align(items.hashes[items.first[item[k]] : items.first[item[k] + 1]], w.hashes[low[k] : high[k]])
            if score >= MIN_SCORE:
                pair = int(text[k]), int(item[k])
                found[pair] = max(score, found.get(pair, 0.0))
    pairs = np.array(list(found), np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1], np.array(list(found.values()), np.float64)


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    rows = benchmark.where("text is not null").select("item_id", "text").toLocalIterator()
    while block := list(islice(rows, BLOCK_ITEMS)):
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, n_items, leaked, items`` for every row of ``docs``.

    ``items`` lists ``item_id, score`` of every item that reaches the minimum, with its
    best score over the whole text, best first; ``n_items`` is their number, ``item_id``
    and ``score`` are those of the first. Rows without such an item have a null item
    and score 0; so has every row if the benchmark is empty. Repeated rows stay repeated.
    """
    listed = "array<struct<item_id: long, score: double>>"
    result = docs.selectExpr("doc_id", "text", f"cast(array() as {listed}) as items")
    for block in _blocks(benchmark):
        names, texts = pa.array([r.item_id for r in block], pa.int64()), [r.text for r in block]
        seeds = choose_seeds(docs, texts)

        def search(batches: Iterator[pa.RecordBatch], names=names, texts=texts, seeds=seeds) -> Iterator[pa.RecordBatch]:
            items, table = _item_words(texts), seeds.table()
            for part in chunks(batches):
                text, item, score = item_scores(part.column(1), seeds, table, items)
                pairs = pa.StructArray.from_arrays([names.take(pa.array(item)), pa.array(score)], names=["item_id", "score"])
                begin = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(begin, pairs)], names=[*part.schema.names, "more"])

        found = result.mapInArrow(search, f"doc_id long, text string, items {listed}, more {listed}")
        result = found.select("doc_id", "text", F.concat("items", "more").alias("items"))
    best_first = "array_sort(items, (a, b) -> case when a.score != b.score then int(sign(b.score - a.score)) when a.item_id < b.item_id then -1 when a.item_id > b.item_id then 1 else 0 end)"
    result = result.select("doc_id", F.expr(best_first).alias("items"))
    return result.selectExpr("doc_id", "get(items, 0).item_id as item_id", "coalesce(get(items, 0).score, 0D) as score", "bigint(size(items)) as n_items", "size(items) > 0 as leaked", "items")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    corpus = docs
    for block in _blocks(benchmark):
        texts = [r.text for r in block]
        seeds = choose_seeds(corpus, texts)

        def keep(batches: Iterator[pa.RecordBatch], texts=texts, seeds=seeds) -> Iterator[pa.RecordBatch]:
            items, table = _item_words(texts), seeds.table()
            for part in chunks(batches):
                text, _, _ = item_scores(part.column(part.schema.get_field_index("text")), seeds, table, items)
                yield part.filter(pa.array(~np.isin(np.arange(part.num_rows), text)))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents of a data folder."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
