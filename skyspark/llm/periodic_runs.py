"""Stretches of a text that repeat one phrase over and over, found through suffix trees.

A run is a stretch of words with a smallest period q that no neighbouring word
extends. Every run holds a Lyndon root: a stretch of q words that is smaller than all
its own suffixes, in the order of words or in the reverse one. So the longest
Lyndon stretch at each word, in both orders, gives all candidates. How far a
candidate's period holds to the right is the longest common extension (LCE) of two
suffixes, and to the left that of two prefixes. Ukkonen's suffix trees of the document and of its
reversal answer both: the extension is the depth of the lowest common ancestor
of two leaves, a range minimum over the tree's Euler tour.

In a run of r periods every word occurs r times or more. So words that are rarer
between two breaks are breaks themselves, and trees are needed only for
what is left between them, which is nothing in most documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyspark.llm.textops import chunks, text_bytes, words

MIN_WORDS, MIN_PERIODS = 6, 4
_BLOCK = 32

RUN = np.dtype([("start", "<i8"), ("length", "<i8"), ("period", "<i8")])


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of integers, prepared for extensions of many places at once.

    ``rank`` has the place of every suffix among the sorted suffixes.
    """

    def __init__(self, sequence: list[int]) -> None:
        end = min(sequence, default=0) - 1  # a symbol of its own, smaller than all others
        order, depths = self._tour(*self._build([*sequence, end]))
        self.size = len(sequence)
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self._prepare(np.array(depths, np.int32))

    @staticmethod
    def _build(s: list[int]) -> tuple[list[int], list[dict[int, int]]]:
        """Depth and children of every inner node; a child is a node, or ``~i`` for the leaf of suffix i."""
        depth, begin, link, child = [0], [0], [0], [{}]
        node = leaf = 0
        for i, symbol in enumerate(s):
            waiting = 0  # node without a suffix link yet
            while leaf <= i:
                at = leaf + depth[node]  # from here on the suffix lies below the node
                to = child[node].get(s[at])
                if to is None:
                    child[node][symbol] = ~leaf
                    if waiting:
                        link[waiting] = node
                        waiting = 0
                else:
                    if to < 0:
                        start = depth[node] + ~to
                    elif i - at >= depth[to] - depth[node]:
                        node = to
                        continue
                    else:
                        start = begin[to]
                    split = start + i - at
                    if s[split] == symbol:
                        if waiting:
                            link[waiting] = node
                        break
                    above = len(depth)
                    depth.append(i - leaf)
                    begin.append(start)
                    link.append(0)
                    child.append({s[split]: to, symbol: ~leaf})
                    child[node][s[at]] = above
                    if to >= 0:
                        begin[to] = split
                    if waiting:
                        link[waiting] = above
                    waiting = above
                leaf += 1
                node = link[node]
        return depth, child

    @staticmethod
    def _tour(depth: list[int], child: list[dict[int, int]]) -> tuple[list[int], list[int]]:
        """The leaves of an Euler tour, and the depth of the highest node it passes before each of them.

        That node is the lowest common ancestor of a leaf and the one before it; the other steps
        don't matter for the ancestor of two leaves.
        """
        leaves, passed = [], []
        nodes, above = [0], [0]
        while nodes:
            node, shared = nodes.pop(), above.pop()
            if node < 0:
                leaves.append(~node)
                passed.append(shared)
            else:
                below = child[node]
                nodes += [below[symbol] for symbol in sorted(below, reverse=True)]
                above += [depth[node]] * (len(below) - 1)
                above.append(shared)
        return leaves, passed

    def _prepare(self, depths: np.ndarray) -> None:
        """Minima from both ends of each block of the tour, and of 1, 2, 4, ... blocks."""
        blocks = np.full(-(-len(depths) // _BLOCK) * _BLOCK, np.iinfo(np.int32).max, np.int32)
        blocks[: len(depths)] = depths
        blocks = blocks.reshape(-1, _BLOCK)
        self._depths = blocks.ravel()
        self._head = np.minimum.accumulate(blocks, axis=1).ravel()
        self._tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        self._levels = [blocks.min(axis=1)]
        while len(self._levels[-1]) > 1 << (len(self._levels) - 1):
            last, step = self._levels[-1], 1 << (len(self._levels) - 1)
            self._levels.append(np.minimum(last[:-step], last[step:]))

    def extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``i`` and ``j``, which differ, element by element."""
        a, b = np.minimum(self.rank[i], self.rank[j]) + 1, np.maximum(self.rank[i], self.rank[j])
        p, q = a // _BLOCK, b // _BLOCK
        least = np.minimum(self._tail[a], self._head[b])
        near = np.flatnonzero(p == q)
        if len(near):
            steps = np.minimum(a[near, None] + np.arange(_BLOCK), b[near, None])
            least[near] = self._depths[steps].min(axis=1)
        width = q - p - 1
        level = np.frexp(np.maximum(width, 1))[1] - 1
        for k in range(len(self._levels)):
            on = np.flatnonzero((level == k) & (width > 0))
            if len(on):
                found = np.minimum(self._levels[k][p[on] + 1], self._levels[k][q[on] - (1 << k)])
                least[on] = np.minimum(least[on], found)
        return least


def next_smaller(rank: list[int]) -> np.ndarray:
    """For every place, the next one with a smaller rank, or the end."""
    out, stack = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while stack and rank[stack[-1]] > r:
            out[stack.pop()] = i
        stack.append(i)
    return np.array(out, np.int64)


def find_runs(sequence: list[int], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """All runs of at least that many words and periods (2 or more), by start, then period."""
    n = len(sequence)
    if not n:
        return np.zeros(0, RUN)
    tree = SuffixTree(sequence)
    rank = tree.rank[:n]
    start = np.tile(np.arange(n), 2)
    period = np.concatenate([next_smaller(rank.tolist()), next_smaller((-rank).tolist())]) - start
    some = period * min_periods <= n
    start, period = start[some], period[some]
    right, after = np.zeros(len(start), np.int64), start + period < n
    right[after] = tree.extension(start[after], (start + period)[after])
    del tree
    back = SuffixTree(sequence[::-1])
    left, before = np.zeros(len(start), np.int64), start > 0
    left[before] = back.extension(n - start[before], (n - start - period)[before])
    runs = np.empty(len(start), RUN)
    runs["start"], runs["length"], runs["period"] = start - left, left + period + right, period
    runs = np.unique(runs[runs["length"] >= np.maximum(min_words, min_periods * period)])
    # A Lyndon stretch at the end of the text can show a multiple of the period, over the same words.
    same = np.zeros(len(runs), bool)
    same[1:] = (runs["start"][1:] == runs["start"][:-1]) & (runs["length"][1:] == runs["length"][:-1])
    return runs[~same][np.lexsort((runs["period"][~same], runs["start"][~same]))]


def repetitive_words(hashes: np.ndarray, text: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Places of the words that can lie in a run: often enough between two words that can't."""
    place = np.arange(len(hashes))
    ids, part = np.unique(hashes, return_inverse=True)[1], text
    before = -1
    while len(place) != before:
        before = len(place)
        _, inverse, counts = np.unique(part * len(hashes) + ids, return_inverse=True, return_counts=True)
        often = counts[inverse] >= min_periods
        place, ids = place[often], ids[often]
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(place) > 1) | (np.diff(text[place]) != 0)
        part = np.cumsum(new) - 1
        long = np.bincount(part, minlength=1)[part] >= min_words
        place, ids, part = place[long], ids[long], part[long]
    return place


def _runs_of_texts(column: pa.Array, min_words: int, min_periods: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """How many words each text has, and its runs."""
    w = words(*text_bytes(column), fold_case=False)
    count = np.diff(w.first)
    text = np.repeat(np.arange(len(column)), count)
    place = repetitive_words(w.hashes, text, min_words, min_periods)
    runs = [np.zeros(0, RUN)] * len(column)
    for own in np.split(place, np.flatnonzero(np.diff(text[place])) + 1) if len(place) else []:
        symbols = np.unique(w.hashes[own], return_inverse=True)[1]
        gaps = np.flatnonzero(np.diff(own) > 1) + 1
        sequence = np.insert(symbols, gaps, -1 - np.arange(len(gaps)))  # every break is a symbol of its own
        found = find_runs(sequence.tolist(), min_words, min_periods)
        k = text[own[0]]
        found["start"] = np.insert(own, gaps, -1)[found["start"]] - w.first[k]
        runs[k] = found
    return count, runs


def collapse(text: str | None, runs: np.ndarray) -> str:
    """The words of a text, joined by one space, without those that a run repeats after its first period."""
    kept = (text or "").encode().split()
    if len(runs):
        depth = np.zeros(len(kept) + 1, np.int64)
        np.add.at(depth, runs["start"] + runs["period"], 1)
        np.add.at(depth, runs["start"] + runs["length"], -1)
        kept = [kept[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(kept).decode()


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space and compared as they stand. ``runs`` lists the start (word
    number from 0), length and period of every run of at least ``min_words`` words and ``min_periods``
    periods, by start, then period; ``collapsed`` is the text without their repetitions. Null and empty
    texts have no runs and an empty collapsed text; repeated rows and null ids are rows like any other.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            count, runs = _runs_of_texts(part.column(1), min_words, min_periods)
            flat = np.concatenate([np.zeros(0, RUN), *runs])
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(flat[c])) for c in RUN.names], RUN.names)
            listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), fields)
            short = pa.array([collapse(t, r) for t, r in zip(part.column(1).to_pylist(), runs, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(count, pa.int64()), listed, short], names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One line per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as l, r.start as start, r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("top", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        (-F.col("top.l")).alias("length"),
        F.col("top.period").alias("period"),
        F.expr("1000 * -top.l div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
