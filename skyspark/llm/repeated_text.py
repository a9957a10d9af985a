"""Passages that repeat text of an earlier document, found exactly by column-wise suffix sorting.

Every 50-byte string has an anchor: the 8-byte gram in it with the smallest
hash. Neighbouring strings with one anchor form a piece of text around it, and
equal strings always have equal anchors at the same place. So pieces are dealt
out by their anchor's hash, and each task sorts its own small collection.

The collection is sorted column by column, as in the multi-document
construction of a Burrows-Wheeler transform: each round inserts one more symbol of
every piece, right to left, and updates the order of the pieces' suffixes and the
common prefix of neighbours by passing once over the round before. Pieces are
aligned by their anchors, so equal strings start in the same column and become
neighbours there with a common prefix of at least 50. Only one column's state
is kept at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.llm.textops import BYTE_VALUES, chunks, mix, range_hash, running_hash, text_bytes

LENGTH = 50  # bytes of a string that counts as repeated
GRAM = 8
COLUMNS = LENGTH - GRAM + 1  # places of the anchor in a string, and so of a string in a piece
WIDTH = COLUMNS - 1 + LENGTH
CHUNK_BYTES = 4_000_000
TASKS_PER_SPLIT = 8  # of the sorting stage, so that a task's pieces fit in memory
_PLACE_BITS = np.uint64(30)  # of a byte within a chunk


@dataclass
class Pieces:
    """Text around anchors: the bytes from column ``first`` on hold ``count`` strings."""

    docs: np.ndarray
    starts: np.ndarray  # of the first string, in its document
    first: np.ndarray
    count: np.ndarray
    text: np.ndarray  # pieces x WIDTH, zero outside the strings

    def take(self, rows: np.ndarray) -> Pieces:
        return Pieces(self.docs[rows], self.starts[rows], self.first[rows], self.count[rows], self.text[rows])


def cut_pieces(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> tuple[Pieces, np.ndarray, np.ndarray]:
    """Pieces that hold all strings of the texts, each piece's anchor hash, and a hash of its whole text."""
    n = len(data)
    lengths = np.diff(offsets)
    if not (lengths >= LENGTH).any():
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none, none, np.zeros((0, WIDTH), np.uint8)), none.astype(np.uint64), none.astype(np.uint64)
    total = running_hash(data, BYTE_VALUES)
    at = np.arange(n - GRAM + 1)
    low = (range_hash(total, at, at + GRAM) >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    width = 1
    while 2 * width <= COLUMNS:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (COLUMNS - width)], low[COLUMNS - width :])
    anchor = (low & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    inside = np.ones(n + 1, np.int8)
    for k in range(len(offsets) - 1):  # no string crosses the end of its text
        inside[max(offsets[k], offsets[k + 1] - LENGTH + 1) : offsets[k + 1]] = 0
    valid = np.flatnonzero(inside[: len(anchor)])
    new = np.ones(len(valid), bool)
    new[1:] = (np.diff(anchor[valid]) != 0) | (np.diff(valid) != 1)
    begin = np.flatnonzero(new)
    start, count = valid[begin], np.diff(np.append(begin, len(valid)))
    place = anchor[start]
    first = COLUMNS - 1 - (place - start)
    padded = np.concatenate([np.zeros(COLUMNS - 1, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    text = sliding_window_view(padded, WIDTH)[place]
    column = np.arange(WIDTH)
    text = text * ((column >= first[:, None]) & (column < (first + count + LENGTH - 1)[:, None]))
    owner = np.searchsorted(offsets, start, "right") - 1
    whole = mix(range_hash(total, start, start + count + LENGTH - 1) + (first * 64 + count).astype(np.uint64))
    return Pieces(docs[owner], start - offsets[owner], first, count, text), range_hash(total, place, place + GRAM), whole


def _may_repeat(pieces: Pieces) -> np.ndarray:
    """Whether the anchor and its surroundings lie in two documents.

    A string reaches at least 16 bytes beyond its anchor's gram on one side, so
    repeated strings agree in the gram and 16 bytes before or after it.
    """
    result = np.zeros(len(pieces.docs), bool)
    for start in (COLUMNS - 1, COLUMNS - 1 - 16):
        parts = np.ascontiguousarray(pieces.text[:, start : start + 24]).view(np.uint64)
        key = mix(mix(parts[:, 0]) + parts[:, 1]) + parts[:, 2]
        order = np.argsort(key, kind="stable")
        group = np.flatnonzero(np.diff(key[order], prepend=~key[order][:1]) != 0)
        doc = pieces.docs[order]
        shared = np.minimum.reduceat(doc, group) != np.maximum.reduceat(doc, group)
        result[order] |= np.repeat(shared, np.diff(np.append(group, len(order))))
    return result


def _least_between(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The minimum of ``values[left + 1 .. right]`` for each pair, from minima over powers of two."""
    size = right - left
    level = np.frexp(size.astype(np.float64))[1] - 1
    out = np.empty(len(left), values.dtype)
    table = values
    for k in range(int(level.max(initial=0)) + 1):
        on = np.flatnonzero(level == k)
        out[on] = np.minimum(table[left[on] + 1], table[right[on] - (1 << k) + 1])
        table = np.minimum(table[: -(1 << k)], table[1 << k :]) if len(table) > 1 << k else table
    return out


def repeated_strings(pieces: Pieces) -> np.ndarray:
    """For each piece and column, whether the string there also starts in a document with a smaller id."""
    n = len(pieces.docs)
    found = np.zeros((n, COLUMNS), bool)
    if not n:
        return found
    symbols = np.ascontiguousarray(pieces.text.T)
    order, common = np.arange(n), np.full(n, 0, np.uint8)  # all suffixes are empty at first
    last = np.iinfo(np.int64).max
    for column in range(WIDTH - 1, -1, -1):
        inserted = symbols[column][order]  # this column's part of the transform
        moved = np.argsort(inserted, kind="stable")
        least = np.zeros(n, np.uint8)
        left, right = np.minimum(moved[:-1], moved[1:]), np.maximum(moved[:-1], moved[1:])
        least[1:] = np.where(inserted[moved[:-1]] == inserted[moved[1:]], _least_between(common, left, right) + 1, 0)
        order, common = order[moved], least
        if column < COLUMNS:
            group = np.flatnonzero(common < LENGTH)
            first, doc = pieces.first[order], pieces.docs[order]
            own = (first <= column) & (column < first + pieces.count[order])
            smallest = np.minimum.reduceat(np.where(own, doc, last), group)
            found[order, column] = own & (doc > np.repeat(smallest, np.diff(np.append(group, n))))
    return found


def _spans(pieces: Pieces, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated strings: document, start of the first string, end of the last."""
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edge == 1)
    end = np.nonzero(edge == -1)[1]
    at = pieces.starts[row] + start - pieces.first[row]
    return pieces.docs[row], at, at + (end - start) + LENGTH - 1


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by byte ranges."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return starts[at], reach[np.append(at[1:], len(starts)) - 1] if len(at) else reach


def _span_rows(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[bytes]]:
    order = np.argsort(docs, kind="stable")
    docs, pairs = docs[order], np.stack([starts, ends], axis=1)[order].astype(np.int64)
    at = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1)) if len(docs) else np.zeros(0, np.int64)
    cuts = [np.stack(_merged(p[:, 0], p[:, 1]), axis=1) for p in np.split(pairs, at[1:])] if len(at) else []
    return docs[at].tolist(), [c.tobytes() for c in cuts]


_PIECE_SCHEMA = "bucket int, n int, numbers binary, text binary, doc_id long, spans binary"


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: byte ranges repeated from documents with smaller ids, as packed (start, end) pairs.

    A document may have several rows, whose ranges can overlap. Pieces that
    repeat one of the same chunk are settled there, so a passage that many
    documents share is dealt out once per chunk only.
    """
    spark = docs.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_SPLIT * docs.rdd.getNumPartitions())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        for part in chunks(batches, limit=CHUNK_BYTES):
            data, offsets = text_bytes(part.column(1))
            pieces, anchors, whole = cut_pieces(data, offsets, part.column(0).to_numpy(zero_copy_only=False))
            order = np.lexsort((pieces.docs, whole))
            new = np.diff(whole[order], prepend=~whole[order][:1]) != 0
            smallest = pieces.docs[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            again = np.zeros(len(order), bool)
            again[order] = pieces.docs[order] > smallest
            gone = np.flatnonzero(again)
            at = pieces.starts[gone]
            ids, spans = _span_rows(pieces.docs[gone], at, at + pieces.count[gone] + LENGTH - 1)
            sent = np.flatnonzero(~again)
            bucket = (anchors[sent] % np.uint64(tasks)).astype(np.int64)
            sent = sent[np.argsort(bucket, kind="stable")]
            ends = np.cumsum(np.bincount(bucket, minlength=tasks))
            rows = []
            for b in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
                own = pieces.take(sent[ends[b - 1] if b else 0 : ends[b]])
                numbers = b"".join([own.docs.astype("<i8").tobytes(), own.starts.astype("<i8").tobytes(), own.first.astype("<i8").tobytes(), own.count.astype("<i8").tobytes()])
                rows.append((b, len(own.docs), squeeze.compress(numbers), squeeze.compress(own.text.tobytes()), None, None))
            rows += [(i % tasks, 0, None, None, i, s) for i, s in zip(ids, spans, strict=True)]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["bucket", "n", "numbers", "text", "doc_id", "spans"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        numbers, texts = [], []
        for batch in batches:
            done = batch.filter(pa.array([n == 0 for n in batch.column(1).to_pylist()], pa.bool_()))
            yield pa.RecordBatch.from_arrays([done.column(4), done.column(5)], names=["doc_id", "spans"])
            for n, x, t in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                if n:
                    numbers.append(np.frombuffer(expand.decompress(x), "<i8").reshape(4, n))
                    texts.append(np.frombuffer(expand.decompress(t), np.uint8).reshape(n, WIDTH))
        if not numbers:
            return
        pieces = Pieces(*np.concatenate(numbers, axis=1), np.concatenate(texts))
        del numbers, texts
        pieces = pieces.take(np.flatnonzero(_may_repeat(pieces)))
        ids, spans = _span_rows(*_spans(pieces, repeated_strings(pieces)))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spans, pa.binary())], names=["doc_id", "spans"])

    rows = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(deal, _PIECE_SCHEMA)
    return rows.repartition(tasks, "bucket").mapInArrow(settle, "doc_id long, spans binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that repeat 50-byte strings of documents with smaller ids.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every
    row; ``kept`` holds the remaining bytes. Texts are UTF-8 bytes, null is
    empty, and strings are compared as they stand in the input. Rows with the same
    id count as one document; rows without an id keep all their text.
    """
    found = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeezer = zstandard.ZstdCompressor(level=3)
        for part in chunks(batches):
            texts = [squeezer.compress((t or "").encode()) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary())], names=["doc_id", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for part in chunks(batches):
            rows = []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                raw = expand.decompress(text)
                pairs = np.frombuffer(b"".join(spans or []), "<i8").reshape(-1, 2)
                starts, ends = _merged(pairs[:, 0], np.minimum(pairs[:, 1], len(raw)))
                at = [0, *np.stack([starts, ends], axis=1).ravel().tolist(), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(at[::2], at[1::2], strict=True))
                rows.append((len(raw), len(raw) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept))
            n_bytes, removed, n_spans, digests, kept = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(digests, pa.string()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    texts = docs.select("doc_id", "text").mapInArrow(squeeze, "doc_id long, text binary")  # they are shuffled
    joined = texts.join(found, "doc_id", "left")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document of a data folder once repeated passages are removed."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
