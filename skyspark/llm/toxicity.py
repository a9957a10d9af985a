"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Labels exist for whole documents only. A sentence's score is a logistic
function of its words; a document's score is the noisy-or of its sentences:
the chance that at least one is toxic. The weights are fitted to the document
labels through that combination, so blame settles on the sentences that
distinguish toxic documents, and these can then be pointed out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.llm.textops import FOLDED_VALUES, chunks, range_hash, running_hash, text_bytes, word_ranges

MAX_TOXIC, MAX_CLEAN = 4000, 8000  # labelled documents used for fitting, at most
BINS = 1 << 20
PREFIXES = (4, 6, 8)  # bytes of a word's start that count as features besides the word
MIN_DOCS, MIN_LIFT = 3, 4.0  # toxic documents with a feature; how much more frequent it is in them
STEPS = 300

_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?\n")] = True
_TRAILS_WORD = np.zeros(256, bool)
_TRAILS_WORD[list(b".,;:!?\"')")] = True


@dataclass
class Sentences:
    """Words' features by sentence, and sentences by text (``n + 1`` entries)."""

    features: np.ndarray  # words x (1 + prefixes)
    of_word: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # code points within the text
    ends: np.ndarray


def sentences(column: pa.Array) -> Sentences:
    data, offsets = text_bytes(column)
    starts, ends, first = word_ranges(data, offsets)
    bare = ends - (_TRAILS_WORD[data[ends - 1]] & (ends - starts > 1)) if len(ends) else ends
    total = running_hash(data, FOLDED_VALUES)
    cuts = [range_hash(total, starts, bare)]
    cuts += [range_hash(total, starts, np.minimum(starts + p, bare)) + np.uint64(p) for p in PREFIXES]
    features = np.stack([(h % np.uint64(BINS)).astype(np.int32) for h in cuts], axis=1)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    breaks = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_ENDS_SENTENCE[data], out=breaks[1:])
    group = breaks[starts] + text
    new = np.flatnonzero(np.diff(group, prepend=-1)) if len(group) else np.zeros(0, np.int64)
    of_word = np.zeros(len(starts), np.int64)
    of_word[new[1:]] = 1
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    last = np.append(new[1:], len(starts)) - 1
    base = points[offsets[:-1]][text[new]]
    return Sentences(features, np.cumsum(of_word), np.searchsorted(new, first), points[starts[new]] - base, points[ends[last]] - base)


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float

    def sentence_scores(self, s: Sentences) -> np.ndarray:
        word = self.weights[s.features].sum(axis=1)
        z = np.bincount(s.of_word, word, minlength=s.first[-1]) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def noisy_or(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The chance that at least one of each text's sentences is toxic; 0 without sentences."""
    total = np.zeros(len(scores) + 1)
    np.cumsum(np.log1p(-np.minimum(scores, 1 - 1e-9)), out=total[1:])
    return 1 - np.exp(np.minimum(total[first[1:]] - total[first[:-1]], 0))


def fit(texts: pa.Table, toxic: np.ndarray, weight: np.ndarray) -> Model:
    """Fit on texts with document labels; ``weight`` undoes the sampling of the two classes."""
    parts = [sentences(b.column(0)) for b in chunks(iter(texts.to_batches()), texts.column_names[0])]
    counts = np.zeros((2, BINS), np.int32)
    at = 0
    for p in parts:
        n = len(p.first) - 1
        doc = np.repeat(np.arange(n), np.diff(p.first))[p.of_word] if len(p.of_word) else p.of_word
        seen = np.unique(doc[:, None] * BINS + p.features) if len(doc) else np.zeros(0, np.int64)
        label = toxic[at + seen // BINS]
        for y in (0, 1):
            counts[y] += np.bincount(seen[label == y] % BINS, minlength=BINS).astype(np.int32)
        at += n
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((toxic == 0).sum()))
    lift = (counts[1] + 0.1) / n_toxic / ((counts[0] + 0.5) / n_clean)
    chosen = np.flatnonzero((counts[1] >= MIN_DOCS) & (lift >= MIN_LIFT))
    place = np.full(BINS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    rows, cols, first, done = [], [], [np.zeros(1, np.int64)], 0
    for p in parts:
        col = place[p.features]
        on = col >= 0
        rows.append(np.broadcast_to(p.of_word[:, None], col.shape)[on] + done)
        cols.append(col[on])
        first.append(p.first[1:] + done)
        done += p.first[-1]
    row, col, begin = np.concatenate([[], *rows]).astype(np.int64), np.concatenate([[], *cols]).astype(np.int64), np.concatenate(first)
    doc_of = np.repeat(np.arange(len(toxic)), np.diff(begin))
    # Start at the log lifts; Adam on the weighted log loss with a small ridge.
    theta = np.append(np.log(lift[chosen]) / (1 + len(PREFIXES)), -6.0)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    scale = weight / weight.sum() if len(weight) else weight
    for step in range(1, STEPS + 1):
        z = np.bincount(row, theta[col], minlength=done) + theta[-1]
        p = np.clip(1 / (1 + np.exp(-np.clip(z, -30, 30))), 1e-9, 1 - 1e-9)
        whole = np.clip(noisy_or(p, begin), 1e-9, 1 - 1e-9)
        slope = np.where(toxic == 1, -(1 - whole) / whole, 1.0) * scale  # of the loss by -log(1 - p), summed
        g = slope[doc_of] * p
        grad = np.append(np.bincount(col, g[row], minlength=len(chosen)), g.sum())
        grad[:-1] += 1e-5 * theta[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
        theta -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BINS, np.float32)
    weights[chosen] = theta[:-1]
    return Model(weights, float(theta[-1]))


def training_texts(docs: DataFrame, labels: DataFrame) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A bounded sample of labelled documents that are not held out, chosen by hash of the id."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    limits = {0: MAX_CLEAN, 1: MAX_TOXIC}
    picked = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id")).limit(n) for y, n in limits.items()]
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "toxic").toArrow()
    toxic = rows.column("toxic").to_numpy().astype(np.int64)
    weight = np.where(toxic == 1, *(max(1.0, sizes.get(y, 0) / limits[y]) for y in (1, 0)))
    return rows.select(["text"]), toxic, weight


def held_out() -> "F.Column":
    """Whether a document is kept from training: a fifth of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score every row's whole text: ``doc_id, score, predicted, offending``.

    ``offending`` lists the sentences with a score of at least 0.5 as (start,
    end, score) in code points. Null and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))  # fixed size
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for part in chunks(batches):
            s = sentences(part.column(1))
            each = own.sentence_scores(s)
            whole = noisy_or(each, s.first)
            bad = np.flatnonzero(each >= 0.5)
            found = pa.StructArray.from_arrays([pa.array(s.starts[bad]), pa.array(s.ends[bad]), pa.array(each[bad])], fields=list(span))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, s.first), pa.int32()), found)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(whole), pa.array((whole >= 0.5).astype(np.int32)), lists],
                names=["doc_id", "score", "predicted", "offending"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int, offending array<struct<start:long,end:long,score:double>>")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents outside the held-out fifth and score all of ``docs``.

    Returns ``doc_id, held_out, score, predicted, offending`` for every row,
    repeated ones included. Without toxic labels every score stays low.
    """
    model = fit(*training_texts(docs, labels))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "offending")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents of a data folder."""
    return toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
