"""Document quality without labels: heuristic labellers, their estimated accuracies, a linear scorer.

Several simple tests vote on each document: good, bad or no opinion.
Expectation-maximisation over the counts of vote patterns estimates how often
each test votes what on good and on bad documents, and from that the chance
that a document with a given pattern is good. These chances are the training
labels of a linear scorer over hashed word features, which scores every
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.llm.textops import IS_SPACE, chunks, shingles, text_bytes, words

TRAIN_DOCS = 4000  # documents the scorer is fitted on, at most
BINS = 1 << 16
STEPS = 120
SYMBOLS = b"#*$%&|<>"

# Limits of the labellers: a measure from "bad" on votes against a document,
# one up to "good" votes for it; between the two there is no vote.
LABELLERS = (
    # measure, good, bad
    ("symbols per character", 0.01, 0.06),
    ("capitals among ASCII letters", 0.2, 0.5),
    ("words in repeated five-word windows", 0.05, 0.3),
    ("words of one symbol", 0.01, 0.1),
    ("exclamation marks per word", 0.05, 0.3),
    ("digits per character", 0.1, 0.3),
)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _class(members: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_IS_SYMBOL, _IS_UPPER, _IS_DIGIT, _IS_BANG = _class(SYMBOLS), _class(range(65, 91)), _class(range(48, 58)), _class(b"!")
_IS_LETTER = _class([*range(65, 91), *range(97, 123)])
_KIND = _IS_UPPER * 1 + _IS_DIGIT * 2 + _IS_SYMBOL * 3 + _IS_BANG * 4 + (np.arange(256) >= 128) * 5 + _class(b".,;:'\"()-") * 6


@dataclass
class Measured:
    votes: np.ndarray  # texts x labellers: 0 no vote, 1 good, 2 bad
    features: np.ndarray
    values: np.ndarray
    first: np.ndarray


def measure(column: pa.Array) -> Measured:
    """Votes and hashed features of each text; an empty text gets no votes and no word features."""
    data, offsets = text_bytes(column)
    w = words(data, offsets)
    n_words = np.maximum(np.diff(w.first), 1)
    n_chars = np.maximum(_per_text(~IS_SPACE[data], offsets), 1)
    runs, begin = shingles(w.hashes, w.first, 5)
    repeated = np.zeros(len(column))
    for i, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)):
        repeated[i] = 1 - len(np.unique(runs[a:b])) / (b - a) if b > a else 0
    single = np.zeros(len(w.starts) + 1, np.int64)
    np.cumsum((w.ends - w.starts == 1) & _IS_SYMBOL[data[w.starts]], out=single[1:])
    measures = np.stack(
        [
            _per_text(_IS_SYMBOL[data], offsets) / n_chars,
            _per_text(_IS_UPPER[data], offsets) / np.maximum(_per_text(_IS_LETTER[data], offsets), 1),
            repeated,
            np.diff(single[w.first]) / n_words,
            _per_text(_IS_BANG[data], offsets) / n_words,
            _per_text(_IS_DIGIT[data], offsets) / n_chars,
        ],
        axis=1,
    )
    good, bad = np.array([x[1] for x in LABELLERS]), np.array([x[2] for x in LABELLERS])
    votes = np.where(measures >= bad, 2, np.where(measures <= good, 1, 0))
    votes[np.diff(w.first) == 0] = 0
    # Features: each word, and its shape; then one for each labeller's measure in tenths.
    shape = (_KIND[data[w.starts]] * 8 + _KIND[data[w.ends - 1]]) * 16 + np.minimum(w.ends - w.starts, 15)
    tenths = np.minimum((measures * 10).astype(np.int64), 10) + 11 * np.arange(len(LABELLERS)) + 2048
    k, n = tenths.shape[1], np.diff(w.first)
    first = np.zeros(len(column) + 1, np.int64)
    np.cumsum(2 * n + k, out=first[1:])
    features, values = np.empty(first[-1], np.int64), np.empty(first[-1], np.float32)
    at = np.arange(len(w.starts)) * 2 + k * (np.repeat(np.arange(len(n)), n) + 1)
    features[at], features[at + 1] = (w.hashes % np.uint64(BINS - 4096)).astype(np.int64) + 4096, shape
    values[at] = values[at + 1] = np.repeat(1 / n_words, n)
    head = first[:-1, None] + np.arange(k)
    features[head], values[head] = tenths, 0.3
    return Measured(votes, features, values, first)


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance of being good for each vote pattern, by expectation-maximisation.

    ``patterns`` has one row per distinct pattern. Bad documents come in kinds
    that trouble different labellers, so there is one class of good documents
    and one of bad ones per labeller, started from the documents it votes
    against. Given the class, labellers are taken to vote independently.
    """
    against = (patterns == 2).astype(float)
    n_against = against.sum(axis=1, keepdims=True)
    start = np.where(n_against > 0, against / np.maximum(n_against, 1), 0.05 / patterns.shape[1])
    member = np.hstack([np.where(n_against > 0, 0.001, 0.95), start])  # patterns x classes
    for _ in range(rounds):
        share = member * counts[:, None]
        log = np.tile(np.log((share.sum(axis=0) + 0.1) / (counts.sum() + 1)), (len(patterns), 1))
        for j in range(patterns.shape[1]):
            for c in range(member.shape[1]):
                rate = np.bincount(patterns[:, j], share[:, c], minlength=3) + 0.1
                log[:, c] += np.log(rate / rate.sum())[patterns[:, j]]
        new = np.exp(log - log.max(axis=1, keepdims=True))
        new /= new.sum(axis=1, keepdims=True)
        done = np.abs(new - member).max(initial=0) < 1e-6
        member = new
        if done:
            break
    return member[:, 0]


def fit_scorer(m: Measured, target: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by Adam."""
    row = np.repeat(np.arange(len(target)), np.diff(m.first))
    theta, bias = np.zeros(BINS), 1.0
    mo, ve = np.zeros(BINS + 1), np.zeros(BINS + 1)
    for step in range(1, STEPS + 1):
        z = np.bincount(row, theta[m.features] * m.values, minlength=len(target)) + bias
        g = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) / max(1, len(target))
        grad = np.append(np.bincount(m.features, g[row] * m.values, minlength=BINS) + 1e-6 * theta, g.sum())
        mo, ve = 0.9 * mo + 0.1 * grad, 0.99 * ve + 0.01 * grad * grad
        move = 0.1 * (mo / (1 - 0.9**step)) / (np.sqrt(ve / (1 - 0.99**step)) + 1e-9)
        theta, bias = theta - move[:-1], bias - move[-1]
    return theta.astype(np.float32), float(bias)


def _codes(votes: np.ndarray) -> np.ndarray:
    return votes @ (3 ** np.arange(votes.shape[1]))


def training_texts(docs: DataFrame, n_docs: float) -> pa.Table:
    """The texts of the ``TRAIN_DOCS`` rows with the smallest id hashes.

    Of very many rows only those below a bound are sorted, which leaves about four times as many as needed.
    """
    order = F.xxhash64("doc_id")
    bound = 2**63 - 1 if n_docs <= 4 * TRAIN_DOCS else int((8 * TRAIN_DOCS / n_docs - 1) * 2**63)
    return docs.select("text", order.alias("h")).where(F.col("h") <= bound).orderBy("h").limit(TRAIN_DOCS).select("text").toArrow()


def fit_quality(docs: DataFrame) -> tuple[np.ndarray, float]:
    """Votes are counted over all documents; the scorer is fitted on a sample of them."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(3 ** len(LABELLERS), np.int64)
        for part in chunks(batches):
            counts += np.bincount(_codes(measure(part.column(0)).votes), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["code", "n"])

    # At most 3 ** 6 rows whatever the size of the corpus.
    found = docs.select("text").mapInArrow(vote, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    codes, counts = found["code"].to_numpy(np.int64), found["n"].to_numpy(np.float64)
    patterns = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = dict(zip(codes.tolist(), estimate_accuracies(patterns, counts).tolist(), strict=True))
    picked = training_texts(docs, counts.sum())
    parts = [measure(b.column(0)) for b in chunks(iter(picked.to_batches()))]
    if not parts:
        return np.zeros(BINS, np.float32), 1.0
    lengths = np.concatenate([np.diff(p.first) for p in parts])
    joined = Measured(
        np.concatenate([p.votes for p in parts]),
        np.concatenate([p.features for p in parts]),
        np.concatenate([p.values for p in parts]),
        np.append(0, np.cumsum(lengths)),
    )
    return fit_scorer(joined, np.array([good.get(c, 0.5) for c in _codes(joined.votes).tolist()]))


def _scores(column: pa.Array, theta: np.ndarray, bias: float) -> np.ndarray:
    m = measure(column)
    total = np.zeros(len(m.features) + 1)
    np.cumsum(theta[m.features] * m.values, out=total[1:])
    return 1 / (1 + np.exp(-np.clip(np.diff(total[m.first]) + bias, -30, 30)))


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id, score, kept`` of every row: the chance of being good, and whether it is at least 0.5.

    A null or empty text has no features but the empty measures'; it is scored
    like any other. Repeated rows are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(docs))  # fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            s = _scores(part.column(1), *shared.value)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(s), pa.array(s >= 0.5)], names=["doc_id", "score", "kept"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, kept boolean")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least 0.5, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(docs))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            s = _scores(part.column(part.schema.get_field_index("text")), *shared.value)
            yield part.filter(pa.array(s >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents of a data folder."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
