"""Secret scan: trigram queries choose the documents that each pattern is tried on.

From each pattern follows a Boolean query over three-character sequences that
every match must contain. An inverted index from trigram to the texts of a
block answers the query by intersecting and uniting posting lists; only those
texts are verified with the pattern. A pattern without mandatory trigrams is
tried on every text. The index covers a block of texts at a time, so it fits
in a task's memory whatever the size of the corpus, and needs no shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyspark.llm.textops import chunks, text_bytes


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; matches failing the length test are dropped.

    The length tested is that of ``group`` (0: the whole match).
    """

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 1


# The base kinds, in their fixed order.
BASE_RULES = (
    Rule("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    Rule("hex", re.compile(r"[0-9a-f]{16,}")),
)
# Formats that public services document for their keys.
MORE_RULES = (
    Rule("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----")),
    Rule("github", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}")),
    Rule("jwt", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+")),
)

MAX_STRINGS = 32  # literal strings kept apart before they are reduced to trigrams
ANY = ("any",)


def _both(a: tuple, b: tuple) -> tuple:
    return b if a == ANY else a if b == ANY or a == b else ("and", a, b)


def _either(a: tuple, b: tuple) -> tuple:
    return ANY if ANY in (a, b) else a if a == b else ("or", a, b)


def _needs(strings: set[str]) -> tuple:
    """Query for texts that contain one of the strings; case is ignored."""
    found = []
    for s in sorted(strings):
        grams = sorted({s[i : i + 3].lower() for i in range(len(s) - 2)})
        found.append(reduce(_both, [("has", g) for g in grams], ANY))
    return reduce(_either, found) if found else ANY


def trigram_query(pattern: re.Pattern) -> tuple:
    """The Boolean trigram query that every match of a pattern fulfils.

    A query is ``("has", trigram)``, ``("and" | "or", query, query)`` or
    ``("any",)``, which all texts fulfil. Runs of literal characters and
    alternatives are followed exactly; whatever else can match many strings
    ends a run. Trigrams are lower-case and ASCII only.
    """

    def walk(items: list) -> tuple[tuple, set[str] | None]:
        """The query, and the exact strings if the items match only a few."""
        query, run, exact = ANY, {""}, True
        for kind, value in items:
            strings, inner = None, ANY
            if kind is op.LITERAL and value < 128:
                strings = {chr(value)}
            elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL and v < 128 for k, v in value):
                strings = {chr(v) for _, v in value}
            elif kind is op.SUBPATTERN:
                inner, strings = walk(value[3])
            elif kind is op.BRANCH:
                parts = [walk(part) for part in value[1]]
                inner = reduce(_either, [_both(q, _needs(s)) if s is not None else q for q, s in parts])
                if all(s is not None for _, s in parts):
                    strings = set().union(*(s for _, s in parts))
            elif kind is op.MAX_REPEAT:
                low, high, body = value
                inner, strings = walk(body)
                if (low, high) == (0, 1) and strings is not None:
                    strings, inner = strings | {""}, ANY
                elif low == 0:
                    strings, inner = None, ANY
                elif (low, high) != (1, 1):
                    inner = _both(inner, _needs(strings)) if strings is not None else inner
                    strings = None
            joined = {a + b for a in run for b in strings} if strings is not None else set()
            if strings is None or len(joined) > MAX_STRINGS:
                query, run, exact = _both(_both(query, _needs(run)), inner), {""}, False
            else:
                run = joined
        return (query, run) if exact else (_both(query, _needs(run)), None)

    query, strings = walk(list(regex_parser.parse(pattern.pattern, pattern.flags)))
    return query if strings is None else _both(query, _needs(strings))


def _trigrams(query: tuple) -> set[str]:
    return {query[1]} if query[0] == "has" else set().union(*map(_trigrams, query[1:]), set()) if query != ANY else set()


class TrigramIndex:
    """Posting lists of the wanted trigrams over a block of texts."""

    def __init__(self, column: pa.Array, wanted: set[str]):
        data, offsets = text_bytes(column)
        self.size = len(column)
        grams = np.array([int.from_bytes(g.encode(), "big") for g in sorted(wanted)], np.int32)
        marks = np.zeros(1 << 24, bool) if len(data) > 2 and len(grams) else None
        self.postings: dict[str, np.ndarray] = {g: np.zeros(0, np.int64) for g in wanted}
        if marks is None:
            return
        marks[grams] = True
        low = data | ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        codes = low[:-2].astype(np.int32) << 16
        codes |= low[1:-1].astype(np.int32) << 8
        codes |= low[2:]
        at = np.flatnonzero(marks[codes])
        text = np.searchsorted(offsets, at, "right") - 1
        at, text = at[at + 3 <= offsets[text + 1]], text[at + 3 <= offsets[text + 1]]
        for g in wanted:
            self.postings[g] = np.unique(text[codes[at] == int.from_bytes(g.encode(), "big")])

    def search(self, query: tuple) -> np.ndarray:
        """Indices of the texts that fulfil a query, ascending."""
        if query == ANY:
            return np.arange(self.size)
        if query[0] == "has":
            return self.postings[query[1]]
        a, b = self.search(query[1]), self.search(query[2])
        return np.intersect1d(a, b, assume_unique=True) if query[0] == "and" else np.union1d(a, b)


def find_secrets(column: pa.Array, rules: tuple[Rule, ...], queries: list[tuple]) -> list[list[tuple[int, int, int]]]:
    """For each text, its (start, rule index, end) spans in order of start, then rule."""
    index = TrigramIndex(column, set().union(*map(_trigrams, queries)))
    spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
    texts: dict[int, str] = {}
    for k, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        for i in index.search(query).tolist():
            text = texts.get(i)
            if text is None:
                text = texts[i] = column[i].as_py() or ""
            for m in rule.pattern.finditer(text):
                if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                    spans[i].append((m.start(), k, m.end()))
    for found in spans:
        found.sort()
    return spans


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", more_rules: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """Secrets in each row's whole text: ``doc_id``, counts of the base kinds, and all spans.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, comma-joined
    by start and then by order of rules; ``base_sha256`` is the digest of the
    same list with the base kinds only. Null and empty texts have none.
    Repeated rows are scanned one by one.
    """
    rules = (*BASE_RULES, *more_rules)
    queries = [trigram_query(r.pattern) for r in rules]
    names = [r.kind for r in rules]
    n_base = len(BASE_RULES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            spans = find_secrets(part.column(1), rules, queries)
            listed = lambda found: ",".join(f"{names[k]}:{start}:{end}" for start, k, end in found)
            counts = [[sum(k == b for _, k, _ in found) for found in spans] for b in range(n_base)]
            base = [hashlib.sha256(listed([x for x in found if x[1] < n_base]).encode()).hexdigest() for found in spans]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(base, pa.string()), pa.array(map(listed, spans), pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    rows = docs.selectExpr(f"cast(`{id_col}` as bigint) as doc_id", f"cast(`{text_col}` as string) as text")
    return rows.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents of a data folder."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
