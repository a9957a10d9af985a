"""Packing of tokenized documents into training sequences of several lengths.

Each document goes to the shortest context tier that holds it; longer ones
are cut at the longest tier. The sequences of a tier are packed longest
document first; the gaps that remain are filled with documents of shorter
tiers, and the last few tokens of a gap with the start of one document, whose
rest is packed like a document of its own. Full sequences are dealt to step
groups so that every group has about the same number of tokens.

Packing works on a bounded pool of pieces inside each task, so it needs no
shuffle, and padding occurs only where a task's input ends.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from skyspark.llm.textops import chunks, ragged

TIERS = (512, 1024, 2048, 4096)
END_OF_TEXT = 2
POOL_TOKENS = 4_000_000  # tokens packed together in a task
GROUP_TOKENS = 64 * 4096  # tokens of a step group
CACHE_WORDS = 1_200_000  # words whose ids a Python worker remembers



class CachedTokenizer:
    """Ids of texts by a tokenizer that treats the parts between blanks separately.

    That holds for vocabularies that drop white space before splitting. The ids
    of frequent parts are remembered, which spares most of the work.
    """

    def __init__(self, path: str, max_words: int = CACHE_WORDS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's cores are Spark's to share out
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.max_words = max_words
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words; most are known but for case or punctuation."""
        known, split = self.known, {}
        for w in words:
            bare = w.rstrip(punctuation)  # symbols behind a letter are a part of their own
            stem = bare if bare and bare[-1].isalpha() else w
            split[w] = (stem.lower() if stem.isascii() else stem, w[len(stem) :])
        new = list({x for pair in split.values() for x in pair if x not in known})
        for x, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[x] = array("I", e.ids).tobytes()
        for w, (stem, tail) in split.items():
            known[w] = known[stem] + known[tail]

    def __call__(self, texts: pa.Array, end: int = END_OF_TEXT) -> list[np.ndarray]:
        """Each text's ids and then ``end``, as unsigned 32-bit numbers."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        spelled = {i for s in self.special for i in np.flatnonzero(pc.match_substring(texts, s).to_numpy(zero_copy_only=False)).tolist()}
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        first = parts.offsets.to_numpy()
        coded = parts.flatten().dictionary_encode()
        words, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()

        known = self.known
        if len(known) > self.max_words:
            known.clear()
        self._learn({w for w in words if w not in known})
        own = [known[w] for w in words]
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        ids = np.frombuffer(b"".join(own), "<u4")[ragged((np.cumsum(sizes) - sizes)[at], sizes[at])]
        bounds = np.concatenate([[0], np.cumsum(sizes[at])])[first].tolist()
        tail = np.array([end], "<u4")
        return [
            np.concatenate([self._whole(texts[i].as_py()) if i in spelled else ids[a:b], tail])
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]

    def _whole(self, text: str) -> np.ndarray:
        """Ids of a text that spells out special tokens, which the tokenizer looks for in whole texts."""
        self.tokenizer.encode_special_tokens = False
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.tokenizer.encode_special_tokens = True
        return np.array(ids, "<u4")


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> CachedTokenizer:
    """The tokenizer of this Python worker; the next tasks it runs find the words of earlier ones."""
    return CachedTokenizer(path)


@dataclass(frozen=True, order=True)
class Piece:
    """A run of a document's ids: ``start`` counts the ids before it."""

    length: int
    doc: int
    start: int


class Pool:
    """Pieces by tier, each tier sorted by length."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.pieces: list[list[Piece]] = [[] for _ in tiers]
        self.tokens = 0

    def add(self, doc: int, start: int, length: int) -> None:
        longest = self.tiers[-1]
        self.tokens += length
        while length > longest:
            self._put(Piece(longest, doc, start))
            start, length = start + longest, length - longest
        if length:
            self._put(Piece(length, doc, start))

    def _put(self, piece: Piece) -> None:
        insort(self.pieces[next(k for k, t in enumerate(self.tiers) if piece.length <= t)], piece)

    def take(self, tier: int, room: int) -> Piece | None:
        """The longest piece of a tier, or of the next shorter one, that fits."""
        for k in range(tier, -1, -1):
            at = bisect_right(self.pieces[k], room, key=lambda p: p.length)
            if at:
                piece = self.pieces[k].pop(at - 1)
                self.tokens -= piece.length
                return piece
        return None

    def cut(self, room: int) -> Piece | None:
        """The first ``room`` ids of the shortest piece that is longer."""
        for pieces in self.pieces:
            if pieces:
                at = bisect_right(pieces, room, key=lambda p: p.length)
                if at < len(pieces):
                    whole = pieces.pop(at)
                    self.tokens -= whole.length
                    self.add(whole.doc, whole.start + room, whole.length - room)
                    return Piece(room, whole.doc, whole.start)
        return None


def pack(pool: Pool) -> Iterator[list[Piece]]:
    """Sequences that fill their tier exactly; only the last one may be shorter."""
    for tier in range(len(pool.tiers) - 1, -1, -1):
        while pool.pieces[tier]:
            sequence, room = [], pool.tiers[tier]
            while room and (piece := pool.take(tier, room) or pool.cut(room)):
                sequence.append(piece)
                room -= piece.length
            yield sequence


SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, padded_length long, step_group long"
_NAMES = [x.split()[0] for x in SCHEMA.split(", ")]


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row per piece of a document: where it comes from and where it lies.

    Every id of every row, with an end-of-text id after each, lies in exactly one
    piece; null and empty texts have just that one. ``sequence_id`` is unique,
    ``offset`` is the place within the sequence, ``padded_length`` what the
    sequence is padded to: its tier if full, the longest tier otherwise.
    ``step_group`` numbers groups of sequences with about equal token counts.
    Repeated rows are packed one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = worker_tokenizer(tokenizer_path)
        task = TaskContext.get().partitionId() << 36
        number, ids, names, pool = 0, {}, {}, Pool(tiers)

        def flush() -> pa.RecordBatch:
            nonlocal number
            rows, lengths = [], []
            for k, sequence in enumerate(pack(pool)):
                offset = 0
                for p in sequence:
                    own = ids[p.doc]
                    rows.append((names[p.doc], p.start, p.length, zlib.crc32(own[p.start : p.start + p.length]), len(own), task + number + k, offset))
                    offset += p.length
                lengths.append(offset)
            used = np.array(lengths, np.int64)
            # Longest first, dealt forth and back over the groups, evens out their tokens.
            n_groups = max(1, round(used.sum() / GROUP_TOKENS))
            turn = np.empty(len(used), np.int64)
            turn[np.argsort(-used, kind="stable")] = np.arange(len(used)) % (2 * n_groups)
            group = np.minimum(turn, 2 * n_groups - 1 - turn) + task + number
            padded = np.where(np.isin(used, tiers), used, tiers[-1])
            columns = [np.array(c, np.int64) if None not in c else list(c) for c in zip(*rows, strict=True)] or [[]] * 7
            of = np.array([r[5] for r in rows], np.int64) - task - number
            number += len(used)
            ids.clear(), names.clear()
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(padded[of]), pa.array(group[of])], names=_NAMES)

        key = 0
        for part in chunks(batches):
            for name, own in zip(part.column(0).to_pylist(), tokenize(part.column(1)), strict=True):
                ids[key], names[key] = own, name
                pool.add(key, 0, len(own))
                key += 1
            if pool.tokens > POOL_TOKENS:
                yield flush()
        if pool.tokens:
            yield flush()

    rows = docs.selectExpr(f"cast(`{id_col}` as bigint) as doc_id", f"cast(`{text_col}` as string) as text")
    return rows.mapInArrow(run, SCHEMA)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder, packed with the vocabulary in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
