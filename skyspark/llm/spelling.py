"""Spelling variants of a corpus's vocabulary, by composition of finite-state machines.

Two words are near each other if one edit turns one into the other: a letter inserted,
deleted or replaced. The minimised acceptor of the vocabulary, composed with a
transducer that makes exactly one edit, and with the acceptor again, accepts
exactly the near pairs.

The composition is enumerated in parts. Of a short word of m letters and a near one,
both have the same m // 2 letters in front, or the same other letters at the end, because the edit
lies on one side only. A part holds the words that lead the acceptor
to one state by their shared front, or the acceptor of reversed words by their
shared end, and its own minimised acceptor starts in that state.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyspark.llm.row_groups import whole_groups
from skyspark.session import ensure_checkpoint_dir

LETTERS = re.compile("[a-zÀ-ÿ]+")
MIN_LETTERS, MIN_COUNT, MIN_RATIO = 5, 3, 2
HELD_WORDS = 200_000  # distinct words that a task counts before it passes them on


def runs_of_letters(text: str | None) -> list[str]:
    """The words of a text; A-Z count as a-z."""
    return LETTERS.findall((text or "").encode().lower().decode())


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the words of all texts and how often they occur, without short and rare ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            long = [(w, n) for w, n in seen.items() if len(w) >= min_letters]
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(runs_of_letters(text.as_py()))
                if len(seen) >= HELD_WORDS:
                    yield passed_on()
        yield passed_on()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptors:
    """Minimised acyclic acceptors that share their states; a state is its number in ``arcs``.

    ``arcs`` has the next state for each letter. The final state has none: all strings of an acceptor are equally long.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}

    def _state(self, arcs: dict[str, int]) -> int:
        number = self._known.setdefault(tuple(arcs.items()), len(self.arcs))
        if number == len(self.arcs):
            self.arcs.append(arcs)
        return number

    def build(self, strings: list[str]) -> int:
        """First state of the acceptor of sorted strings; states with equal arcs are one."""
        path, last = [{}], ""
        for string in [*strings, None]:
            same = 0
            while string and same < len(last) and string[same] == last[same]:
                same += 1
            while len(path) > same + 1:  # these states get no further arcs
                done = self._state(path.pop())
                path[-1][last[len(path) - 1]] = done
            if string is not None:
                path += [{} for _ in string[same:]]
                last = string
        return self._state(path[0])

    def common(self, p: int, q: int) -> list[str]:
        """The strings that lead from both states to the end."""
        if (found := self._common.get((p, q))) is None:
            found, open_states = [], [(p, q, "")]
            while open_states:
                a, b, done = open_states.pop()
                if not self.arcs[a]:
                    found.append(done)
                open_states += [(to, self.arcs[b][x], done + x) for x, to in self.arcs[a].items() if x in self.arcs[b]]
            self._common[p, q] = found
        return found

    def one_edit(self, short: int, long: int | None) -> Iterator[tuple[str, str]]:
        """All near pairs: two strings from ``short``, or one from ``short`` and one from ``long``, one letter longer.

        A pair comes once: a letter is never inserted in front of the same letter, but after it.
        """
        open_states = [(short, long, "")]
        while open_states:
            p, q, done = open_states.pop()
            arcs = list(self.arcs[p].items())
            for k, (x, a) in enumerate(arcs):
                for y, b in arcs[:k]:
                    for rest in self.common(a, b):
                        yield done + x + rest, done + y + rest
            if q is not None:
                for y, b in self.arcs[q].items():
                    for rest in self.common(p, b):
                        if not rest.startswith(y):
                            yield done + rest, done + y + rest
            open_states += [(a, None if q is None else self.arcs[q].get(x), done + x) for x, a in arcs]


def near_words(words: list[str], counts: list[int], letters: int, front: bool) -> list[tuple[str, int, int, str]]:
    """``word, n_near, near_n, near`` for the words of one part that have a near one there.

    The words have ``letters`` letters, or one more; they share their first half if ``front``, else the rest.
    near is the most frequent near word, of equals the smallest.
    """
    half = letters // 2
    free = [w[half:] if front else w[: half - letters][::-1] for w in words]
    place = {f: i for i, f in enumerate(free)}
    short = sorted(f for f, w in zip(free, words, strict=True) if len(w) == letters)
    long = sorted(f for f, w in zip(free, words, strict=True) if len(w) > letters)
    if not short:
        return []
    machine = Acceptors()
    n_near, best = [0] * len(words), [None] * len(words)
    for x, y in machine.one_edit(machine.build(short), machine.build(long) if long else None):
        if front or y[1:] != x:  # else the words share their first half too
            i, j = place[x], place[y]
            for a, b in ((i, j), (j, i)):
                n_near[a] += 1
                if best[a] is None or (-counts[b], words[b]) < (-counts[best[a]], words[best[a]]):
                    best[a] = b
    return [(w, n, counts[b], words[b]) for w, n, b in zip(words, n_near, best, strict=True) if n]


def near_pairs(vocabulary: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n_near, near_n, near``: each word's near words and the most frequent one, for words that have any."""
    sized = vocabulary.select("word", "n", F.explode(F.expr("array(length(word), length(word) - 1)")).alias("m")).where(F.col("m") >= min_letters)
    halves = "array(concat_ws(' ', m, 'front', left(word, int(m div 2))), concat_ws(' ', m, 'back', right(word, int(m - m div 2))))"
    dealt = sized.select(F.explode(F.expr(halves)).alias("part"), "word", "n")

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            part = table.column(0).combine_chunks().dictionary_encode()
            codes = part.indices.to_numpy()
            names, words, counts = part.dictionary.to_pylist(), table.column(1).to_pylist(), table.column(2).to_pylist()
            ends = np.append(np.flatnonzero(np.diff(codes)) + 1, len(codes))
            found = []
            for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                if b - a > 1:
                    letters, side, _ = names[codes[a]].split(" ")
                    found += near_words(words[a:b], counts[a:b], int(letters), side == "front")
            columns = zip(*found, strict=True) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], names=["word", "n_near", "near_n", "near"])

    met = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(compose, "word string, n_near long, near_n long, near string")
    best = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    return best.select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.near").alias("near"))


def follow(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row ``word, form``: the end of the chain of forms, in as many rounds as its length has digits in binary."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        beyond = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if reached.join(beyond, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = MIN_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts that is long and frequent enough.

    ``n`` counts a word's occurrences and ``n_near`` its near words. Its form is the most frequent
    near word (of equals the first in code-point order) if that is at least ``ratio`` (2 or more) times as frequent,
    else null; ``root`` is what following forms leads to. Null and empty texts have no words; repeated rows count repeatedly.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary = count_words(docs, min_letters, min_count).checkpoint()
    known = vocabulary.join(near_pairs(vocabulary, min_letters), "word", "left")
    chosen = F.col("near_n") >= ratio * F.col("n")
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("near")).alias("form"), F.when(chosen, F.col("near_n")).alias("form_n")).checkpoint()
    roots = follow(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
