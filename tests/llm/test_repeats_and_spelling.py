"""Periodic runs, fingerprints and spelling variants against brute force on small rows, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from skyspark.llm import fingerprints, periodic_runs, spelling
from skyspark.llm.row_groups import whole_groups

# Extra columns named like those that the operators make themselves.
SCHEMA = "doc_id long, text string, node string, word int, runs string, component_id string, n int, key int, root int"
SYLLABLES = ["ka", "lo", "mi", "ru", "té", "so"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Made-up documents: prose, edited and looping copies, odd texts and repeated rows."""
    rng = random.Random(11)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(80)]
    for k in range(30):
        words = texts[k].split()
        texts.append(" ".join(words[:-1]))
        texts.append(" \n ".join([*words[:20], *words[3:8] * rng.randint(3, 9), *words[3:6], *words[20:40]]).upper())
    texts += ["", None, " \t\n", "word", "WORD", "two words", "x " * 5000, "a b " * 3, "a a a a a a", prose(rng, 20_000)]
    return [*enumerate(texts), (3, texts[3]), (None, texts[4]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, *[None] * 7) for r in rows], SCHEMA).repartition(5)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def all_runs(s: list, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    period: dict[tuple[int, int], int] = {}
    for q in range(1, len(s) // min_periods + 1):
        i = 0
        while i + q < len(s):
            j = i
            while j + q < len(s) and s[j] == s[j + q]:
                j += 1
            if j > i and j - i + q >= max(min_words, min_periods * q):
                period.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((i, n, q) for (i, n), q in period.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_sequences_match_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        s = rng.choices(range(rng.choice([1, 2, 3, 5])), k=rng.randint(0, 40))
        s = s[: rng.randint(0, 40)] + s[: rng.randint(1, 7)] * rng.randint(0, 6) + s[:5]
        for limits in ((6, 4), (2, 2), (4, 3)):
            assert [tuple(r) for r in periodic_runs.find_runs(s, *limits).tolist()] == all_runs(s, *limits)


def test_runs_of_documents_match_brute_force(docs, rows):
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(rows)
    expected = Counter()
    for i, text in rows:
        w = words_of(text)
        runs = all_runs(w, 6, 4) if len(w) < 10_000 else []
        again = {k for a, n, q in runs for k in range(a + q, a + n)}
        expected[i, len(w), tuple(runs), " ".join(x for k, x in enumerate(w) if k not in again)] += 1
    assert sum(len(e[2]) for e in expected) > 20
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in got) == expected


def test_digests_name_the_longest_run(spark):
    found = spark.createDataFrame([(1, "b a a a a a a b c b c b c b c"), (2, None)], "doc_id long, text string")
    one, none = periodic_runs.run_digests(periodic_runs.periodic_runs(found)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 7, 8, 2, 4000)
    assert none.n_runs == 0 and none.start is none.length is none.period is none.exponent_milli is None
    assert none.runs_sha256 == none.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def brute_fingerprint(text: str | None) -> int:
    w = words_of(folded(text))
    hashes = [xxhash.xxh64(" ".join(w[i : i + 3]), seed=42).intdigest() for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(values: dict[int, int], near) -> dict[int, int]:
    root = {i: i for i in values}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in values:
        for j in values:
            if j < i and near(values[i], values[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in values}


def test_fingerprint_groups_match_brute_force(docs, rows):
    values = {i: brute_fingerprint(t) for i, t in rows if i is not None}
    expected = grouped(values, lambda a, b: (a ^ b).bit_count() <= 2)
    got = fingerprints.fingerprint_groups(docs).collect()
    assert len(got) == len(rows) and len(set(expected.values())) < len(expected)
    for r in got:
        if r.doc_id is None:
            assert not r.kept
        else:
            assert (r.fingerprint, r.component_id, r.kept) == (f"{values[r.doc_id]:016x}", expected[r.doc_id], expected[r.doc_id] == r.doc_id)


def test_links_join_all_fingerprints_within_two_bits(spark):
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):  # families that drift apart bit by bit
        values.append(rng.choice(values) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.3) << rng.randrange(64))
    values = sorted(set(values))
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = fingerprints.links(spark.createDataFrame([(v,) for v in signed], "node long")).collect()
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 64 for r in links)
    number = {v: k for k, v in enumerate(values)}
    expected = grouped(dict(enumerate(values)), lambda a, b: (a ^ b).bit_count() <= 2)
    joined = defaultdict(set)
    for r in links:
        joined[number[signed[r.a]]].add(number[signed[r.b]])
        joined[number[signed[r.b]]].add(number[signed[r.a]])
    assert grouped({k: k for k in expected}, lambda a, b: b in joined[a]) == expected


def brute_variants(rows: list[tuple], min_letters: int, min_count: int) -> set[tuple]:
    count = Counter(w for _, t in rows for w in re.findall("[a-zÀ-ÿ]+", folded(t)))
    count = {w: n for w, n in count.items() if len(w) >= min_letters and n >= min_count}
    near = defaultdict(set)
    for a in count:
        for b in count:
            if a != b and abs(len(a) - len(b)) <= 1:
                front = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
                if a[front + (len(a) >= len(b)) :] == b[front + (len(b) >= len(a)) :]:
                    near[a].add(b)
    form = {w: min(near[w], key=lambda x: (-count[x], x)) for w in count if near[w]}
    form = {w: f for w, f in form.items() if count[f] >= 2 * count[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


@pytest.mark.parametrize("limits", [(5, 3), (3, 1)])
def test_spelling_variants_match_brute_force(docs, rows, limits):
    expected = brute_variants(rows[:120], *limits)
    assert sum(r[1] is not None for r in expected) > 10
    small = docs.where("doc_id < 120")
    assert Counter(map(tuple, spelling.spelling_variants(small, *limits).collect())) == Counter(brute_variants([r for r in rows if r[0] is not None and r[0] < 120], *limits))


def test_long_chains_of_forms_and_very_long_words(spark):
    # Made-up words: each twice as frequent as the one before, one letter apart; two of 5,000 letters.
    chain = ["abcdefgh"[:k] + "x" * (8 - k) for k in range(9)]
    long = "lo" * 2500
    text = " ".join([w for k, w in enumerate(chain) for _ in range(3 << k)] + [long] * 3 + [long + "y"] * 6)
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()}
    assert all(got[w].root == chain[-1] for w in chain) and got[chain[0]].form == chain[1]
    assert (got[long].form, got[long].form_n) == (long + "y", 6)


def test_empty_tables(docs):
    none = docs.where("false")
    assert periodic_runs.periodic_runs(none).count() == fingerprints.fingerprint_groups(none).count() == spelling.spelling_variants(none).count() == 0


def test_groups_stay_whole():
    keys = np.sort(np.random.default_rng(2).integers(0, 12, 500))
    batches = [pa.RecordBatch.from_arrays([pa.array(part)], names=["key"]) for part in np.split(keys, range(7, 500, 7))]
    tables = [t.column(0).to_numpy() for t in whole_groups(iter(batches), 20)]
    assert len(tables) > 5 and (np.concatenate(tables) == keys).all()
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
