"""Spelling variants, source divergence and token files against brute force, on small and odd rows made up here."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import divergence, spelling, token_files, word_counts
from starloom.operators.staging import Scratch, Staging

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, word string, n long"  # the last two clash with names used inside


def one_edit(word: str, rng: random.Random) -> str:
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abcé") + word[at:], word[:at] + rng.choice("abcé") + word[at + 1 :]])


def texts() -> list[str | None]:
    rng = random.Random(5)
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(5, 10))) for _ in range(40)]
    stems += ["a" * 23, "a" * 24, "a" * 25, "b" * 20 + "c" * 20, "b" * 20 + "c" * 19, "b" * 21 + "c" * 20, "xb" + "b" * 18 + "c" * 20]
    words = stems + [one_edit(s, rng) for s in stems for _ in range(3)]
    body = [" ".join(rng.choices(words, weights=[1 + 400 // (1 + i) for i in range(len(words))], k=120)) for _ in range(40)]
    return [None, "", " \n\t", "?!", "Straße STRASSE Œuvre 日本語 naïve NAÏVE x÷y", *body, body[0], " ".join(words * 5), *[" ".join(words[60:90])] * 6]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "en", "fr"][i % 4], [None, "", "a", "b", "c"][i % 5], "w", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, "no id", "xx", "only", "w", 1), rows[7], (900, None, "none", "p", "w", 1), (901, "", "none", "q", "w", 1)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(rows: list[str | None]) -> set[tuple]:
    counts = Counter(w.translate(LOWER) for t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [o for o in n if is_near(w, o)] for w in n}
    best = {w: min(others, key=lambda o: (-n[o], o)) for w, others in near.items() if others}
    form = {w: b for w, b in best.items() if n[b] >= 5 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def test_spelling_variants_are_those_of_all_pairs(docs):
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    expected = expected_variants([r.text for r in docs.collect()])
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(r[1] for r in rows) and any(len(r[0]) > spelling.TRIE_LENGTH and r[4] for r in rows)


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdefgh": 700, "abcdefgi": 130, "abcdefji": 25, "abcdkfji": 5}
    docs = spark.createDataFrame([(" ".join(w for w, n in counts.items() for _ in range(n)),)], "text string")
    assert {r.word: r.root for r in spelling.spelling_variants(docs).collect()} == dict.fromkeys(counts, "abcdefgh")


def test_spelling_variants_of_nothing(empty):
    assert spelling.spelling_variants(empty).count() == 0


def expected_divergence(rows: list, min_docs: int = 3, top: int = 200) -> set[tuple]:
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        terms = [t.translate(LOWER) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", r.text or "")]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()

    def ranked(lang, source, part, values, limit):
        for rank, (item, value) in enumerate(sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:limit], 1):
            out.add((lang, source, part, item, value, rank))

    for lang, sources in groups.items():
        kept = [t for t, d in docs[lang].items() if d >= min_docs]

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            ranked(lang, s, "pair", {o: sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in sources - {s}}, None)
            more = [t for t in kept if counts[lang, s][t] and p[s][t] > usual[t]]
            ranked(lang, s, "term", {t: (p[s][t] - usual[t]) ** 2 // usual[t] for t in more}, top)
    return out


def test_divergence_equals_that_of_whole_tables(docs, empty):
    rows = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    expected = expected_divergence(docs.collect())
    assert len(rows) == len(expected) and set(rows) == expected
    assert {r[2] for r in rows} == {"pair", "term"} and any(r[0] == "none" and r[4] == 0 for r in rows)
    assert divergence.source_divergence(empty).count() == 0


def test_quadrants_in_small_steps_give_the_same_sums(monkeypatch):
    rng = np.random.default_rng(3)
    dense = rng.integers(0, 900, (13, 37)) * (rng.random((13, 37)) < 0.2)
    zero = rng.integers(1, 50, 13)
    rows, columns = np.nonzero(dense)
    filled = np.where(dense > 0, dense, zero[:, None])
    expected = [[int(sum((p - q) ** 2 // q for p, q in zip(a.tolist(), b.tolist()))) for b in filled] for a in filled]
    monkeypatch.setattr(divergence, "FRONTIER", 64)
    assert divergence.pair_sums(rows, columns, dense[rows, columns], zero, 37).tolist() == expected


def test_long_texts_are_counted_in_segments(spark, monkeypatch):
    monkeypatch.setattr(word_counts, "SEGMENT_BYTES", 10)
    text = "Über den Flüssen überall " * 40
    parts = word_counts.segments(text.encode("latin-1").translate(word_counts.LATIN_WORDS.table()))
    assert Counter(w.decode("latin-1") for part in parts for w in part) == Counter(text.replace("D", "d").replace("F", "f").split())


@pytest.fixture(scope="module")
def written(docs):
    path = f"{Scratch(docs.sparkSession, name='token-test').root}/ids"
    token_files.write_token_ids(docs.union(docs.limit(0)), path, shards=4)
    return path


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, written):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    stored = sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    expected, start = [], 0
    for r in stored:
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        expected.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = token_files.token_checksums(token_files.read_token_ids(spark, written))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == expected


def test_token_files_are_read_in_part(spark, written):
    def plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    documents = token_files.read_token_ids(spark, written)
    assert "tokens:array" in plan(documents) and "tokens:array" not in plan(documents.select("doc_id", "start", "n_tokens"))
    one = documents.where("doc_id = 20")
    assert "EqualTo(doc_id,20)" in plan(one)
    assert one.count() == 1


def test_token_files_of_nothing(spark, empty):
    path = f"{Scratch(spark, name='token-test').root}/ids"
    token_files.write_token_ids(empty, path)
    assert token_files.token_checksums(token_files.read_token_ids(spark, path)).count() == 0
