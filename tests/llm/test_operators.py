"""The text operators against brute force, exact round trips and held-out accuracy, on small and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import texts as texts_module
from starloom.llm import exact_dedup, fingerprints, html_extraction, line_dedup, mixing, ngram_join, packing, quality_crf, tokens, toxicity
from starloom.operators.staging import Staging

SCHEMA = "doc_id long, text string, source string, row string, size long"  # the last two clash with names used inside
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone light under quiet morning bread over the a and of") + str(rng.randrange(40)) for _ in range(words))


def texts() -> list[str | None]:
    base = prose(1, 200)
    near = base.split(" ")
    near[50] = "changed"
    return [
        None, "", " \n\t", "one", "one", "Two words", "two  WORDS", base, base, " ".join(near), base.upper(), base + " more",
        prose(2, 3000), "a  b\n\n c <|endoftext|> d", "x" * 5000, "日本語 テキスト é́", *[prose(s, 30 + s) for s in range(3, 30)],
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a"][i % 3], "r", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, "no id", "a", "r", 1), rows[7]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, width: int) -> set:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_mix_meets_targets_worked_out_by_resharing(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    sizes = defaultdict(int)
    for r in rows:
        assert r.taken <= 2 * r["size"] and r["size"] >= 0
        sizes[r.source] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, (5, 2, 1)))
    target, budget, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while over := [s for s in open_ if budget * weight[s] / sum(weight[o] for o in open_) > 2 * sizes[s]]:
        for s in over:
            target[s] = 2 * sizes[s]
            budget -= target[s]
            open_.remove(s)
    target |= {s: budget * weight[s] / sum(weight[o] for o in open_) for s in open_}
    assert {r.source: r.target for r in rows} == pytest.approx(target)
    largest = max(r["size"] for r in rows)
    for s in order:
        assert abs(sum(r.taken for r in rows if r.source == s) - target[s]) <= largest
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    repeated = mixing.mixed_documents(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(docs, empty, width, percent):
    rows = docs.collect()
    sets = [shingles(r.text, width) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in set(group)}
    wanted = sorted((str(r.doc_id), len(s), str(least[g])) for r, s, g in zip(rows, sets, group))
    found = ngram_join.similar_documents(docs, width, percent)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found.collect()) == wanted
    kept = ngram_join.distinct_documents(docs, width, percent)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(least.values())
    assert ngram_join.similar_documents(empty).count() == 0


def test_a_group_of_near_copies_is_not_compared_in_all_pairs(spark, monkeypatch):
    # Made-up texts: copies of one, a word replaced in each. The first ten differ in three words, so that they link with none.
    rng, rows = random.Random(3), []
    for n in range(400):
        words = [f"w{i}" for i in range(150)]
        for place in rng.sample(range(5, 145, 5), 3 if n < 10 else 1):
            words[place] = f"x{n}"
        rows.append((n, " ".join(words)))
    compared, verified = [], ngram_join._Join.verified
    monkeypatch.setattr(ngram_join._Join, "verified", lambda run, pairs: compared.append(pairs.count()) or verified(run, pairs))
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert {r.component_id for r in found.collect()} == set(range(11))
    assert sum(compared) < 40 * len(rows)


def test_exact_duplicates(docs, empty):
    rows = exact_dedup.exact_duplicates(docs).collect()
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    wanted = sorted((str(m[2]), str(min(g)[2]), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for m in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in rows) == wanted
    assert sum(r.kept for r in rows) == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_passages_stay_once(spark, empty):
    passage = [prose(100 + i, 12) for i in range(40)]
    own = [[prose(1000 * d + i, 9) for i in range(6)] for d in range(1, 4)]
    rows = [(d, "\n".join(own[d][:3] + passage + own[d][3:]), "s", "r", 1) for d in range(3)]
    rows += [(7, None, "s", "r", 1), (8, "", None, "r", 1), (9, "one line\n", "s", "r", 1), (None, "one line\n", "s", "r", 1)]
    found = {r.doc_id: r for r in line_dedup.dedup_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0].text == rows[0][1] and found[0].removed_lines == 0
    for d in (1, 2):
        left = found[d].text.split("\n")
        assert found[d].removed_lines == 46 - len(left) >= 25
        assert [x for x in left if x in own[d]] == own[d]
    assert found[7].text is None and found[8].text == "" and found[9].text == found[None].text == "one line\n"
    assert line_dedup.dedup_passages(empty).count() == 0


def without_repeated_runs(texts: list[list[str]], min_words: int) -> list[list[str]]:
    """What is left of texts if every run of lines is compared with all runs before it."""
    first, removed = {}, [set() for _ in texts]
    for d, lines in enumerate(texts):
        for a, b in ((a, b) for a in range(len(lines)) for b in range(a, len(lines)) if lines[a].strip() and lines[b].strip()):
            if sum(len(x.split()) for x in lines[a : b + 1]) >= min_words:
                where, start = first.setdefault(tuple(lines[a : b + 1]), (d, a))
                removed[d].update(range(a if where != d else max(a, start + b - a + 1), b + 1) if (where, start) != (d, a) else ())
    return [[x for i, x in enumerate(lines) if i not in gone] for lines, gone in zip(texts, removed)]


@pytest.mark.parametrize("min_words", [1, 20])
def test_repeated_passages_equal_a_plain_search(spark, min_words):
    rng = random.Random(min_words)
    common = ["", "Yes.", "No.", *[prose(i, rng.choice([1, 2, 5, 9, 30, 60])) for i in range(12)]]
    shared = [[rng.choice(common) for _ in range(rng.randrange(2, 9))] for _ in range(6)]
    texts = []
    for d in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else [rng.choice(common), prose(100 + 9 * d + i, 4)] for i in range(rng.randrange(1, 7))]
        texts.append([line for part in parts for line in part])
    rows = [(d, "\n".join(lines), "s", "r", 1) for d, lines in enumerate(texts)]
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.dedup_passages(spark.createDataFrame(rows, SCHEMA), min_words).collect()}
    for d, left in enumerate(without_repeated_runs(texts, min_words)):
        assert found[d] == ("\n".join(left), len(texts[d]) - len(left))


def test_short_lines_stay_however_often_they_repeat(spark):
    rows = [(d, f"Yes.\nNo.\n{prose(d, 60)}\nYes.\nNo.", "s", "r", 1) for d in range(5)]
    assert {r.removed_lines for r in line_dedup.dedup_passages(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}


def test_token_counts_equal_the_library(docs, empty):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in tokens.count_tokens(docs).collect())
    assert found == sorted((str(r.doc_id), len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs.collect())
    assert tokens.count_tokens(empty).count() == 0


def test_packing_keeps_every_token(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        bins[r.sequence_id].append((r.offset, r.length))
    expected = defaultdict(list)
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        ends = sorted(range(len(ids), 0, -1024))  # only the first piece may be shorter
        for k, (a, b) in enumerate(zip([0, *ends], ends)):
            assert b - a == 1024 or k == 0
            expected[r.doc_id].append((k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
    assert {i: sorted(p) for i, p in pieces.items()} == {i: sorted(p) for i, p in expected.items()}
    for places in bins.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert packing.pack_documents(empty).count() == 0


def test_fullest_bin_equals_trying_all_combinations():
    rng = random.Random(0)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        counts = {n: items.count(n) for n in items}
        found = packing.fullest_bin(counts, 40)
        rest = sorted(items)[:-1]
        best = max(s for k in range(2 ** len(rest)) if (s := max(items) + sum(n for b, n in enumerate(rest) if k >> b & 1)) <= 40)
        assert sum(length * n for length, n in found.items()) == best
        assert all(n <= counts[length] for length, n in found.items())


def test_fingerprints_estimate_and_merge(docs, empty):
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is None, -(r.doc_id or 0), r.text or ""))
    compared = fingerprints.compare_with_edits(docs)
    found, expected = {r.doc_id: r for r in compared.collect()}, []
    for r, following in zip(rows, rows[1:] + rows[:1]):
        text, after = r.text or "", following.text or ""
        changed = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        expected.append((r.doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest()))
        if r.doc_id != 7:  # twice there
            a, b = shingles(text, 5), shingles(changed, 5)
            assert found[r.doc_id].near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.2)
    assert sorted(map(tuple, compared.select("doc_id", "n_chars", "edited_sha256").collect()), key=str) == sorted(expected, key=str)
    one = fingerprints.compare_with_edits(docs.where("doc_id = 11")).first()
    assert one.near_next == 1.0 and one.n_chars == len(texts()[11])
    assert found[7].fingerprint == found[8].fingerprint
    a, b = np.arange(0, 900, dtype=np.uint64), np.arange(600, 1500, dtype=np.uint64)
    spread = texts_module.mix(np.arange(1, 3001, dtype=np.uint64))
    inner, outer = np.sort(spread[:1000]), np.sort(spread)
    assert fingerprints.containment(fingerprints.sketch(inner), fingerprints.sketch(outer)) == pytest.approx(1, abs=0.3)
    assert fingerprints.containment(fingerprints.sketch(outer), fingerprints.sketch(inner)) == pytest.approx(1 / 3, abs=0.15)
    assert (fingerprints.merge(fingerprints.sketch(a), fingerprints.sketch(b)) == fingerprints.sketch(np.union1d(a, b))).all()
    assert fingerprints.fingerprints(docs).columns == [*docs.columns, "fingerprint", "shingles_estimate"]
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_marginals_equal_sums_over_all_labelings():
    rng = np.random.default_rng(0)
    features, first = rng.normal(size=(9, 3)), np.array([0, 4, 5, 9])
    field = quality_crf.LineField(rng.normal(size=3), 0.7)
    good, same = field.marginals(features, first)
    for a, b in zip(first[:-1], first[1:]):
        total, on, stays = 0.0, np.zeros(b - a), np.zeros(b - a)
        for code in range(2 ** (b - a)):
            y = np.array([code >> k & 1 for k in range(b - a)])
            kept = np.concatenate(([False], y[1:] == y[:-1]))
            weight = np.exp(y @ (features[a:b] @ field.weights) + field.stay * kept.sum())
            total, on, stays = total + weight, on + weight * y, stays + weight * kept
        assert good[a:b] == pytest.approx(on / total)
        assert same[a + 1 : b] == pytest.approx((stays / total)[1:])


@pytest.mark.parametrize("label,module,score", [("quality", quality_crf, quality_crf.score_quality), ("toxic", toxicity, toxicity.score_toxicity)])
def test_classifiers_on_held_out_labels(spark, sf_medium, docs, empty, label, module, score):
    table, labels = (spark.read.parquet(f"{sf_medium}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 1
    model = module.train(table, labels.where(~held_out))
    rows = score(table, model).join(labels.where(held_out), "doc_id").select("score", label).collect()
    assert np.mean([(r.score >= 0.5) == (r[label] == 1) for r in rows]) >= 0.93
    odd = score(docs, model)
    assert odd.count() == docs.count() and odd.where("score is null or score < 0 or score > 1").count() == 0
    assert score(empty, module.train(empty, labels)).count() == 0


def test_quality_is_learned_from_late_lines(spark):
    # Made-up texts that begin alike: only what follows line 120 tells good from bad.
    begin = [prose(i, 9) for i in range(120)]
    end = {1: lambda i: prose(i, 12), 0: lambda i: "$$ 1234 ## !! 99 %% 7"}
    rows = [(d, "\n".join(begin + [end[d % 2](200 * d + i) for i in range(120)]), "s", "r", 1) for d in range(24)]
    table = spark.createDataFrame(rows, SCHEMA)
    field = quality_crf.train(table, spark.createDataFrame([(d, d % 2) for d in range(24)], "doc_id long, quality long"))
    scores = {r.doc_id: r.score for r in quality_crf.score_quality(table, field).collect()}
    assert min(scores[d] for d in scores if d % 2) > 0.5 > max(scores[d] for d in scores if d % 2 == 0)


def test_grammar_reads_clauses():
    grammar = toxicity.Grammar({"foolish*": 2.0})  # a mild word stands in for insults
    plain, aimed = grammar.clause(["how", "foolish"]), grammar.clause(["you", "foolishly"])
    assert grammar.clause(["you", "are", "not", "foolish"]) < plain < aimed
    assert grammar.clause(["they", "said", "he", "was", "foolish"]) < plain
    assert grammar.clause(["hello"]) == 0


# Threats made up for the test.
@pytest.mark.parametrize("shift,scale", [(-2.0, 1.0), (-5.4, 2.8)])
def test_threats_count_with_their_target(shift, scale):
    grammar = toxicity.Grammar({}, shift, scale)
    score = lambda text: 1 / (1 + np.exp(-shift - scale * grammar.weight(text)))
    for text in ("I will kill you.", "They will kill you.", "Ich werde dich töten.", "Je vais te tuer.", "Te voy a matar."):
        assert score(text) == pytest.approx(toxicity.THREAT_SCORE), text
    assert score("I would never hurt you.") < score("He said I will hurt you.") < 0.5
    assert grammar.weight("We beat the eggs.") == grammar.weight("I would never.") == 0


# Sentences made up for the test.
def test_threats_need_intent_verb_and_target():
    grammar = toxicity.Grammar()
    for text in ("You are going to get killed.", "Ich bringe dich um.", "I'll kill you!", "He said nothing. We will kill them."):
        assert grammar.weight(text) > 1, text
    for text in (
        "Our team will beat them on Sunday.", "You beat the eggs until they are stiff.", "Ich bringe dich um acht Uhr nach Hause.",
        "Too much of it could kill you.", "I will shoot the film where you live.",
    ):
        assert grammar.weight(text) == 0, text


def test_composed_transducer_equals_its_parts_in_turn():
    rng = random.Random(3)
    for _ in range(20_000):
        symbols = rng.choices(toxicity.SYMBOLS, k=rng.randrange(1, 8))
        state, composed = toxicity.CLAUSE.start, []
        for symbol in symbols:
            state, written, factor = toxicity.CLAUSE.arcs[state, symbol]
            composed.append((written, pytest.approx(factor)))
        written, factors = symbols, [1.0] * len(symbols)
        for part in (toxicity.THREATS, toxicity.AIM, toxicity.NEGATIONS, toxicity.SPEECH):
            state, passed = part.start, []
            for i, symbol in enumerate(written):
                state, out, factor = part.step(state, symbol)
                passed.append(out)
                factors[i] *= factor
            written = passed
        assert list(zip(written, factors)) == composed


# Invented pages: menus, notices, forms and comments around an article.
PAGE = """<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice"><p>We use cookies on this site, as others do.</p></div><div class="content"><h2>Big &amp; small</h2>
<p>First   paragraph, of some length, with commas. It goes on.<p>Second one, <i>also</i> long enough. Yes.
<form><p>Your address please</p></form><div class="comments"><p>I liked this very much, thanks for it.</p></div></div>
<footer>&copy; me</footer></body></html>"""


def test_main_text_of_pages(spark, sf_medium):
    pages = spark.read.parquet(f"{sf_medium}/pages.parquet")
    trees = html_extraction.train(pages)
    odd = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (None, "u", ""), (3, "u", "<p"), (4, "u", "<div>" * 3000)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_text(odd, trees).collect()}
    assert found[1] == "Big & small\n\nFirst paragraph, of some length, with commas. It goes on.\n\nSecond one, also long enough. Yes."
    assert found[2] == found[None] == found[4] == ""
    texts = html_extraction.extract_text(pages, trees).join(pages.select("page_id", "html"), "page_id").collect()
    marked = [(r.text, r.html.split("<article>")[1].split("</article>")[0]) for r in texts if "</article>" in r.html]
    assert all(WORD.findall(text) == WORD.findall(unescape(re.sub("<[^>]*>", " ", html))) for text, html in marked)
    assert html_extraction.extract_text(odd.limit(0), html_extraction.train(odd.limit(0))).count() == 0


def test_thresholds_of_a_mix_are_planned_level_by_level(spark, tmp_path):
    rows = [(i, "ab"[i % 2], 1 + i % 7, i << 50) for i in range(200)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long, position long")
    marks = mixing.hash_thresholds(sizes, mixing.source_targets(sizes, (5, 2), 1.5, 2.0), Staging(str(tmp_path)))
    assert "Join" not in marks._jdf.queryExecution().executedPlan().toString()
    assert marks.count() == 2
