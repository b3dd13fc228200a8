"""Toxicity from a weighted finite-state grammar over clauses.

Small transducers read a clause, each what the one before it writes. The first finds
threats, which take an intent, a verb and a target in one of several orders. The others
weigh insults more when aimed at someone, and insults and threats less when negated or
when someone is reported to have said them. They are composed to one transducer, so
that a clause is read once. Clauses are scored, not words.

Which words insult, and how much, is learned from labels. Insults are inflected,
so the lexicon holds beginnings of words as well as whole ones. Threats are rare in
labels and aren't learned: one with its target weighs so much that a text with
nothing else gets the score ``THREAT_SCORE``.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.calibration import calibrate
from starloom.llm.texts import shingle_sets, slices
from starloom.operators.staging import Scratch, Staging

LEXICON_DOCUMENTS = 20_000
LEXICON_SIZE = 2_000
LEAST_EVIDENCE = 10.0  # log likelihood ratio of an entry's share of toxic texts against the usual share
LEAST_WEIGHT = 1.5  # log ratio of its frequencies in toxic and other texts
STEM_LENGTHS = range(4, 9)

#: Words of the grammar in English, German, French and Spanish, by class.
WORDS = {
    "you": "you u du ihr tu toi tú usted ustedes",
    "object": "yourself dich euch te vous os",  # whom something is done to, also before the verb
    "other": "he she they him her them er sie ihn il elle ils él ella ellos",
    "intent": "will shall would going gonna want i'll we'll they'll he'll she'll werde werden will wird vais va vont allons voy va vamos quiero",
    "kill": "kill murder strangle stab behead töten umbringen erschießen erwürgen tuer tuerai égorger matar mataré",
    "harm": "hurt destroy beat shoot hit smash schlagen verprügeln zerstören frapper frapperai détruire golpear golpearé destruir",
    "threat": "matarte golpearte",  # verb and target in one word
    "become": "get be",
    "killed": "killed murdered strangled stabbed beheaded beaten shot hurt destroyed",
    "split": "bringe bringen stech steche knall knalle",  # verbs whose last part ends the clause: "Ich bringe dich um."
    "particle": "um ab",
    "negation": "not no never isn't aren't don't won't nobody nicht kein keine nie niemand pas jamais aucun nunca jamás ningún nadie",
    "report": "said says called calls wrote claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
CLASS_OF = {word: name for name, words in reversed(WORDS.items()) for word in words.split()}
VERBS = {"kill", "harm", "threat", "killed", "split"}

WORD, GAP, END = "word", "gap", "end"  # any other word, several of them in a row, the end of a clause
SYMBOLS = (*WORDS, "insult", WORD, GAP, END)
SPAN = 4  # words that make a gap, beyond which a negation or a target no longer applies


@dataclass(frozen=True)
class Transducer:
    """Reads symbols and writes one for each: (state, symbol) -> (next state, symbol written, factor).

    Where there is no arc the state stays and the symbol is passed on as it is.
    """

    start: object
    arcs: dict

    def step(self, state, symbol: str) -> tuple[object, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def then(self, other: Transducer) -> Transducer:
        """The transducer that gives what this one writes to another: all pairs of states that can be reached."""
        start = (self.start, other.start)
        arcs, waiting, seen = {}, [start], {start}
        while waiting:
            pair = waiting.pop()
            for symbol in SYMBOLS:
                first, passed, factor = self.step(pair[0], symbol)
                second, written, other_factor = other.step(pair[1], passed)
                arcs[pair, symbol] = (first, second), written, factor * other_factor
                if (first, second) not in seen:
                    seen.add((first, second))
                    waiting.append((first, second))
        return Transducer(start, arcs)


def _paths(*paths: str) -> dict:
    """Arcs that write "threat" in place of the last symbol of each path; other words may stand between most."""
    arcs = {}
    for path in paths:
        *before, last = path.split()
        for n, symbol in enumerate(before):
            arcs[" ".join(before[:n]), symbol] = " ".join(before[: n + 1]), symbol, 1.0
        arcs[" ".join(before), last] = "", "threat", 1.0
    for state in {state for state, _ in arcs if state}:
        # A verb's target follows at once, and a particle ends the clause.
        breaks = {"kill": [WORD], "harm": [WORD], "particle": [s for s in SYMBOLS if s != END]}.get(state.split()[-1], [])
        arcs.update({(state, symbol): ("", symbol, 1.0) for symbol in (*breaks, GAP)})
    return arcs


#: A threat needs an intent, a verb and its target. Verbs that are also used of games need "you" as target.
THREATS = Transducer(
    "",
    _paths(
        *[f"intent {verb} {target}" for verb in ("kill", "harm") for target in ("you", "object")],
        "intent kill other",
        *[f"{order} {verb}" for order in ("intent object", "object intent") for verb in ("kill", "harm")],
        "you intent become killed",
        "you intent become harm",  # "hurt" has one form for both
        *[f"split {target} particle end" for target in ("you", "object", "other")],
    ),
)
AIM = Transducer("", {("", person): ("aimed", person, 1.0) for person in ("you", "object", "other")} | {("aimed", "insult"): ("aimed", "insult", 1.5), ("aimed", GAP): ("", GAP, 1.0)})
NEGATIONS = Transducer(
    "",
    {
        ("", "negation"): ("negated", "negation", 1.0),
        ("negated", "insult"): ("", "insult", 0.25),
        ("negated", "threat"): ("negated", "threat", 0.1),
        ("negated", GAP): ("", GAP, 1.0),
    },
)
SPEECH = Transducer(
    "", {("", "report"): ("reported", "report", 1.0), ("reported", "insult"): ("reported", "insult", 0.5), ("reported", "threat"): ("reported", "threat", 0.25)}
)
CLAUSE = THREATS.then(AIM).then(NEGATIONS).then(SPEECH)
THREAT_SCORE = 0.75

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]+")


@dataclass
class Grammar:
    """Learned weights of insults, and how a document's clauses add up to its score."""

    insults: dict[str, float] = field(default_factory=dict)
    shift: float = -2.0
    scale: float = 1.0

    def __post_init__(self):
        self._stems = {k[:-1]: v for k, v in self.insults.items() if k.endswith("*")}
        self._lengths = sorted({len(s) for s in self._stems}, reverse=True)
        odds = math.log(THREAT_SCORE / (1 - THREAT_SCORE))
        self._threat = math.expm1(min(max(odds - self.shift, 0.0) / max(self.scale, 1e-3), 50.0))
        self._known: dict[str, tuple[str, float] | None] = {}
        self._charged: set[str] = set()

    def classify(self, word: str) -> tuple[str, float] | None:
        """The class of a lower-case word and its weight; None for most words."""
        if word in self.insults:
            return "insult", self.insults[word]
        for n in self._lengths:
            if len(word) >= n and word[:n] in self._stems:
                return "insult", self._stems[word[:n]]
        name = CLASS_OF.get(word)
        return (name, 0.0) if name else None

    def charged(self, words: set[str]) -> bool:
        """Whether there are insults or threats among the words, all of which are known from then on."""
        if len(self._known) > 500_000:
            self._known.clear()
            self._charged.clear()
        for word in words.difference(self._known):
            self._known[word] = found = self.classify(word)
            if found and (found[0] == "insult" or found[0] in VERBS):
                self._charged.add(word)
        return not words.isdisjoint(self._charged)

    def clause(self, words: list[str]) -> float:
        """The weight of a clause as the transducers read it."""
        if not self.charged(set(words)):
            return 0.0  # only insults and threats weigh anything
        state, total, others = CLAUSE.start, 0.0, 0
        for word in (*words, None):
            symbol, insult = (self._known[word] or (WORD, 0.0)) if word is not None else (END, 0.0)
            others = others + 1 if symbol == WORD else 0
            state, written, factor = CLAUSE.arcs[state, GAP if others == SPAN else symbol]
            if written == "threat":
                total += factor * self._threat
            elif written == "insult":
                total += factor * insult
        return total

    def weight(self, text: str) -> float:
        """Clauses' weights added up with falling returns, so that length alone doesn't condemn a text."""
        total = 0.0
        text = text.lower()
        if not self.charged(set(_WORD.findall(text))):
            return 0.0
        for part in _CLAUSE_END.split(text):
            total += self.clause(_WORD.findall(part))
        return math.log1p(max(total, 0.0))


@lru_cache(maxsize=100_000)
def _entries_of(word: str) -> tuple[str, ...]:
    """A word, and its beginnings marked with a star."""
    return word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label an entry occurs, summed within slices of bounded size."""
    for batch in slices(batches, "text"):
        counts: dict[int, Counter] = defaultdict(Counter)
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
            words = set(_WORD.findall((text or "").lower()))
            counts[label].update(set(chain.from_iterable(map(_entries_of, words))))
        for label, found in counts.items():
            columns = [pa.array([label] * len(found), pa.int64()), pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "entry", "texts"])


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest and the largest shingle hash of each text: near copies share one of them as a rule."""
    for batch in slices(batches, "text"):
        ends = [(s[:1].view(np.int64).sum(), s[-1:].view(np.int64).sum()) for s in shingle_sets(batch.column("text"), 3)]
        low, high = zip(*ends)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.string()), pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["doc_id", "low", "high"]
        )


def learn_insults(texts: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Words and word beginnings that toxic texts prefer, with the log ratio of frequencies as weight.

    ``texts`` has text and label. Of entries that begin alike the one with the
    most evidence stays. Counts are summed in Spark; ``size`` times ten entries
    reach the driver at most.
    """
    totals = {r.label: r.n for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    bad, good = F.col("bad"), F.col("good")
    weight = F.log((bad + 0.5) / (toxic + 1)) - F.log((good + 0.5) / (clean + 1))
    share = toxic / (toxic + clean)
    evidence = bad * F.log(bad / ((bad + good) * share)) + F.when(good > 0, good * F.log(good / ((bad + good) * (1 - share)))).otherwise(0.0)
    found = (
        texts.mapInArrow(_entries, "label long, entry string, texts long")
        .groupBy("entry")
        .agg(F.sum(F.col("label") * F.col("texts")).alias("bad"), F.sum((1 - F.col("label")) * F.col("texts")).alias("good"))
        .where("bad > 0")
        .select("entry", weight.alias("weight"), evidence.alias("evidence"))
        .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE))
        .orderBy(F.desc("evidence"), "entry")
        .limit(10 * size)
        .collect()
    )
    chosen: dict[str, float] = {}
    taken: set[str] = set()
    begun: set[str] = set()
    for row in found:
        stem = row.entry.rstrip("*")
        if stem in begun or any(stem[:n] in taken for n in range(1, len(stem) + 1)):
            continue
        chosen[row.entry] = row.weight
        taken.add(stem)
        begun.update(stem[:n] for n in range(1, len(stem) + 1))
        if len(chosen) == size:
            break
    return chosen


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", documents: int = LEXICON_DOCUMENTS) -> Grammar:
    """Learn the lexicon and the score from up to ``documents`` labelled texts, chosen by a hash of their id.

    ``labels`` has doc_id and the column ``label`` (1 toxic, 0 not, null unknown).
    Without toxic and other texts the grammar knows no insults, only threats.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("long").alias("label"))
        .orderBy(F.xxhash64(F.lit("train"), "doc_id"), "doc_id")
        .limit(documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Copies would make evidence of words that only one text has: one of each family stays.
    families = texts.mapInArrow(_families, "doc_id string, low long, high long")
    for end in ("low", "high"):
        families = families.groupBy(end).agg(F.min(F.struct("doc_id", "low", "high")).alias("kept")).select("kept.*")
    single = F.broadcast(families.select(F.col("doc_id").alias("kept_id")))
    texts = texts.join(single, F.col("doc_id").cast("string") == F.col("kept_id")).select("label", "text")
    # Read several times below; finding families again each time would cost more than writing the sample.
    texts = Staging(Scratch(docs.sparkSession, name="toxicity").root).stage(texts, "texts")
    grammar = Grammar(learn_insults(texts))
    weighed = texts.select("label", _weigher(grammar)("text").alias("weight")).collect()
    if weighed:
        weighed.sort()
        x, y = np.array(weighed, dtype=float).T[::-1]
        grammar = Grammar(grammar.insults, *calibrate(x, y, start=(grammar.shift, grammar.scale)))
    return grammar


def _weigher(grammar: Grammar):
    learned = grammar.insults, grammar.shift, grammar.scale

    @F.pandas_udf("double")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Grammar(*learned)
        for part in texts:
            yield part.map(lambda text: reader.weight(text or ""))

    return weigh


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Add ``score``: how likely a text is toxic by the weight of its clauses.

    Null and empty texts have no clauses and get the lowest score. Other columns
    are kept; one named score is replaced. An empty table gives no rows.
    """
    odds = grammar.shift + grammar.scale * _weigher(grammar)("text")
    return docs.withColumn("score", 1 / (1 + F.exp(-odds)))
