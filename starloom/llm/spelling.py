"""Grouping words with their likely misspellings.

All words, read forwards and backwards, form a trie held as a table of nodes, each
with the letters that lead on from it. States (word, position, node, edits) walk it
side by side: one join with the nodes takes every state one letter further, either
along the same letter or, once, along another one or past a letter that the trie
lacks. A state that ends on another word after one edit makes the two neighbours.

One edit leaves half of a word as it is. So a word sets out in the middle, from the
node of its first half, and backwards from that of its last: the crowded top of the
trie, where nearly every letter leads on, is never searched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.word_counts import LATIN_WORDS, count_words
from starloom.operators.staging import Scratch, Staging

#: Words up to this length walk the trie; for longer ones, equal halves are looked up whole.
TRIE_LENGTH = 24
#: Joins between two writes of the states.
WRITTEN_STEPS = 6


def _node(prefix: Column) -> Column:
    """A node's number. If two prefixes ever share one, their words are told apart at the end."""
    return F.xxhash64(prefix)


def _read_both_ways(words: DataFrame) -> DataFrame:
    """word, text (a sign for the direction and the letters) and start, where the half to be searched begins."""
    length = F.length("word")
    forwards = F.struct(F.concat(F.lit(">"), "word").alias("text"), (F.floor(length / 2) + 1).cast("int").alias("start"))
    backwards = F.struct(F.concat(F.lit("<"), F.reverse("word")).alias("text"), (length - F.floor(length / 2) + 1).cast("int").alias("start"))
    return words.select("word", F.inline(F.array(forwards, backwards)))


def _write_trie(texts: DataFrame, first: int, path: str) -> DataFrame:
    """node, next and depth of all nodes from depth ``first``: next holds the letters that go on and where they lead."""
    steps = texts.select("text", F.explode(F.sequence(F.lit(first), F.greatest(F.length("text") - 1, F.lit(first)))).alias("depth"))
    edge = F.struct(
        F.substring("text", F.col("depth") + 1, F.lit(1)).alias("letter"), _node(F.substring("text", F.lit(1), F.col("depth") + 1)).alias("child")
    )
    edges = steps.where(F.length("text") > F.col("depth")).select("depth", _node(F.substring("text", F.lit(1), F.col("depth"))).alias("node"), edge.alias("edge"))
    edges.groupBy("depth", "node").agg(F.collect_set("edge").alias("next")).write.mode("errorifexists").partitionBy("depth").parquet(path)
    return texts.sparkSession.read.schema("node long, next array<struct<letter:string,child:long>>, depth int").parquet(path)


def _one_letter_on(states: DataFrame, trie: DataFrame, position: int) -> DataFrame:
    """All states after the letter at ``position`` of their text; texts that have ended stay where they are."""
    nodes = trie.where(F.col("depth").between(position - 1, position)).select(F.col("node").alias("at"), "next")
    state = lambda node, edits: F.struct(node.alias("node"), edits.alias("edits"))
    letter = F.substring("text", position + 1, 1)
    clean = F.col("edits") == 0
    none = F.array().cast("array<struct<node:long,edits:int>>")
    same = F.filter("next", lambda e: (e["letter"] == letter) | clean)
    walked = F.transform(same, lambda e: state(e["child"], F.when(e["letter"] == letter, F.col("edits")).otherwise(1)))
    dropped = F.when(clean, F.array(state(F.col("node"), F.lit(1)))).otherwise(none)
    onward = F.when(F.length("text") <= position, F.array(state(F.col("node"), F.col("edits")))).otherwise(F.concat(F.coalesce(walked, none), dropped))
    return states.join(nodes, F.col("node") == F.col("at"), "left").select("word", "text", F.inline(onward))


def _trie_neighbours(words: DataFrame, staging: Staging) -> DataFrame:
    """Pairs (word, other): the words that each word becomes by dropping or replacing a letter."""
    texts = staging.stage(_read_both_ways(words), "texts")
    first, last = texts.agg(F.min("start"), F.max(F.length("text"))).first()
    if first is None:
        return words.select("word", F.col("word").alias("other"))
    trie = _write_trie(texts, first, f"{staging.root}/trie")
    ended, states = [], None
    for position in range(first, last):
        begun = texts.where(F.col("start") == position).select("word", "text", _node(F.substring("text", 1, position)).alias("node"), F.lit(0).alias("edits"))
        states = _one_letter_on(begun if states is None else states.union(begun), trie, position)
        if (position - first) % WRITTEN_STEPS == WRITTEN_STEPS - 1 or position == last - 1:
            written = staging.stage(states, "states")
            ended.append(written.where((F.length("text") <= position + 1) & (F.col("edits") == 1)))
            states = written.where(F.length("text") > position + 1)
    ends = texts.select(F.col("word").alias("other"), _node(F.col("text")).alias("end"))
    return reduce(DataFrame.union, ended).join(ends, F.col("node") == F.col("end")).select("word", "other")


def _half_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (word, other) of words that share half of the shorter one, as one edit leaves its first or its last half.

    Each word offers its halves twice: as the shorter or equal word, and as the longer by one.
    """
    size = F.length("word")
    shorter = words.select("word", F.explode(F.array(size, size - 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    sides = F.array(F.substring("word", F.lit(1), half), F.substring("word", size - half + 1, half))
    halves = shorter.select("word", "size", F.posexplode(sides).alias("side", "half"))
    return halves.join(halves.withColumnRenamed("word", "other"), ["size", "side", "half"]).select("word", "other")


def neighbours(words: DataFrame, staging: Staging) -> DataFrame:
    """All pairs (word, other) of distinct words that differ by one inserted, deleted or replaced code point."""
    length = F.length("word")
    found = _trie_neighbours(words.where(length <= TRIE_LENGTH), staging).union(_half_neighbours(words.where(length >= TRIE_LENGTH)))
    near = found.where(F.levenshtein("word", "other", 1) == 1)
    return near.union(near.select("other", "word")).distinct()


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Which words of a corpus are likely misspellings, and of what.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case; those
    of at least ``min_length`` code points and ``min_count`` occurrences count. A
    word's form is the most frequent of its neighbours (ties: the first in
    code-point order) if that is at least ``ratio`` times as frequent, else null.

    Returns one row per word: word, form, root (the form's form and so on; the word
    itself if it has none), n (occurrences), n_near (neighbours) and form_n. Null and
    empty texts have no words, repeated rows count each, and a table without words
    gives no rows. Other columns are ignored.
    """
    staging = Staging(Scratch(docs.sparkSession, name="spelling").root)
    counted = count_words(docs, LATIN_WORDS).where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
    words = staging.stage(counted.where(F.col("n") >= min_count), "words")
    near = neighbours(words.select("word"), staging).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    )
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    table = staging.stage(
        words.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    # Follow the forms by doubling the steps.
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staging.stage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
