"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random position, and a source's budget becomes
a threshold on it: documents below the threshold are taken once more than the
others. The threshold comes from histograms of words per source and hash bucket.
Only the bucket in which the budget runs out is split further, so nothing is
sorted and no list of documents is ever held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.staging import Scratch, Staging

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: its size and the number of words the mix should take.

    Weights are dealt to the sources in code-point order, null last, and repeat.
    ``share`` times all words are divided by weight. No source gives more than
    ``most`` times its own size; what it can't give goes to the others by weight.
    The result is the level at which ``min(cap, weight * level)`` adds up to the
    budget. With sources in order of ``cap / weight``, capping the first k gives
    a level each, and the right one is the greatest.

    Windows here run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    every = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(dealt, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("capped", F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("open_weight", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("budget") - F.coalesce("capped", F.lit(0.0))) / F.col("open_weight"))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every)))
        .select("source", "source_size", "target")
    )


def _bucket(level: int) -> Column:
    """The hash bits that tell apart the buckets of a level."""
    return F.shiftrightunsigned("position", 64 - BUCKET_BITS * (level + 1)).bitwiseAND((1 << BUCKET_BITS) - 1)


def hash_thresholds(sizes: DataFrame, targets: DataFrame, staging: Staging) -> DataFrame:
    """Per source the whole copies of every document and the threshold for one more.

    Each level sums words by bucket, keeps the buckets that fit the budget left
    and passes the first one that doesn't to the next level. After the last
    level the bucket holds a few documents at most; it is taken if that brings
    the source nearer to its target. Every level's result, a row per source, is
    written, so that no plan holds the levels before it.
    """
    state = targets.select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("copies"),
        F.lit(0).cast("long").alias("threshold"),
    ).withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
    running = Window.partitionBy("key").orderBy("bucket")
    for level in range(LEVELS):
        shift = 64 - BUCKET_BITS * (level + 1)
        inside = sizes.alias("d").join(state.select(F.col("source").alias("key"), "threshold"), F.col("d.source").eqNullSafe(F.col("key")))
        if level:
            prefix = shift + BUCKET_BITS
            inside = inside.where(F.shiftrightunsigned("position", prefix) == F.shiftrightunsigned("threshold", prefix))
        buckets = (
            inside.groupBy("key", _bucket(level).alias("bucket"))
            .agg(F.sum("size").alias("words"))
            .withColumn("up_to", F.sum("words").over(running))
        )
        s = state.alias("s")
        found = (
            buckets.join(s, F.col("key").eqNullSafe(F.col("s.source")))
            .where(F.col("up_to") > F.col("left"))
            .groupBy(F.col("key"))
            .agg(F.min(F.struct("bucket", (F.col("up_to") - F.col("words")).alias("before"), "words")).alias("edge"))
        )
        state = s.join(found, F.col("s.source").eqNullSafe(F.col("key")), "left").select(
            "s.source",
            "source_size",
            "target",
            "copies",
            (F.col("threshold") + F.shiftleft(F.coalesce("edge.bucket", F.lit(0)).cast("long"), shift)).alias("threshold"),
            (F.col("left") - F.coalesce("edge.before", F.lit(0))).alias("left"),
            F.coalesce("edge.words", F.lit(0)).alias("edge_words"),
        )
        state = staging.stage(state, f"level-{level}")
    last = 64 - BUCKET_BITS * LEVELS
    take_edge = 2 * F.col("left") >= F.col("edge_words")
    return state.withColumn(
        "threshold", F.col("threshold") + F.when(take_edge & (F.col("left") > 0), F.lit(1 << last)).otherwise(F.lit(0))
    )


def _position() -> Column:
    """A document's fixed place in the mix; the top bit stays clear, so places compare as plain numbers."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 1)


def _plan(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and places, and each source's target, copies and threshold."""
    if not share < most or most != int(most):
        raise ValueError("most must be a whole number and greater than share")
    staging = Staging(Scratch(docs.sparkSession, name="mix").root)
    sizes = staging.stage(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _position().alias("position")), "sizes"
    )
    targets = staging.stage(source_targets(sizes, weights, share, most), "targets")
    marks = hash_thresholds(sizes, targets, staging).select(
        F.col("source").alias("mark_source"), "source_size", "target", F.col("copies").alias("whole_copies"), "threshold"
    )
    return sizes, staging.stage(marks, "thresholds")


def _copies() -> Column:
    return (F.col("whole_copies") + (F.col("position") < F.col("threshold")).cast("long")).cast("long")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often each document enters a mix that gives every source its target share of words.

    Returns one row per document: doc_id, source, size (words), source_size,
    target (words its source should give), copies and taken (``copies * size``).
    Reruns give the same mix: a document's place hashes its id alone. Rows that
    repeat an id share its place and are taken alike. A null or empty text has
    size 0; a null source is a source of its own. ``most`` must be a whole number
    and greater than ``share``. An empty table gives no rows. Other columns are
    ignored.
    """
    sizes, marks = _plan(docs, weights, share, most)
    return (
        sizes.join(marks, F.col("source").eqNullSafe(F.col("mark_source")))
        .withColumn("copies", _copies())
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The documents of the mix, each as often as ``mix_sources`` takes it, with all their columns.

    Only the thresholds, one row per source, meet the texts, which aren't shuffled.
    """
    _, marks = _plan(docs, weights, share, most)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "source", _position().alias("position"))
    return (
        rows.join(marks, F.col("source").eqNullSafe(F.col("mark_source")))
        .where(_copies() > 0)
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), _copies())).alias("copy"))
        .select("row.*")
    )
