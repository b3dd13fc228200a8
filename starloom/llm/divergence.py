"""How far sources of one language differ in the words they use.

Counts form a matrix of groups (language and source) by terms, most of it zero.
It is cut into bands of terms; each band becomes a tree that halves rows and
columns until a quadrant is all zero or a single cell. Two groups are compared by
descending both their quadrants at once, as long as neither is all zero. Where one
is, its terms all have the same share, so the price follows from how often the
other has which share, and where both are, from the number of terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.word_counts import UNICODE_WORDS, count_words
from starloom.operators.staging import Scratch, Staging

#: Shares are integers per this many.
SCALE = 1_000_000_000
#: Terms in a band, on average.
BAND_TERMS = 4096
#: Quadrants that are descended at once.
FRONTIER = 1 << 20


def smoothed_share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exact for any counts."""
    wide = lambda c: c.cast("decimal(20,0)")
    top, bottom = wide(count + 1) * F.lit(SCALE).cast("decimal(10,0)"), wide(F.greatest(total + terms, F.lit(1)))
    return (F.call_function("div", top, bottom) + 1).cast("long")


def _surprise(p, q):
    """(p - q)^2 / q, rounded down; p and q are integer columns or arrays."""
    return (p - q) * (p - q) // q


def tree_levels(rows: np.ndarray, columns: np.ndarray, height: int) -> list[np.ndarray]:
    """Per level from cells up to the root, the sorted codes of the quadrants that aren't all zero."""
    return [np.unique((rows >> level) << 32 | columns >> level) for level in range(height + 1)]


def _has(level: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which quadrants of a level are in the tree, and where."""
    if not len(level):
        return np.zeros(len(rows), dtype=bool), np.zeros(len(rows), dtype=np.int64)
    code = rows << 32 | columns
    at = np.minimum(np.searchsorted(level, code), len(level) - 1)
    return level[at] == code, at


def pair_sums(rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, zero: np.ndarray, width: int) -> np.ndarray:
    """For each ordered pair of groups, the sum of their surprise over ``width`` terms.

    Cell k has the share ``shares[k]`` at (rows[k], columns[k]); all other cells of
    group g have the share ``zero[g]``. Cells are distinct.
    """
    groups = len(zero)
    order = np.argsort(rows << 32 | columns)
    rows, columns, shares = rows[order], columns[order], shares[order]
    height = max(groups - 1, width - 1, 1).bit_length()
    tree = tree_levels(rows, columns, height)

    # As if the other group had none of the terms.
    filled = np.bincount(rows, minlength=groups)
    sums = (width - filled[:, None] - filled[None, :]) * _surprise(zero[:, None], zero[None, :])
    for g, own in enumerate(np.split(shares, np.cumsum(filled)[:-1])):
        share, times = np.unique(own, return_counts=True)
        sums[g] += (times[:, None] * _surprise(share[:, None], zero[None, :])).sum(axis=0)
        sums[:, g] += (times[:, None] * _surprise(zero[None, :], share[:, None])).sum(axis=0)

    # What changes where both have the term.
    def gain(p, q, p_zero, q_zero):
        return _surprise(p, q) - _surprise(p, q_zero) - _surprise(p_zero, q) + _surprise(p_zero, q_zero)

    origin = np.zeros(1, dtype=np.int64)
    waiting = [(height, origin, origin, origin)] if len(rows) else []
    step = FRONTIER // 8
    while waiting:
        level, i, j, c = waiting.pop()
        level -= 1
        i, j, c = (np.concatenate([2 * x + (part >> bit & 1) for part in range(8)]) for bit, x in enumerate((i, j, c)))
        ahead = i <= j if level else i < j
        i, j, c = i[ahead], j[ahead], c[ahead]
        (has_i, at_i), (has_j, at_j) = _has(tree[level], i, c), _has(tree[level], j, c)
        both = has_i & has_j
        i, j, c = i[both], j[both], c[both]
        if level:
            waiting += [(level, i[k : k + step], j[k : k + step], c[k : k + step]) for k in range(0, len(i), step)]
        else:
            p, q = shares[at_i[both]], shares[at_j[both]]
            np.add.at(sums, (i, j), gain(p, q, zero[i], zero[j]))
            np.add.at(sums, (j, i), gain(q, p, zero[j], zero[i]))
    np.fill_diagonal(sums, 0)
    return sums


def _price_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per band of a language to one row per ordered pair of its groups."""
    for batch in batches:
        for lang, groups, band in zip(*(batch.column(c) for c in ("lang", "groups", "band_terms"))):
            names = groups.values.field("source")
            zero = groups.values.field("zero").to_numpy(zero_copy_only=False)
            terms = band.values if band.is_valid else None
            width = len(terms) if terms is not None else 0
            if width:
                cells = terms.flatten()
                columns = np.repeat(np.arange(width), terms.value_lengths().to_numpy(zero_copy_only=False))
                rows, shares = (cells.field(f).to_numpy(zero_copy_only=False).astype(np.int64) for f in ("row", "share"))
            else:
                columns = rows = shares = np.zeros(0, dtype=np.int64)
            sums = pair_sums(rows, columns, shares, zero, width)
            for g in range(len(zero)):
                others = np.delete(np.arange(len(zero)), g)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(pa.scalar(lang.as_py(), pa.string()), len(others)),
                        pa.repeat(pa.scalar(names[g].as_py(), pa.string()), len(others)),
                        names.take(pa.array(others)),
                        pa.array(sums[g][others]),
                    ],
                    ["lang", "source", "item", "value"],
                )


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    A term is a run of A-Z, a-z and non-ASCII characters, A-Z in lower case. Each
    language keeps the terms that at least ``min_docs`` of its documents have. A
    group's share p of a term is its smoothed frequency per ``SCALE``; its surprise
    against a share q is floor((p - q)^2 / q).

    Returns lang, source, part, item, value and rank. Part 'pair' has each other
    source of the language with the summed surprise over all kept terms. Part
    'term' has the terms that the source uses more than its language does, the
    ``top_terms`` most surprising ones. Ranks go by falling value, then item.

    Null texts, languages and sources count as empty strings; a source without
    terms takes part with counts of zero, and a language without kept terms has
    values of 0. Rows that repeat count as often as they occur. An empty table
    gives no rows. Other columns are ignored.
    """
    staging = Staging(Scratch(docs.sparkSession, name="divergence").root)
    rows = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    counted = staging.stage(
        count_words(rows, UNICODE_WORDS, ("lang", "source"), count_docs=True).groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        "counts",
    )
    terms = staging.stage(
        counted.groupBy("lang", "word").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"),
        "terms",
    )
    kept = counted.select("lang", "source", "word", "n").join(terms, ["lang", "word"])
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = staging.stage(
        rows.select("lang", "source")
        .distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("row", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1),
        "groups",
    )
    shares = staging.stage(
        kept.join(groups, ["lang", "source"]).select(
            "lang",
            "source",
            "word",
            "row",
            "terms",
            smoothed_share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
            smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("usual"),
        ),
        "shares",
    )

    by_lang = groups.groupBy("lang").agg(
        F.array_sort(
            F.collect_list(F.struct("row", "source", smoothed_share(F.lit(0), F.col("total"), F.col("terms")).alias("zero")))
        ).alias("groups")
    )
    band = F.pmod(F.xxhash64("word"), F.ceil(F.col("terms") / BAND_TERMS))
    bands = (
        shares.groupBy("lang", band.alias("band"), "word")
        .agg(F.collect_list(F.struct("row", "share")).alias("cells"))
        .groupBy("lang", "band")
        .agg(F.collect_list("cells").alias("band_terms"))
    )
    pairs = (
        by_lang.join(bands, "lang", "left")
        .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "lang", "band")  # few bytes, but much to compute
        .select("lang", "groups", "band_terms")
        .mapInArrow(_price_bands, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )

    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    difference = F.col("share") - F.col("usual")
    surprising = shares.where("share > usual").select(
        "lang", "source", F.col("word").alias("item"), F.call_function("div", difference * difference, F.col("usual")).alias("value")
    )
    top = surprising.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top_terms)
    ranked = pairs.withColumn("rank", F.row_number().over(ranking))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked.withColumn("part", F.lit("pair")).select(columns).union(top.withColumn("part", F.lit("term")).select(columns))
