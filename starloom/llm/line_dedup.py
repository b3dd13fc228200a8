"""Removal of passages that repeat across a corpus.

Lines are first joined to chunks whose borders follow from the lines beside them, so
that a passage is cut alike wherever it stands, and whole chunks are compared. What
is left at the ends of a passage, beyond its last shared border, is then found by
overlapping windows of lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.staging import Scratch, Staging

LINES_PER_CHUNK = 4  # on average


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once per row however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _passage(lines: Column, run: Column) -> Column:
    """The text of a run of lines."""
    return F.array_join(F.slice(lines, run["start"] + 1, run["length"]), "\n")


def _run(first: Column, last: Column) -> Column:
    """A run of lines as one number, which arrays of them compare fast."""
    return F.shiftleft(first.cast("long"), 32) + last


def line_runs(text: Column, min_words: int) -> Column:
    """The runs of lines by which a text is compared: ``chunks`` and ``windows``.

    Both are arrays of start, length in lines and 128-bit hash, and every run has
    ``min_words`` words or more. A chunk begins where a hash rolled over the hashes of
    two lines says so. Windows are the shortest runs from each line on and up to each
    line: those within a longer run cover it whole. Blank lines begin and end no run.
    """

    def runs(hashes: Column, line_of: Column, starts: Column) -> Column:
        words = F.size(line_of)
        line = lambda word: F.get(line_of, word)
        onward = F.transform(F.filter(starts, lambda w: w + min_words <= words), lambda w: _run(line(w), line(w + (min_words - 1))))
        back = F.transform(F.filter(starts, lambda w: w >= min_words), lambda w: _run(line(w - min_words), line(w - 1)))
        # Between long lines, blank ones would belong to no window.
        is_gap = lambda w, i: (i > 0) & (w - F.get(starts, i - 1) >= min_words) & (line(w) - line(w - 1) > 1)
        gaps = F.transform(F.filter(starts, is_gap), lambda w: _run(line(w - 1), line(w)))

        def is_border(word: Column, i: Column) -> Column:
            rolled = F.xxhash64(F.get(hashes, line(F.get(starts, i - 1))), F.get(hashes, line(word)))
            return (word == 0) | (word == words) | (F.pmod(rolled, F.lit(LINES_PER_CHUNK)) == 0)

        def between(borders: Column) -> Column:
            ends = F.transform(borders, lambda w, i: F.struct(w.alias("first"), F.get(borders, i + 1).alias("next")))
            return F.transform(F.filter(ends, lambda e: e["next"] - e["first"] >= min_words), lambda e: _run(line(e["first"]), line(e["next"] - 1)))

        def hashed(run: Column) -> Column:
            start, length = F.shiftright(run, 32).cast("int"), (run.bitwiseAND(F.lit(0xFFFFFFFF)) - F.shiftright(run, 32) + 1).cast("int")
            key = F.unhex(F.md5(F.array_join(F.slice(hashes, start + 1, length), "")))
            return F.struct(start.alias("start"), length.alias("length"), key.alias("hash"))

        return F.struct(
            F.transform(_let(F.filter(starts, is_border), between), hashed).alias("chunks"),
            F.transform(F.array_distinct(F.concat(onward, back, gaps)), hashed).alias("windows"),
        )

    def of_lines(lines: Column) -> Column:
        line_of = F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.regexp_count(line, F.lit(r"\S+")))))

        def of_words(line_of: Column) -> Column:
            # The first word of each line that isn't blank, and the end of the text.
            begins = lambda w: ~F.get(line_of, w).eqNullSafe(F.get(line_of, w - 1))
            starts = F.filter(F.sequence(F.lit(0), F.size(line_of)), begins)
            return _let(F.transform(lines, F.md5), lambda hashes: _let(starts, lambda starts: runs(hashes, line_of, starts)))

        return _let(line_of, of_words)

    return _let(_lines(text), of_lines)


def _repetitions(found: DataFrame) -> DataFrame:
    """For each document the runs that occur more than once, with how many of their lines belong to the first occurrence."""
    place = F.struct(F.col("id").isNull().alias("last"), "id", "version", "start")
    first = found.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    same_document = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    kept = F.when(same_document, F.greatest(F.lit(0), F.col("first.start") + F.col("length") - F.col("start"))).otherwise(0)
    return (
        found.join(first, "hash")
        .groupBy(F.col("id").alias("found_id"), F.col("version").alias("found_version"))
        .agg(F.collect_set(F.struct("start", "length", "hash", kept.alias("kept"))).alias("runs"))
    )


def dedup_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every repetition of a passage, keeping its first occurrence.

    A passage is a run of whole lines with ``min_words`` words or more in all. Of one
    that occurs anywhere else in the table, the occurrence in the document with the
    smallest doc_id stays, and the others go line by line, also where passages overlap;
    so of each line removed an earlier copy is left. Shorter runs always stay, however
    often they occur. Passages are found by 128-bit hash and removed only if
    all texts with that hash have the same bytes.

    Returns the rows and columns of ``docs`` with the shortened ``text`` and
    ``removed_lines`` (long; replaces a column of that name). No row is dropped:
    a document that only repeats others keeps the lines that no passage covers,
    or an empty text. Null texts stay null. A null id comes after all others.
    Rows that repeat both id and text count as one document and get the same
    result. An empty table gives no rows.
    """
    staging = Staging(Scratch(docs.sparkSession, name="line-dedup").root)
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), "text").where("text is not null")

    def is_found(id: Column, version: Column) -> Column:
        return id.eqNullSafe(F.col("found_id")) & (version == F.col("found_version"))

    places = staging.stage(rows.select("id", "version", line_runs(F.col("text"), min_words).alias("of")).select("id", "version", "of.*"), "places")
    chunks = staging.stage(_repetitions(places.select("id", "version", F.inline("chunks"))), "chunks")
    # A window within a repeated chunk has nothing to add.
    within = lambda w: F.exists("runs", lambda c: (w["start"] >= c["start"] + c["kept"]) & (w["start"] + w["length"] <= c["start"] + c["length"]))
    others = F.when(F.col("runs").isNull(), F.col("windows")).otherwise(F.filter("windows", lambda w: ~within(w)))
    windows = _repetitions(places.join(chunks, is_found(F.col("id"), F.col("version")), "left").select("id", "version", F.inline(others)))
    repeated = staging.stage(
        chunks.union(windows).groupBy("found_id", "found_version").agg(F.flatten(F.collect_list("runs")).alias("windows")), "repeated"
    )

    passages = _let(
        _lines(F.col("text")),
        lambda lines: F.transform("windows", lambda w: F.struct(w["hash"].alias("hash"), _passage(lines, w).alias("passage"))),
    )
    clashes = staging.stage(
        rows.join(repeated, is_found(F.col("id"), F.col("version")))
        .select(F.inline(passages))
        .distinct()
        .groupBy("hash")
        .count()
        .where("count > 1")
        .agg(F.collect_set("hash").alias("clashes")),
        "clashes",
    )
    removed = F.flatten(
        F.transform(
            F.filter("windows", lambda w: (w["kept"] < w["length"]) & ~F.array_contains("clashes", w["hash"])),
            lambda w: F.sequence(w["start"] + w["kept"], w["start"] + w["length"] - 1),
        )
    )
    repeated = repeated.crossJoin(F.broadcast(clashes)).select("found_id", "found_version", removed.alias("numbers")).where(F.size("numbers") > 0)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"), "text")
    joined = whole.join(repeated, is_found(F.col("id"), F.xxhash64("text")), "left")

    def left(lines: Column) -> Column:
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "numbers"), lambda i: F.get(lines, i))

    cut = joined.withColumn(
        "cut",
        F.when(
            F.col("numbers").isNotNull(),
            _let(_let(_lines(F.col("text")), left), lambda lines: F.struct(F.array_join(lines, "\n").alias("text"), F.size(lines).alias("lines"))),
        ),
    )
    text = F.when(F.col("numbers").isNull(), F.col("row.text")).otherwise(F.col("cut.text"))
    count = F.when(F.col("numbers").isNull(), 0).otherwise(F.size(_lines(F.col("text"))) - F.col("cut.lines"))
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "removed_lines"]
    return cut.select(*columns, count.cast("long").alias("removed_lines"))
