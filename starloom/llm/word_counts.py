"""Counting words inside tasks, in tables of bounded size.

A word is a run of the characters that a word class keeps; everything else parts
words. Tasks add up their own counts before anything is shuffled, so a word in
every document costs a few rows per task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.texts import slices

#: Distinct words that a task holds before it hands its counts on.
HELD_WORDS = 300_000
SEGMENT_BYTES = 4 << 20


@dataclass(frozen=True)
class WordClass:
    """Words as runs of kept bytes in an encoding; A-Z count as a-z."""

    encoding: str
    kept: range

    def table(self) -> bytes:
        letters = {**{b: b + 32 for b in range(65, 91)}, **{b: b for b in [*range(97, 123), *self.kept]}}
        return bytes(letters.get(b, 32) for b in range(256))


#: Runs of A-Z, a-z and the code points from U+00C0 to U+00FF.
LATIN_WORDS = WordClass("latin-1", range(0xC0, 0x100))
#: Runs of A-Z, a-z and all code points beyond ASCII: in UTF-8 those are the bytes from 0x80.
UNICODE_WORDS = WordClass("utf-8", range(0x80, 0x100))


def segments(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text whose other bytes are spaces, some megabytes at a time."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + SEGMENT_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def count_words(docs: DataFrame, words: WordClass, keys: Sequence[str] = (), count_docs: bool = False) -> DataFrame:
    """Per value of ``keys`` and word: n, its occurrences, and docs, the rows that have it (0 unless asked for).

    The counts are partial: several rows may hold the same word, to be summed by
    the caller. A null text has no words.
    """
    keys = list(keys)
    table = words.table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}

        def emit() -> Iterator[pa.RecordBatch]:
            for key, (occurrences, rows) in held.items():
                found = list(occurrences)
                columns = [pa.repeat(pa.scalar(k, pa.string()), len(found)) for k in key]
                columns.append(pa.array([w.decode(words.encoding) for w in found], pa.string()))
                columns.append(pa.array(occurrences.values(), pa.int64()))
                columns.append(pa.array([rows[w] for w in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, [*keys, "word", "n", "docs"])
            held.clear()

        for batch in slices(batches, "text"):
            groups = zip(*(batch.column(k).to_pylist() for k in keys)) if keys else [()] * batch.num_rows
            for key, text in zip(groups, batch.column("text").to_pylist()):
                if not text:
                    continue
                occurrences, rows = held.setdefault(key, (Counter(), Counter()))
                seen: set[bytes] = set()
                for part in segments(text.encode(words.encoding, "replace").translate(table)):
                    occurrences.update(part)
                    if count_docs:
                        seen.update(part)
                rows.update(seen)
            if sum(len(occurrences) for occurrences, _ in held.values()) > HELD_WORDS:
                yield from emit()
        yield from emit()

    schema = ", ".join([*(f"{k} string" for k in keys), "word string, n long, docs long"])
    return docs.select(*keys, "text").mapInArrow(count, schema)
