"""Token counts and ids by looking up whole units between single spaces.

Byte-level and piece BPE never merge across a space between two words: the space
belongs to the word after it. So a text's tokens are those of its units, and
units repeat. For counting, a broadcast table holds the frequent ones; each Python
worker keeps the others that it meets in a cache of bounded size.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.texts import slices

#: A space between two characters that aren't white space.
_GAP = re.compile(r"(?<=\S) (?=\S)")
_RUN = re.compile(r"\s\s")

CACHED_UNITS = 400_000
FREQUENT_UNITS = 1 << 16
#: Units that each task hands on when the frequent ones are looked for.
TASK_UNITS = 1 << 14


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of vocabulary files: the argument, or the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


class UnitTable:
    """Encodes texts unit by unit through a shared table and a worker's own cache.

    ``encode`` maps a list of units to their values.
    """

    def __init__(self, encode: Callable[[list[str]], list], frequent: dict | None = None):
        self.encode = encode
        self.frequent = frequent or {}
        self.known: dict = dict(self.frequent)

    def values(self, units: list[str]) -> list:
        """The value of each unit."""
        found = list(map(self.known.get, units))
        if None in found:
            new = list({u for u, v in zip(units, found) if v is None})
            if len(self.known) + len(new) > CACHED_UNITS + len(self.frequent):
                self.known = dict(self.frequent)
            fresh = dict(zip(new, self.encode(new)))
            if len(new) <= CACHED_UNITS:
                self.known.update(fresh)
            found = [fresh[u] if v is None else v for u, v in zip(units, found)]
        return found


def split_units(text: str) -> list[str]:
    """The units of a text: cut at single spaces between characters that aren't white space."""
    if _RUN.search(text) or text[:1].isspace() or text[-1:].isspace():
        return _GAP.split(text)
    return text.split(" ")


def frequent_units(docs: DataFrame, units: int = FREQUENT_UNITS) -> list[str]:
    """About the most frequent units of all documents, ``units`` of them at most.

    Every task counts its own units in a table of bounded size and hands on the
    most frequent ones. They only decide what the shared table holds, never a
    result, so the rare units that a task forgets do no harm. Units over 64
    characters are left to the workers' caches.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(split_units(text) if text else ())
            if len(counts) > CACHED_UNITS:
                counts = Counter(dict(counts.most_common(FREQUENT_UNITS)))
        top = [(u, n) for u, n in counts.most_common(TASK_UNITS) if n > 1 and len(u) <= 64]
        yield pa.RecordBatch.from_arrays([pa.array([u for u, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["unit", "n"])

    counted = docs.select("text").mapInArrow(tally, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    return [r.unit for r in counted.orderBy(F.desc("n"), "unit").limit(units).collect()]


def count_tokens(docs: DataFrame, model: str = "piece_bpe_32k.model", folder: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every text by a sentencepiece model, without begin or end tokens.

    Returns one row per document: doc_id, n_bytes (UTF-8), n_tokens and
    over_limit (more than ``limit`` tokens). Null and empty texts have no bytes
    and no tokens. Ids may be null or repeat. An empty table gives no rows. Other
    columns are ignored.
    """
    import sentencepiece

    path = os.path.join(tokenizer_folder(folder), model)

    def encoder():
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda units: [len(ids) for ids in processor.encode(units, num_threads=1)]

    common = frequent_units(docs)
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(common, encoder()(common))) if common else {})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = UnitTable(encoder(), shared.value)
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = [sum(table.values(split_units(t))) if t else 0 for t in texts]
            sizes = [len(t.encode("utf-8")) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    counted = docs.select("doc_id", "text").mapInArrow(count, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def byte_encoder(ranks: str, special: dict[str, int]) -> Callable[[list[str]], list[bytes]]:
    """Ids of a byte-level BPE as little-endian 32-bit numbers, with special strings as their own ids."""
    import base64

    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=merges, special_tokens=special)

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(encoding.encode(t, allowed_special="all"), dtype="<u4").tobytes() for t in texts]

    return encode
