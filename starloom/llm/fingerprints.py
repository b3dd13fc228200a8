"""Bottom-k sketches of word shingles as document fingerprints.

A sketch keeps the k smallest distinct shingle hashes. The sketch of two parts
together is the k smallest of both sketches, so parts can be sketched apart and
merged in any order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.id_ranges import id_ranges
from starloom.llm.texts import BATCH_BYTES, shingle_sets

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(shingles: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The k smallest of sorted distinct hashes."""
    return shingles[:k]


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of everything that either sketch has seen."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**64 / (float(a[k - 1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated Jaccard similarity of the shingle sets; exact while both fit a sketch, 1 for two empty ones."""
    both = merge(a, b, k)
    if not len(both):
        return 1.0
    shared = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(both, shared, assume_unique=True).sum() / len(both))


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, shared / distinct_shingles(a, k))


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u8").tobytes()).decode("ascii")


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), dtype="<u8")


def _sketches(texts: list[str], k: int) -> list[np.ndarray]:
    return [sketch(s, k).copy() for s in shingle_sets(pa.array(texts, pa.large_string()), SHINGLE_WORDS)]


def fingerprints(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """The fingerprint of every text, with the estimated number of its distinct shingles.

    Shingles are runs of five words, A-Z in lower case; a shorter text is one
    shingle, and a text without words (or null) has an empty fingerprint. Equal
    texts have equal fingerprints. Other columns are kept; columns named
    fingerprint or shingles_estimate are replaced.
    """

    @F.pandas_udf("fingerprint string, shingles_estimate double")
    def run(texts):
        import pandas as pd

        found = _sketches([t or "" for t in texts], k)
        return pd.DataFrame({"fingerprint": map(to_text, found), "shingles_estimate": [distinct_shingles(s, k) for s in found]})

    kept = [docs[c] for c in docs.columns if c not in ("fingerprint", "shingles_estimate")]
    return docs.select(*kept, run("text").alias("__sketch")).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("fingerprint", "shingles_estimate")], "__sketch.*"
    )


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_COLUMNS = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "next_estimate"]
_TYPES = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, next_estimate double"


def _compare(ids: list, texts: list[str], id_type: pa.DataType, k: int) -> pa.RecordBatch:
    """Rows for all texts but the last, each against the one after it."""
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    own, new = _sketches(texts, k), _sketches(changed, k)
    columns = [
        pa.array(ids[:-1], id_type),
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode("utf-8")).hexdigest() for t in changed], pa.string()),
        pa.array([to_text(s) for s in own[:-1]], pa.string()),
        pa.array([to_text(s) for s in new], pa.string()),
        pa.array([resemblance(a, b, k) for a, b in zip(own, new)], pa.float64()),
        pa.array([resemblance(a, b, k) for a, b in zip(own, own[1:])], pa.float64()),
        pa.array([distinct_shingles(s, k) for s in own[1:]], pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", *_COLUMNS])


def _in_order(id_type: pa.DataType, k: int):
    """Compare each text of a sorted partition with the next; the first one marked ``ahead`` only follows the last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text, ahead in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ahead"))):
                if ids is None:  # further copies of the one ahead
                    continue
                ids.append(i)
                texts.append(text)
                size += len(text)
                if ahead or (size > BATCH_BYTES // 2 and len(ids) > 1):
                    yield _compare(ids, texts, id_type, k)
                    ids, texts, size = (None if ahead else ids[-1:]), texts[-1:], len(text)

    return run


def compare_with_edits(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """How near each document's fingerprint is to that of an edited copy and of the next document.

    Documents follow each other by descending doc_id, null last, then text; the
    first follows the last. The edited copy has its last half replaced by the
    start of the next document. Returns one row per document: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next and
    next_estimate (distinct shingles of the next document).

    The order is cut into ranges of ids. Each range also gets the document that
    begins the next one, so a task can compare all of its own. Null counts as
    empty; two texts without words are alike. An only document follows itself. An
    empty table gives no rows. Other columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType
    ranges, nulls = id_ranges(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    lows, highs = [low for low, _ in ranges], [high for _, high in ranges]
    count = max(1, len(ranges) + nulls)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Ranges in reading order: from the highest ids down, null ids last.
    place, begins = F.lit(count - 1), F.lit(True)
    if ranges:
        values = lambda ends: F.array(*[F.lit(e) for e in ends]).cast(f"array<{kind.simpleString()}>")
        begun = F.size(F.filter(values(lows), lambda low: low <= F.col("doc_id")))
        place = F.when(F.col("doc_id").isNull(), count - 1).otherwise(len(ranges) - begun)
        begins = F.col("doc_id").isNull() | F.array_contains(values(highs), F.col("doc_id"))
    own = F.struct(place.cast("int").alias("range"), F.lit(False).alias("ahead"))
    before = F.struct(F.pmod(place - 1, F.lit(count)).cast("int").alias("range"), F.lit(True).alias("ahead"))
    dealt = texts.select("doc_id", "text", F.inline(F.when(begins, F.array(own, before)).otherwise(F.array(own))))
    return (
        dealt.repartitionById(count, F.col("range"))
        .sortWithinPartitions("ahead", F.desc_nulls_last("doc_id"), "text")
        .select("doc_id", "text", "ahead")
        .mapInArrow(_in_order(to_arrow_type(kind), k), f"doc_id {kind.simpleString()}, {_TYPES}")
    )
