"""Packing tokenised documents into as few fixed-length sequences as possible.

Tokenising is one pass over the texts. What is packed are lengths, and there are
no more different lengths than a sequence has places: their histogram is planned
on the driver whatever the number of documents, and the plan is joined back.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.texts import slices
from starloom.llm.tokens import UnitTable, byte_encoder, split_units, tokenizer_folder
from starloom.operators.staging import Scratch, Staging

SPECIAL = {"<|endoftext|>": 50256}


def fullest_bin(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The longest item with the combination of others that leaves the least slack.

    Bit s of ``sums`` says that some combination adds up to s. Items join from
    long to short, each length as often as it is there and fits; ``before``
    keeps the sums known before each addition, to walk back from the fullest.
    """
    first = max(counts)
    room = capacity - first
    mask = (1 << (room + 1)) - 1
    sums, before = 1, []
    for length in sorted(counts, reverse=True):
        spare = min(counts[length] - (length == first), room // length)
        times = 1
        while spare > 0:
            times = min(times, spare)
            more = (sums | sums << (length * times)) & mask
            if more != sums:
                before.append((length, times, sums))
                sums = more
            spare -= times
            times *= 2
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    chosen: dict[int, int] = defaultdict(int, {first: 1})
    for length, times, known in reversed(before):
        if not known >> total & 1:
            chosen[length] += times
            total -= length * times
    return dict(chosen)


def plan_bins(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns of lengths with the number of bins that repeat each, covering the histogram.

    A pattern is repeated until one of its lengths is too rare for it, so there
    are a few patterns per length, however many items there are.
    """
    left = {length: n for length, n in histogram.items() if n}
    plan = []
    while left:
        pattern = fullest_bin(left, capacity)
        times = min(left[length] // n for length, n in pattern.items())
        plan.append((times, pattern))
        for length, n in pattern.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def tokenised_pieces(docs: DataFrame, ranks: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of ``capacity``, the first of what is over: place, length and checksum."""
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(ranks, SPECIAL)
        table = UnitTable(lambda units: encode([" " + u for u in units]))
        end = end_id.to_bytes(4, "little")
        for batch in slices(batches, "text"):
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                first, *others = split_units(text) if text else [""]
                ids = b"".join([*encode([first]), *table.values(others), end])
                lead = (len(ids) - 4) % width + 4
                for piece, at in enumerate(range(lead - width, len(ids), width)):
                    part = ids[max(at, 0) : at + width]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(max(at, 0) // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    ranks: str = "byte_bpe_50k.tiktoken",
    folder: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens by minimum bin slack.

    Texts are tokenised by a byte-level BPE, followed by ``end_id``; longer ones
    are cut into pieces of ``capacity``, of which only the first may be shorter. Returns one row per piece: doc_id,
    piece (from 0), start (tokens of the document before it), length, ids_crc32
    (of its ids as little-endian unsigned 32-bit numbers), sequence_id and offset
    (its place there; a sequence has no gaps).

    Null and empty texts are documents of the end id alone. Rows that repeat an
    id are packed each. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    staging = Staging(Scratch(spark, name="pack").root)
    path = os.path.join(tokenizer_folder(folder), ranks)
    pieces = staging.stage(
        tokenised_pieces(docs, path, capacity, end_id).withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()),
        "pieces",
    )
    parts = staging.stage(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    histogram = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    runs, sequence = [], 0
    used: dict[int, int] = defaultdict(int)
    for times, pattern in plan_bins(histogram, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            runs.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += length * n
        sequence += times
    plan = spark.createDataFrame(runs, "run_length long, begin long, end long, each long, first_sequence long, first_offset long")

    # An item's rank among those of its length: its rank within its part after all earlier parts.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(F.col("length").alias("l"), F.col("part").alias("p"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    here = Window.partitionBy("length", "part").orderBy("row")
    ranked = (
        pieces.withColumn("here", F.row_number().over(here) - 1)
        .join(before, (F.col("length") == F.col("l")) & (F.col("part") == F.col("p")))
        .withColumn("rank", F.col("before") + F.col("here"))
    )
    # The plan has a few rows per length, and lengths end at the capacity: it is small at any scale.
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("begin")) & (F.col("rank") < F.col("end")))
    nth = F.col("rank") - F.col("begin")
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )
