"""Token ids of a corpus as Parquet files that can be read in part.

Each document is one row: its ids are a list column, dictionary-encoded, and the
columns that say where it is (doc_id, place, number of ids) are delta-encoded.
Row groups and pages are small and carry minima and maxima, so a reader that asks
for a range of documents, or for their sizes alone, opens only the pages it needs.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.id_ranges import id_ranges
from starloom.llm.texts import slices
from starloom.llm.tokens import byte_encoder, tokenizer_folder

SPECIAL = {"<|endoftext|>": 50256}

#: How the files are laid out. Version 2 pages allow delta encoding where a column has no dictionary.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_ids(
    docs: DataFrame,
    path: str,
    ranks: str = "byte_bpe_50k.tiktoken",
    folder: str | None = None,
    end_id: int = 0,
    shards: int | None = None,
) -> None:
    """Encode every text and write the ids to a new folder, in ascending order of doc_id.

    Texts are encoded by a byte-level BPE, followed by ``end_id``; a null or empty
    text is the end id alone. Null ids come last; rows that share an id follow
    each other in the order of their token ids' bytes. An empty table gives files
    without rows. Other columns are ignored.

    Documents are encoded where they are read, and only their ids are shuffled to
    the ``shards`` ranges of doc_id (by default the session's number of shuffle
    partitions), each of which one task sorts and writes.
    """
    ranks_path = os.path.join(tokenizer_folder(folder), ranks)
    spark = docs.sparkSession
    ranges, _ = id_ranges(docs, shards or int(spark.conf.get("spark.sql.shuffle.partitions")))
    starts = [low for low, _ in ranges]

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(ranks_path, SPECIAL)
        end = end_id.to_bytes(4, "little")
        for batch in slices(batches, "text"):
            # Whole texts: looking up their words costs more, as most distinct words are rare.
            ids = [found + end for found in encode([text or "" for text in batch.column("text").to_pylist()])]
            keys = batch.column("doc_id").to_pylist()
            shard = [len(starts) if k is None else max(0, bisect.bisect_right(starts, k) - 1) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), batch.column("doc_id"), pa.array(ids, pa.binary())], ["shard", "doc_id", "ids"]
            )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids as lists, with the number of ids before them in the shard."""
        before = 0
        for batch in batches:
            ids = batch.column("ids")
            _, ends, data = ids.buffers()
            ends = np.frombuffer(ends, dtype=np.int32)[ids.offset : ids.offset + len(ids) + 1] // 4
            values = np.frombuffer(data, dtype="<i4")[ends[0] : ends[-1]] if len(ids) else np.zeros(0, "<i4")
            ends = ends - (ends[0] if len(ends) else 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("shard"),
                    batch.column("doc_id"),
                    pa.array(before + ends[:-1].astype(np.int64)),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                ["shard", "doc_id", "place", "n_tokens", "tokens"],
            )
            before += len(values)

    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", "text").mapInArrow(tokenise, f"shard int, doc_id {kind}, ids binary")
    placed = (
        encoded.repartitionById(len(starts) + 1, F.col("shard"))
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "ids")
        .mapInArrow(place, f"shard int, doc_id {kind}, place long, n_tokens long, tokens array<int>")
    )
    placed.write.options(**LAYOUT).mode("errorifexists").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start, n_tokens and tokens.

    ``start`` counts the ids of all documents before. Spark reads only what is
    asked for: without ``tokens`` no page of ids is opened, and a filter on doc_id
    skips row groups and pages by their minima and maxima.
    """
    files = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # over one row per shard
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    bases = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "shard").select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "tokens")


def token_checksums(documents: DataFrame) -> DataFrame:
    """Replace the column ``tokens`` by ids_crc32, the checksum of the ids as little-endian 32-bit numbers."""
    others = [c for c in documents.columns if c != "tokens"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(batch.schema.get_field_index("tokens"))
            ends = tokens.offsets.to_numpy()
            values = memoryview(tokens.values.to_numpy(zero_copy_only=False).astype("<i4").tobytes())
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(sums, pa.int64())], [*others, "ids_crc32"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "tokens"), "ids_crc32 long"])
    return documents.select(*others, "tokens").mapInArrow(check, schema)
