"""Exact Jaccard self-join of documents on word n-grams, and its components.

Comparing all documents of similar size grows with the square of their number.
Here documents meet only in tiles. Sets with enough overlap differ in few
elements. If the elements are dealt to more parts than can differ, two such sets
agree on a whole part at least. A tile is a size band, a part and its content,
and holds the documents that agree on it. Each document goes to the tiles of its
fullest parts, which unrelated documents seldom share.

Within a tile, bitmaps come first. Each set has a bitmap in which every element
flips one bit; the bits in which two bitmaps differ count at most the elements in
which the sets do, which bounds their overlap from above. Bitmaps grow with their
sets, so the bound is as sharp for long documents. Only pairs that pass are
compared element by element.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.texts import mix, shingle_sets, slices
from starloom.operators.lookups import likely_matches
from starloom.operators.staging import Scratch, Staging


SHORT_WORDS = 8  # 64-bit words of the bitmap that is compared first
PAIRS_PER_NODE = 16  # so many are compared at once in the tiles that hold several components
LEAST_LINKED = 0.1  # share of the pairs with one node of a tile that must be links for another turn


def size_band(size: int, percent: int) -> int:
    """Bands so wide that sets of enough overlap are in the same or in neighbouring ones."""
    return int(math.log(size) / -math.log(percent / 100) + 1e-9)


def parts_of_band(band: int, percent: int) -> int:
    """One part more than two sets can differ in elements, one of this band and one of this or the next.

    With |x & y| >= t |x | y|, the sets differ in (1 - t) / (1 + t) * (|x| + |y|) elements at most.
    """
    edges = [math.ceil((100 / percent) ** (band + k)) + 1 for k in (1, 2)]
    return int((100 - percent) * sum(edges) / (100 + percent)) + 1


def tile_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The tiles of a set: for its band with the next and with the previous one, hashes of its fullest parts.

    Elements are dealt to half as many parts again as are needed. Similar sets then
    agree on so many parts that both keep one of those, if each keeps the fullest
    ones. Empty parts, on which unrelated sets agree as well, are left out that way.
    """
    keys = []
    band = size_band(len(shingles), percent)
    for tile in (band, band - 1):
        if tile < 0:
            continue
        needed = parts_of_band(tile, percent)
        parts = needed + needed // 2
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # ascending, as the shingles are
        edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
        np.cumsum(mix(shingles), out=sums[1:])
        name = np.arange(parts, dtype=np.uint64) * np.uint64(1 << 20) + np.uint64(tile + 1)
        hashes = mix((sums[edges[1:]] - sums[edges[:-1]]) + mix(name))
        keys.append(hashes[np.lexsort((hashes, -np.diff(edges)))[:needed]])
    return np.concatenate(keys).view(np.int64)


def bitmap(shingles: np.ndarray, bits: int = 0) -> np.ndarray:
    """Each shingle flips one of ``bits``, by default 2 to 4 per shingle; their number is a power of two."""
    bits = bits or max(64, 1 << (2 * len(shingles)).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values), pa.int64()))


def _signatures(width: int, percent: int):
    """Size, content hash, bitmap and tiles of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, digests, short, bitmaps, tiles = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                short.append(bitmap(shingles, 64 * SHORT_WORDS))
                bitmaps.append(bitmap(shingles))
                tiles.append(tile_keys(shingles, percent) if len(shingles) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(short), _lists(bitmaps), _lists(tiles)],
                ["doc_id", "version", "n_shingles", "digest", "short", "bitmap", "tiles"],
            )

    return run


def _stars(tile: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each tile begins in arrays sorted by tile, and the first row of each entry's tile."""
    begins = np.concatenate(([True], tile[1:] != tile[:-1]))
    return begins, row[np.maximum.accumulate(np.where(begins, np.arange(len(tile)), 0))]


def _meet_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair rows that share a tile within a batch; only the first of them stands for the tile from then on.

    However many rows share a tile, each batch hands on one.
    """
    for batch in batches:
        lists = batch.column("tiles")
        tile = lists.flatten().to_numpy()
        if not len(tile):
            continue
        row = np.repeat(batch.column("row").to_numpy(), lists.value_lengths().to_numpy())
        order = np.lexsort((row, tile))
        tile, row = tile[order], row[order]
        begins, first = _stars(tile, row)
        others = ~begins
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate((tile[begins], tile[others]))),
                pa.array(np.concatenate((row[begins], first[others]))),
                pa.array(np.concatenate((np.full(int(begins.sum()), -1), row[others]))),
            ],
            ["tile", "a", "b"],
        )


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair the rows of each tile with its first, in batches sorted by tile."""
    last_tile, last_row = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        tile, a, b = (batch.column(c).to_numpy() for c in ("tile", "a", "b"))
        done = b >= 0
        found = [np.stack((tile[done], a[done], b[done]))]
        tile, row = np.concatenate((last_tile, tile[~done])), np.concatenate((last_row, a[~done]))
        if len(tile):
            begins, first = _stars(tile, row)
            found.append(np.stack((tile, first, row))[:, ~begins])
            last_tile, last_row = tile[-1:], first[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["tile", "a", "b"])


def _sets(width: int):
    """The sorted shingle hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), _lists(sets)], ["node", "shingles"])

    return run


def _room_for_overlap(percent: int) -> Column:
    """Whether the bits that differ leave room for the overlap asked for.

    The shared elements are half of (sizes - differing) at most, the union half of (sizes + differing) at least;
    their ratio reaches t if (1 - t) * sizes >= (1 + t) * differing.
    """

    def as_short_as(bits: Column, other: Column) -> Column:
        """Sizes in a tile differ by less than half, so one fold makes bitmaps equally long."""
        half = (F.size(bits) / 2).cast("int")
        folded = F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > F.size(other), folded).otherwise(bits)

    a, b = F.col("bitmap_a"), F.col("bitmap_b")
    bits = F.zip_with(as_short_as(a, b), as_short_as(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    first = F.lit(0)  # a short bitmap of fixed length settles most pairs in compiled code
    for word in range(SHORT_WORDS):
        first = first + F.bit_count(F.get("short_a", F.lit(word)).bitwiseXOR(F.get("short_b", F.lit(word))))
    # Each count stands once only: Spark would compute a repeated one ahead, for all pairs.
    room = (100 - percent) * (F.col("size_a") + F.col("size_b"))
    return (room >= (100 + percent) * first) & (room >= (100 + percent) * differing)


class _Join:
    """The tables of one run."""

    def __init__(self, docs: DataFrame, width: int, percent: int):
        self.staging = Staging(Scratch(docs.sparkSession, name="ngram-join").root)
        self.width, self.percent = width, percent
        self.texts = docs.select("doc_id", "text").withColumn("version", F.xxhash64("text"))
        kind = docs.schema["doc_id"].dataType.simpleString()
        signatures = self.texts.mapInArrow(
            _signatures(width, percent),
            f"doc_id {kind}, version long, n_shingles long, digest binary, short array<long>, bitmap array<long>, tiles array<long>",
        )
        self.rows = self.staging.stage(signatures.withColumn("row", F.monotonically_increasing_id()), "signatures")
        # Texts with equal sets are one node, named by its first row.
        first = self.rows.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"))
        self.members = self.staging.stage(self.rows.select("doc_id", "version", "n_shingles", "row", "digest").join(first, "digest", "left").drop("digest"), "nodes")

        self.met = self.staging.stage(self._met(), "met")

    def _met(self) -> DataFrame:
        """Each tile with two nodes or more: pairs of its nodes that connect them all."""
        local = self.rows.select("row", "tiles").mapInArrow(_meet_locally, "tile long, a long, b long")
        # Pairs that are done go anywhere, so that a tile of many rows is no hot key.
        place = F.when(F.col("b") < 0, F.col("tile")).otherwise(F.xxhash64("b"))
        met = local.repartition(place).sortWithinPartitions("tile").mapInArrow(_meet, "tile long, a long, b long")
        node = self.members.select("row", "node")
        return (
            met.join(node.toDF("a", "node_a"), "a")
            .join(node.toDF("b", "node_b"), "b")
            .where("node_a <> node_b")
            .select("tile", F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        )

    def first_pairs(self) -> DataFrame:
        return self.met.select("a", "b").distinct()

    def bounds(self, side: str, rows: DataFrame | None = None) -> DataFrame:
        rows = self.rows if rows is None else rows
        return rows.select(F.col("row").alias(side), F.col("short").alias(f"short_{side}"), F.col("bitmap").alias(f"bitmap_{side}"), F.col("n_shingles").alias(f"size_{side}"))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs of nodes that are similar, by bitmap and then by their sorted arrays.

        Most documents are in no pair; their bitmaps and texts stay where they are.
        """
        paired = self.staging.stage(pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct(), "paired")
        rows = likely_matches(self.rows, paired, ["row"])
        close = self.staging.stage(
            pairs.join(self.bounds("a", rows), "a").join(self.bounds("b", rows), "b").where(_room_for_overlap(self.percent)).select("a", "b"), "close"
        )
        wanted = close.select(F.col("a").alias("row")).union(close.select("b")).distinct().join(self.rows, "row")
        wanted = self.staging.stage(wanted.select(F.col("row").alias("node"), "doc_id", "version"), "wanted")
        texts = likely_matches(self.texts, wanted, ["doc_id", "version"])
        wanted = wanted.withColumnsRenamed({"doc_id": "id", "version": "v"})
        texts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("v"))).dropDuplicates(["node"])
        sets = self.staging.stage(texts.select("node", "text").mapInArrow(_sets(self.width), "node long, shingles array<long>"), "sets")
        shared = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - shared
        return self.staging.stage(
            close.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").where(100 * shared >= self.percent * union).select("a", "b"),
            "links",
        )

    def split_tiles(self, components: DataFrame) -> DataFrame:
        """The nodes of the tiles that hold several components so far, and may hide links between them."""
        nodes = self.met.select("tile", F.col("a").alias("node")).union(self.met.select("tile", "b")).distinct()
        labelled = nodes.join(components, "node", "left").select("tile", "node", F.coalesce("component", "node").alias("component"))
        split = (
            labelled.groupBy("tile")
            .agg(
                F.count("*").alias("n"),
                F.min("component").alias("x"),
                F.max("component").alias("y"),
                F.bit_xor(F.xxhash64("node")).alias("set_hash"),
                F.bit_xor(F.xxhash64("node", F.lit(1))).alias("other_hash"),
            )
            .where("n > 2 and x < y")
            # Near copies share many tiles; those that hold the same nodes are compared once.
            .groupBy("n", "set_hash", "other_hash")
            .agg(F.min("tile").alias("tile"))
        )
        return self.staging.stage(labelled.join(split, "tile", "left_semi").select("tile", "node", "component"), "split-tiles")

    def star_pairs(self, split: DataFrame, turn: int) -> DataFrame:
        """One node of each tile, another one each turn, with the tile's nodes of other components."""
        pivot = F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn))).alias("pivot")
        stars = split.join(split.groupBy("tile").agg(pivot), "tile").where("component <> pivot.component")
        return stars.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()

    def missed_pairs(self, split: DataFrame) -> DataFrame:
        """Pairs that share a tile, are in different components so far and may be similar.

        A pair is compared in the first tile that it shares only.
        """
        tiles = split.groupBy("node").agg(F.collect_list("tile").alias("tiles"))
        nodes = split.join(tiles, "node").select("tile", "node", "component", "tiles")
        a = nodes.toDF("tile", "a", "component_a", "tiles_a").join(self.bounds("a"), "a")
        b = nodes.toDF("tile", "b", "component_b", "tiles_b").join(self.bounds("b"), "b")
        is_first = F.array_min(F.array_intersect("tiles_a", "tiles_b")) == a["tile"]
        pairs = a.join(b, (a["tile"] == b["tile"]) & (F.col("component_a") < F.col("component_b")) & _room_for_overlap(self.percent) & is_first)
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _is_crowded(split: DataFrame) -> bool:
    """Whether tiles hold many more pairs of nodes from different components than nodes."""
    sizes = split.groupBy("tile", "component").agg(F.count("*").cast("double").alias("n"))
    tiles = sizes.groupBy("tile").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
    return bool(tiles.agg(F.sum((F.col("n") * F.col("n") - F.col("within")) / 2) > PAIRS_PER_NODE * F.sum("n")).first()[0])


def _links(run: _Join) -> DataFrame:
    """Links that connect all similar nodes.

    Comparing all pairs of a tile grows with the square of its nodes. So a tile's
    nodes are first compared with one of them, then those still apart with another
    one, as long as that links many. Only what this leaves apart is compared in pairs.
    """
    compared = run.staging.stage(run.first_pairs(), "pairs")
    links = run.verified(compared)
    split = run.split_tiles(connected_components(links, run.staging))
    turn = 0
    while _is_crowded(split):
        turn += 1
        stars = run.staging.stage(run.star_pairs(split, turn).join(compared, ["a", "b"], "left_anti"), "stars")
        found = run.verified(stars)
        compared, links = compared.union(stars), links.union(found)
        n_found = found.count()
        if n_found:
            split = run.split_tiles(connected_components(links, run.staging))
        if LEAST_LINKED * stars.count() >= n_found:
            break
    missed = run.missed_pairs(split).join(compared, ["a", "b"], "left_anti")
    return links.union(run.verified(run.staging.stage(missed, "missed")))


def _labelled(run: _Join) -> DataFrame:
    """All rows with the first row of their component."""
    links = _links(run)
    labels = connected_components(links, run.staging)

    labelled = run.members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node", "row"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    return labelled.join(labelled.groupBy("component").agg(F.min(order).alias("first")), "component")


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents linked by n-gram sets with a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A document's set holds its distinct runs of ``width`` words, or its
    whole word sequence if it has fewer. Returns one row per document: doc_id,
    n_shingles, component_id (the smallest doc_id that links reach, its own
    included) and first_in_component (set for one row of each component).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Equal texts are linked. A null id never names a component that has another.
    An empty table gives no rows. Other columns are ignored.
    """
    return _labelled(_Join(docs, width, percent)).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("first_in_component"),
    )


def distinct_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest doc_id stays.

    Groups are those of ``similar_documents``. Texts without words stay. Rows
    that repeat both id and text are one document and stay or go together.
    """
    first = _labelled(_Join(docs, width, percent)).where("row = first.row")
    kept = first.select(F.col("doc_id").alias("kept_id"), F.col("version").alias("kept_version")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", F.xxhash64("text").alias("version"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("version") == F.col("kept_version"))
    return rows.join(kept, same, "left_semi").select("row.*")
