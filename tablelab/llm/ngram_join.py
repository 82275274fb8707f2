"""Similarity join of documents on their word n-gram sets.

Documents whose sets have a Jaccard similarity at or above a threshold are linked,
and every document gets the smallest id that its links reach.

1. One scan gives each document the size and a 128-bit fingerprint of its set, and
   band keys from minhashes. Documents with equal sets are one from here on.
2. Sets that share a band key form a tile. There are as many bands as it takes for two
   sets right at the threshold to share none with a probability of at most 1e-7.
3. In each tile, all are first compared with one pivot. What that connects is done.
4. Tiles that still hold unconnected sets are cut into bands of similar size. Within
   a band, hashed bitmaps bound every overlap from above, and only pairs that can
   still reach the threshold go on to the exact intersection of the sorted sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.graph import IdFilter, connected_components, read_table, stored
from tablelab.llm.groups import sorted_groups
from tablelab.llm.scan import SPACED_LOWER, Words, distinct, grams, mix, signed, slices

ROWS_PER_BAND, MISSED = 4, 1e-7
TILE_ROWS = 1024


def gram_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each row's text; a shorter text is one n-gram."""
    words = Words(batch.column(1), SPACED_LOWER)
    hashes = words.hashes()
    for start, stop in zip(words.rows[:-1], words.rows[1:], strict=True):
        if stop == start:
            yield np.empty(0, dtype=np.uint64)
        else:
            yield distinct(grams(hashes[start:stop], min(size, stop - start)))


def band_multipliers(percent: int) -> np.ndarray:
    """Odd factors that scramble items for the minhashes, one row for each band."""
    bands = math.ceil(math.log(MISSED) / math.log(max(1 - (percent / 100) ** ROWS_PER_BAND, 1e-9)))
    factors = mix(np.arange(1, bands * ROWS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
    return factors.reshape(bands, ROWS_PER_BAND)


def band_keys(items: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One key for each band, equal for two sets if all minhashes of the band agree."""
    keys = np.arange(len(multipliers), dtype=np.uint64)
    for k in range(ROWS_PER_BAND):
        keys = mix(keys ^ np.array([(items * m).min() for m in multipliers[:, k]]))
    return keys


def profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size n, fingerprint (f1, f2) and band keys; none for an empty set."""
    multipliers = band_multipliers(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, prints, keys = [], [], []
            for items in gram_sets(batch, size):
                counts.append(len(items))
                scrambled = mix(items ^ np.uint64(0x5851F42D4C957F2D))
                prints.append((scrambled.sum(), mix(scrambled).sum()))
                keys.append(signed(band_keys(items, multipliers)) if len(items) else None)
            prints = signed(np.array(prints, dtype=np.uint64))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(prints[:, 0]),
                                   pa.array(prints[:, 1]), pa.array(keys, pa.list_(pa.int64()))],
                                  names=["doc_id", "n", "f1", "f2", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, f1 long, f2 long, keys array<long>")


def bitmap_width(n: int) -> int:
    """Bits of a set's bitmap: the power of two that leaves most of them empty."""
    return max(64, 1 << math.ceil(math.log2(4 * n)))


def bitmap(items: np.ndarray) -> bytes:
    """A bitmap with the bit of each item's hash set."""
    bits = np.zeros(bitmap_width(len(items)), dtype=bool)
    bits[(items % np.uint64(len(bits))).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def stored_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The sorted sets, as bytes, and bitmaps of the documents named in ``ids``."""
    maybe, _ = IdFilter(ids).split(docs.select("doc_id", "text"), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(gram_sets(batch, size))
            yield pa.record_batch([batch.column(0), pa.array([x.tobytes() for x in found], pa.binary()),
                                   pa.array([bitmap(x) if len(x) else b"" for x in found], pa.binary())],
                                  names=["doc_id", "items", "bits"])

    wanted = maybe.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stored(wanted.mapInArrow(run, "doc_id long, items binary, bits binary"), "gram-sets")


def sorted_items(stored_set: bytes) -> np.ndarray:
    """A sorted set as it was stored."""
    return np.frombuffer(stored_set, dtype=np.uint64)


def exact_links(pairs: DataFrame, sets: DataFrame, percent: int, read=sorted_items) -> DataFrame:
    """The pairs (a, b) whose sets' Jaccard similarity is at least ``percent`` hundredths.

    ``read`` gives the sorted set of what ``sets`` holds in its column items.
    """
    items = sets.select("doc_id", "items")
    both = pairs.join(items.toDF("a", "left"), "a").join(items.toDF("b", "right"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = read(left.as_buffer()), read(right.as_buffer())
                common = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    at = np.searchsorted(x, y)
                    common = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.filter(pa.array(keep, pa.bool_())).select([0, 1])

    return both.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def folded(rows: list[bytes], width: int) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, the wider ones folded to ``width`` bits."""
    out = np.zeros((len(rows), width // 64), dtype=np.uint64)
    for k, row in enumerate(rows):
        out[k] = np.bitwise_or.reduce(np.frombuffer(row, dtype=np.uint64).reshape(-1, width // 64), axis=0)
    return out


def tile_pairs(docs: np.ndarray, sizes: np.ndarray, roots: np.ndarray, home: np.ndarray,
               sides: np.ndarray, bits: list[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of one tile that are not yet connected and whose overlap can reach the threshold.

    A bit set in x only stands for at least one item that y lacks, so the overlap is
    at most |x| less the number of such bits, and at most |y| less those set in y only.
    """
    packed = folded(bits, min(8 * len(b) for b in bits))
    left = np.flatnonzero(sides == sides.min())
    for i in left:
        others = np.flatnonzero((sides != sides[i]) if sides.min() != sides.max() else (np.arange(len(docs)) > i))
        others = others[(roots[others] != roots[i]) & (home[others] | home[i])]
        x, y = packed[i], packed[others]
        most = np.minimum(sizes[i] - np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64),
                          sizes[others] - np.bitwise_count(y & ~x).sum(axis=1, dtype=np.int64))
        for j in others[100 * most >= percent * (sizes[i] + sizes[others] - most)]:
            yield min(docs[i], docs[j]), max(docs[i], docs[j])


def tiled_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of unconnected sets of one key that their bitmaps can't rule out.

    ``members``: key, doc_id, n, root, bits. Each set lies in its own size band and, as a
    guest, in the next; any two sets within the threshold's ratio of sizes meet in the
    band of the larger. A cell of more than ``TILE_ROWS`` rows is cut into parts, and each
    two parts meet in a task of their own.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / F.lit(math.log(100 / percent)) + 1e-9)
    cells = members.withColumn("band", band).withColumn("cell", F.explode(F.expr("array(band, band + 1)")))
    sized = cells.groupBy("key", "cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"),
                                             F.min("root").alias("r0"), F.max("root").alias("r1"))
    tiles = (cells.join(sized.where("r0 < r1").drop("r0", "r1"), ["key", "cell"])
             .withColumn("side", F.expr("cast(pmod(xxhash64(doc_id), parts) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("key", "cell", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"),
                     "doc_id", "n", "root", (F.col("band") == F.col("cell")).alias("home"), "side", "bits"))
    keys = ["key", "cell", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, len(keys)):
            docs, sizes, roots, home, sides = (tile.column(k).to_numpy(zero_copy_only=False) for k in range(4, 9))
            i, j = tile.column(2)[0].as_py(), tile.column(3)[0].as_py()
            if len(docs) < 2 or (i != j and sides.min() == sides.max()):
                continue
            pairs = list(tile_pairs(docs, sizes, roots, home, sides, tile.column(9).to_pylist(), percent))
            if pairs:
                a, b = zip(*pairs, strict=True)
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (tiles.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "a long, b long").distinct())


def unfinished_tiles(tiles: DataFrame, roots: DataFrame) -> DataFrame:
    """The tiles (key, rows, doc_id, ...) of three or more whose members are not all connected, with each member's root."""
    rooted = (tiles.where("rows > 2").join(roots, "doc_id", "left")
              .withColumn("root", F.coalesce("root", "doc_id")))
    unfinished = rooted.groupBy("key").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 < r1")
    return rooted.join(unfinished.select("key"), "key")


def ngram_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word ``size``-gram sets are alike.

    ``docs`` needs doc_id and text; other columns are ignored. Words are separated by
    ASCII white space, A-Z counts as a-z, and a text with fewer than ``size`` words is one
    n-gram. Returns doc_id, n_shingles (size of the set) and component_id, the smallest
    doc_id reached by links of at least ``percent`` hundredths of Jaccard similarity.
    A null, empty or blank text has an empty set and links with nothing. A row repeated in
    the input is repeated in the result; a row without doc_id has a null component_id.
    """
    docs = docs.select("doc_id", "text")
    found = stored(profiles(docs, size, percent), "gram-profiles")
    same = ["n", "f1", "f2"]
    unique = stored(found.where("n > 0 and doc_id is not null").groupBy(*same)
                    .agg(F.min("doc_id").alias("doc_id"), F.min("keys").alias("keys")), "gram-unique")
    keyed = unique.select(F.explode("keys").alias("key"), "doc_id", "n")
    shared = stored(keyed.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("rows"))
                    .where("rows > 1").join(keyed, "key"), "gram-tiles")
    sets = stored_sets(docs, shared.select("doc_id").distinct(), size)

    stars = (shared.where("doc_id != pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
             .distinct())
    links = stored(exact_links(stars, sets, percent), "gram-links")
    roots = connected_components(links).toDF("doc_id", "root")
    members = (unfinished_tiles(shared, roots).select("key", "doc_id", "n", "root")
               .join(sets.select("doc_id", "bits"), "doc_id"))
    more = exact_links(tiled_candidates(members, percent), sets, percent)
    roots = connected_components(links.union(more)).toDF("doc_id", "root")

    groups = (unique.drop("keys").join(roots, "doc_id", "left")
              .select(*same, F.coalesce("root", "doc_id").alias("root")))
    return (found.drop("keys").join(groups, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents linked at 0.9 on sets of three-word shingles, with their component."""
    return ngram_components(read_table(spark, base_dir, "documents", "doc_id", "text"), size=3, percent=90)


def keep_one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` less all but the smallest doc_id of each near-duplicate group.

    Rows without a doc_id stay, since nothing tells which group they are in.
    """
    groups = ngram_components(docs, size, percent)
    extra = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
