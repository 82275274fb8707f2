"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Equal lines are first counted as one. Lines that agree in a band of minhashes over character
shingles form a tile. A tile compares its lines by exact Jaccard similarity and returns only
links that join two groups, always fewer than it has lines. Connected components of the links
keep a single line each: the first one of the smallest doc_id.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.graph import IdFilter, connected_components, read_table, stored
from tablelab.llm.groups import joined, sorted_groups
from tablelab.llm.scan import distinct, mix, signed, slices

SHINGLE = 5
# At a similarity of 0.8, ten bands of five minhashes propose a pair with a probability of 0.98 or more.
BANDS, ROWS_PER_BAND = 10, 5
# A tile of more lines or characters than this is cut into parts.
PART_LINES, PART_CHARS = 2048, 1 << 20
# Small tiles are compared together until they hold this many lines or bytes.
CHUNK_LINES, CHUNK_BYTES = 256, 1 << 20
EMPTY = np.uint32(0xFFFFFFFF)


def line_hashes(lines: list[str]) -> np.ndarray:
    """A 128-bit hash of each line, as two signed longs."""
    digests = b"".join([hashlib.blake2b(x.encode(), digest_size=16).digest() for x in lines])
    return np.frombuffer(digests, dtype=np.int64).reshape(-1, 2)


def shingles(text: str) -> np.ndarray:
    """A hash of each ``SHINGLE`` consecutive characters, A-Z read as a-z; the text is not empty."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    codes += ((codes >= 65) & (codes <= 90)) * np.uint64(32)
    out = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for step, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F), (1, 0xE7037ED1A0B428DB)):
        out = out[:-step] * np.uint64(factor) + (out[step:] ^ (out[step:] >> np.uint64(31)))
    return mix(out)


def shingles_of_lines(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all lines, each of at least ``SHINGLE`` characters, and the number of each one's line."""
    lengths = np.array([len(x) for x in lines])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    counts = lengths - SHINGLE + 1
    owner = np.repeat(np.arange(len(lines)), counts)
    place = np.arange(len(owner)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    return shingles("".join(lines))[place], owner


def band_keys(lines: list[str]) -> np.ndarray:
    """Band keys of lines of at least ``SHINGLE`` characters, one row for each.

    One hash per shingle serves all minhashes: it picks one of them and competes there.
    A minhash without a shingle borrows from the next one that has any.
    """
    slots = BANDS * ROWS_PER_BAND
    hashes, owner = shingles_of_lines(lines)
    slot = ((hashes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
    lows = np.full(len(lines) * slots, EMPTY)
    np.minimum.at(lows, owner * slots + slot, hashes.astype(np.uint32))
    lows = lows.reshape(-1, slots)
    for k in [*range(slots - 1, -1, -1)] * 2:
        lows[:, k] = np.where(lows[:, k] == EMPTY, lows[:, (k + 1) % slots] * np.uint32(0x85EBCA6B), lows[:, k])
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(lines), axis=0)
    for k in range(ROWS_PER_BAND):
        keys = mix(keys ^ lows[:, k::ROWS_PER_BAND].astype(np.uint64))
    return signed(keys)


def line_profiles(docs: DataFrame) -> DataFrame:
    """Distinct non-blank lines of each document: hash, number of copies, length, band keys (null for short lines)."""
    names = ["h1", "h2", "doc_id", "copies", "length", *(f"k{k}" for k in range(BANDS))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 18):
            lines, owners, copies = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = Counter(x for x in text.split("\n") if x and not x.isspace())
                lines += own
                copies += own.values()
                owners += [doc_id] * len(own)
            if not lines:
                continue
            long = np.array([len(x) >= SHINGLE for x in lines])
            keys = np.zeros((len(lines), BANDS), dtype=np.int64)
            if long.any():
                keys[long] = band_keys([x for x in lines if len(x) >= SHINGLE])
            hashes = line_hashes(lines)
            yield pa.record_batch([pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(owners, pa.int64()), pa.array(copies, pa.int64()),
                                   pa.array([len(x) for x in lines], pa.int64()), *(pa.array(keys[:, k], mask=~long) for k in range(BANDS))], names=names)

    return docs.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def line_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The text of the given lines (line, h1, doc_id), fetched from a document that has them."""
    wanted = stored(lines.groupBy("doc_id").agg(F.collect_list("h1").alias("hashes"),
                                                F.collect_list("line").alias("lines")), "line-places")
    maybe, _ = IdFilter(wanted.select("doc_id")).split(docs, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            numbers, found = [], []
            for text, hashes, own in zip(*(batch.column(k).to_pylist() for k in range(1, 4)), strict=True):
                texts = [x for x in dict.fromkeys(text.split("\n")) if len(x) >= SHINGLE]
                line_of = dict(zip(hashes, own, strict=True))
                for x, h1 in zip(texts, line_hashes(texts)[:, 0].tolist(), strict=True):
                    if h1 in line_of:
                        numbers.append(line_of[h1])
                        found.append(x)
            yield pa.record_batch([pa.array(numbers, pa.int64()), pa.array(found, pa.string())], names=["line", "text"])

    # Different texts of one doc_id may each hold the line, which then only meets itself.
    holders = maybe.join(wanted, "doc_id").select("doc_id", "text", "hashes", "lines").dropDuplicates(["doc_id", "text"])
    return stored(holders.mapInArrow(run, "line long, text string"), "line-texts")


def joining_links(tiles: np.ndarray, lines: np.ndarray, roots: np.ndarray, sides: np.ndarray,
                  texts: list[str], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between similar lines of one tile that join two groups, as arrays of their ends.

    Lines of equal ``roots`` are in one group from the start. Of two lines that both have a
    ``sides`` of 0 or more, only those on different sides are compared.
    """
    hashes, owner = shingles_of_lines(texts)
    codes = np.unique(hashes, return_inverse=True)[1]
    width = int(codes.max()) + 1
    owner, codes = np.divmod(distinct(owner * width + codes), width)
    counts = np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    groups = np.unique(roots, return_inverse=True)[1]
    marked = np.zeros(width, dtype=bool)
    ends = np.searchsorted(tiles, tiles, side="right")
    for i, end in enumerate(ends):
        rest = slice(i + 1, end)
        apart = i + 1 + np.flatnonzero((groups[rest] != groups[i]) & ((sides[rest] != sides[i]) | (sides[i] < 0)))
        sizes = counts[apart]
        near = 100 * np.minimum(sizes, counts[i]) >= percent * np.maximum(sizes, counts[i])
        apart, sizes = apart[near], sizes[near]
        if not len(apart):
            continue
        own = codes[starts[i]:starts[i] + counts[i]]
        marked[own] = True
        begins = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) + np.repeat(starts[apart] - begins, sizes)
        common = np.add.reduceat(marked[codes[place]], begins, dtype=np.int64)
        marked[own] = False
        similar = apart[100 * common >= percent * (sizes + counts[i] - common)]
        if len(similar):
            met, first = np.unique(groups[similar], return_index=True)
            yield np.full(len(met), lines[i]), lines[similar[first]]
            groups[np.isin(groups, met)] = groups[i]


def tile_links(cells: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each cell; ``cells``: key, i, j, line, root, side."""
    keys = ["key", "i", "j"]

    def links(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = joined(held)
        tiles = np.repeat(np.arange(len(held)), [x.num_rows for x in held])
        line, root, side = (rows.column(k).to_numpy(zero_copy_only=False) for k in range(3, 6))
        found = list(joining_links(tiles, line, root, side, rows.column(6).to_pylist(), percent))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, size = [], 0, 0
        for tile in sorted_groups(batches, len(keys)):
            if held and (rows + tile.num_rows > CHUNK_LINES or size + tile.nbytes > CHUNK_BYTES):
                yield from links(held)
                held, rows, size = [], 0, 0
            held.append(tile)
            rows, size = rows + tile.num_rows, size + tile.nbytes
        if held:
            yield from links(held)

    rows = cells.join(texts, "line").select(*keys, "line", "root", "side", "text")
    return rows.repartition(*keys).sortWithinPartitions(*keys, "line").mapInArrow(run, "a long, b long")


def similar_lines(tiles: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Each line that is similar to another one of its tiles, with the root of its component.

    ``tiles``: key, pivot, parts, line. Each part of a large tile is compared in a task of its own,
    together with the tile's pivot, which mostly connects all there is. Only where that
    leaves lines apart do the parts then meet two by two.
    """
    side, every = F.expr("pmod(xxhash64(line), parts)"), F.expr("sequence(0L, parts - 1)")
    cells = tiles.select("key", F.explode(F.when(F.col("line") == F.col("pivot"), every).otherwise(F.array(side))).alias("i"),
                         F.lit(0).alias("j"), "line", F.col("line").alias("root"), F.lit(-1).alias("side"))
    links = stored(tile_links(cells, texts, percent), "line-links")
    roots = connected_components(links).toDF("line", "root")
    large = tiles.where("parts > 1")
    if large.isEmpty():
        return roots
    rooted = stored(large.join(roots, "line", "left").withColumn("root", F.coalesce("root", "line")), "line-large-tiles")
    apart = rooted.groupBy("key").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 < r1")
    pairs = (rooted.join(apart.select("key"), "key").withColumn("side", side)
             .withColumn("other", F.explode(every)).where("side != other")
             .select("key", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "line", "root", "side"))
    more = stored(tile_links(pairs, texts, percent), "line-links")
    return roots if more.isEmpty() else connected_components(links.union(more)).toDF("line", "root")


def repeated_lines(docs: DataFrame, percent: int) -> DataFrame:
    """Per document, its lines that occur more than once: hash, group, and whether the group's line stays here."""
    found = stored(line_profiles(docs), "lines")
    keys = [f"k{k}" for k in range(BANDS)]
    unique = stored(found.groupBy("h1", "h2")
                    .agg(F.min("doc_id").alias("doc_id"), F.sum("copies").alias("rows"),
                         F.min("length").alias("length"), *(F.min(k).alias(k) for k in keys))
                    .withColumn("line", F.monotonically_increasing_id()), "unique-lines")
    keyed = unique.where("k0 is not null").select(F.explode(F.array(*keys)).alias("key"), "line", "length")
    sizes = keyed.groupBy("key").agg(F.min("line").alias("pivot"), F.count("*").alias("size"), F.sum("length").alias("chars"),
                                     F.bit_xor(F.xxhash64("line")).alias("members")).where("size > 1")
    # Lines that share several keys would meet as often; one tile of the same lines is enough.
    parts = F.ceil(F.greatest(F.col("size") / PART_LINES, F.col("chars") / PART_CHARS)).alias("parts")
    pivots = sizes.groupBy("pivot", "size", "chars", "members").agg(F.min("key").alias("key")).select("key", "pivot", parts)
    tiles = stored(pivots.join(keyed.drop("length"), "key"), "line-tiles")
    texts = line_texts(docs, unique.join(tiles.select("line").distinct(), "line").select("line", "h1", "doc_id"))
    roots = similar_lines(tiles, texts, percent)
    grouped = (unique.select("h1", "h2", "line", "doc_id", "rows").join(roots, "line", "left")
               .where("rows > 1 or root is not null").withColumn("group", F.coalesce("root", "line")))
    grouped = stored(grouped, "line-groups")
    keeper = grouped.groupBy("group").agg(F.min("doc_id").alias("keeper"))
    judged = found.select("h1", "h2", "doc_id").join(grouped.join(keeper, "group").select("h1", "h2", "group", "keeper"), ["h1", "h2"])
    return judged.groupBy("doc_id").agg(F.collect_set(
        F.struct("h1", "group", (F.col("keeper") == F.col("doc_id")).alias("stays"))).alias("repeats"))


def kept_lines(text: str, repeats: list[dict]) -> list[str]:
    """The text's lines less those that repeat another line of the corpus."""
    lines, known = text.split("\n"), {x["h1"]: (x["group"], x["stays"]) for x in repeats}
    kept, done = [], set()
    for line, h1 in zip(lines, line_hashes(lines)[:, 0].tolist(), strict=True):
        group, stays = known.get(h1, (None, True))
        if stays and group not in done:
            kept.append(line)
        if group is not None:
            done.add(group)
    return kept


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one line kept of each group of equal or similar lines, plus n_lines and n_removed.

    ``docs`` needs an integer doc_id and text; all columns are returned as they are, except
    that ``text`` loses the removed lines; input columns named n_lines or n_removed are replaced.
    Lines end at a line feed. Lines of at least five characters are similar if the Jaccard
    similarity of their five-character shingles, A-Z read as a-z, is at least ``percent`` hundredths; shorter ones only if they are equal. Blank lines always stay.
    A null text stays null and has no lines, a row without doc_id is left as it is, and rows
    with the same doc_id count as one document.
    """
    docs = docs.drop("n_lines", "n_removed")
    columns = docs.columns
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    repeats = stored(repeated_lines(rows, percent).withColumnRenamed("doc_id", "__doc"), "repeated-lines")
    maybe, rest = IdFilter(repeats.select("__doc")).split(docs, "doc_id")
    marked = maybe.join(repeats, F.col("doc_id") == F.col("__doc"), "left").select(*columns, F.col("repeats").alias("__lines"))
    place, names = columns.index("text"), [*columns, "n_lines", "n_removed"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            texts, total, removed = [], [], []
            for text, found in zip(batch.column(place).to_pylist(), batch.column(len(columns)).to_pylist(), strict=True):
                count = 0 if text is None else text.count("\n") + 1
                kept = kept_lines(text, found) if text is not None and found else None
                texts.append(text if kept is None else "\n".join(kept))
                total.append(count)
                removed.append(0 if kept is None else count - len(kept))
            parts = [*batch.columns[:-1], pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            parts[place] = pa.array(texts, pa.string())
            yield pa.record_batch(parts, names=names)

    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType())])
    count = F.when(F.col("text").isNull(), 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)
    untouched = rest.withColumns({"n_lines": count.cast("long"), "n_removed": F.lit(0).cast("long")})
    return marked.mapInArrow(cut, schema).union(untouched)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the lines left to it when each line, or one like it, may occur once in the corpus."""
    return without_repeated_lines(read_table(spark, base_dir, "documents", "doc_id", "text"))
