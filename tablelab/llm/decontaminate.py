"""Removal of benchmark passages from training documents.

Each shard of documents gets an index of its words, built only over stretches that
consist of benchmark words and are long enough to hold a phrase. Backward search finds
all benchmark phrases in it at once; their occurrences merge into spans of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablelab.llm.fm_index import FMIndex
from tablelab.llm.graph import read_table
from tablelab.llm.scan import ALPHANUMERIC_LOWER, Words, slices

SHARD_BYTES = 8 << 20
BLOCK_WORDS = 1 << 20


def phrases_of(items: list[tuple], size: int) -> SimpleNamespace | None:
    """Windows of ``size`` words of (item_id, text) pairs, as symbols of their vocabulary.

    An item of fewer words is one window; None if there are no words at all.
    """
    words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC_LOWER)
    vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
    windows, lengths, owners = [], [], []
    for (item_id, _), start, stop in zip(items, words.rows[:-1], words.rows[1:], strict=True):
        length = min(size, stop - start)
        for at in range(start, stop - length + 1) if length else ():
            windows.append(np.pad(symbols[at:at + length] + 2, (size - length, 0)))
            lengths.append(length)
            owners.append(item_id)
    if not windows:
        return None
    return SimpleNamespace(vocabulary=vocabulary, windows=np.array(windows), lengths=np.array(lengths), items=owners)


def benchmark_blocks(benchmark: DataFrame, size: int) -> Iterator[SimpleNamespace | None]:
    """The benchmark's phrases in blocks of about ``BLOCK_WORDS`` words, so that each fits in a task."""
    block, words = [], 0
    for item in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append(tuple(item))
        words += len(item["text"]) // 4 + 1
        if words >= BLOCK_WORDS:
            yield phrases_of(block, size)
            block, words = [], 0
    if block:
        yield phrases_of(block, size)


def occurrences(words: Words, hashes: np.ndarray, phrases: SimpleNamespace) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, number of its first word) of every occurrence in the rows of a shard."""
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[at] == hashes, at + 2, 0)
    cut = np.zeros(len(symbols) + 1, dtype=bool)
    cut[words.rows] = True
    known = symbols > 0
    begins = np.flatnonzero(known & (cut[:-1] | ~np.concatenate([[False], known[:-1]])))
    stops = np.flatnonzero(known & (cut[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    long = stops - begins >= phrases.lengths.min()
    begins, lengths = begins[long], (stops - begins)[long]
    if not len(begins):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Stretches follow each other with symbol 1 between them.
    ends = np.cumsum(lengths + 1)
    source = np.repeat(begins - ends + lengths + 1, lengths + 1) + np.arange(ends[-1])
    text = symbols[np.minimum(source, len(symbols) - 1)]
    text[ends - 1] = 1
    found, places = FMIndex(text).find(phrases.windows)
    return found, source[places]


def search_shard(batch: pa.RecordBatch, blocks: list) -> tuple[Words, np.ndarray, list[list]]:
    """The shard's words, whether each is covered by an occurrence, and the items found in each row."""
    words = Words(batch.column(1), ALPHANUMERIC_LOWER)
    hashes = words.hashes()
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    items: list[set] = [set() for _ in range(batch.num_rows)]
    for block in blocks if len(hashes) else ():
        phrases = block.value
        found, first = occurrences(words, hashes, phrases)
        np.add.at(change, first, 1)
        np.add.at(change, first + phrases.lengths[found], -1)
        rows = np.searchsorted(words.rows, first, side="right") - 1
        for row, phrase in set(zip(rows.tolist(), found.tolist(), strict=True)):
            items[row].add(phrases.items[phrase])
    return words, np.cumsum(change)[:-1] > 0, [sorted(x - {None}) for x in items]


def broadcast_blocks(docs: DataFrame, benchmark: DataFrame, size: int) -> list:
    """One broadcast for each block of phrases."""
    context = docs.sparkSession.sparkContext
    return [context.broadcast(block) for block in benchmark_blocks(benchmark, size) if block]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Where documents repeat ``size`` consecutive words of a benchmark item.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Words are letters, digits and non-ASCII characters, A-Z read as a-z. Returns
    per row of ``docs``: doc_id, n_words, spans (first word and the one past the last, apart
    and in order) and item_ids. A null or empty text has no words and no spans; an item
    without words is never found; an item without an id adds spans but no id.
    """
    blocks = broadcast_blocks(docs, benchmark, size)
    id_type = benchmark.schema["item_id"].dataType
    item_type = to_arrow_type(id_type)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SHARD_BYTES):
            words, hit, items = search_shard(batch, blocks)
            spans = []
            for a, b in zip(words.rows[:-1], words.rows[1:], strict=True):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]])))
                spans.append([{"start": x, "stop": y} for x, y in edges.reshape(-1, 2).tolist()])
            yield pa.record_batch([batch.column(0), pa.array(np.diff(words.rows)), pa.array(spans, spans_type),
                                   pa.array(items, pa.list_(item_type))],
                                  names=["doc_id", "n_words", "spans", "item_ids"])

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
              f"spans array<struct<start:long,stop:long>>, item_ids array<{id_type.simpleString()}>")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def without_words(words: Words, drop: np.ndarray, texts: pa.Array) -> pa.Array:
    """The texts less the marked words, each with what follows it up to the next word."""
    out = texts.to_pylist()
    for row in np.unique(np.searchsorted(words.rows, np.flatnonzero(drop), side="right") - 1):
        a, b = words.rows[row], words.rows[row + 1]
        base = words.offsets[row]
        cuts = np.append(words.starts[a:b], words.offsets[row + 1]) - base
        raw = out[row].encode()
        kept = [raw[:cuts[0]]] + [raw[x:y] for x, y, gone in zip(cuts[:-1], cuts[1:], drop[a:b], strict=True) if not gone]
        out[row] = b"".join(kept).decode()
    return pa.array(out, pa.string())


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` with the words of benchmark passages cut out of ``text``; all else is unchanged."""
    blocks = broadcast_blocks(docs, benchmark, size)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place, SHARD_BYTES):
            texts = batch.column(place)
            words, hit, _ = search_shard(pa.record_batch([texts, texts], names=["id", "text"]), blocks)
            if hit.any():
                batch = batch.set_column(place, "text", without_words(words, hit, texts))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words repeat ten consecutive words of a benchmark item, and of which."""
    hits = benchmark_hits(read_table(spark, base_dir, "documents", "doc_id", "text"),
                          read_table(spark, base_dir, "benchmark", "item_id", "text"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
