"""Removal of long word sequences that an earlier document already has.

Windows of consecutive words are grouped by their minimiser, the smallest hash among the
short n-grams in them. Neighbouring windows mostly share it and travel to its bucket as one
string of words, where all windows are cut out and sorted, so that equal ones meet.
Only strings whose minimiser occurs in two documents or more travel at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.graph import IdFilter, read_table, stored
from tablelab.llm.groups import sorted_groups
from tablelab.llm.scan import SPACED, Words, grams, signed, slices

MINIMISER_WORDS = 10
BUCKET_ROWS = 8192


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def super_kmers(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: its hash, the row, the first window and their number."""
    words, size = Words(column, SPACED), min(MINIMISER_WORDS, window)
    hashes = words.hashes()
    if len(hashes) < window:
        return (np.empty(0, np.int64),) * 4
    least = sliding_min(grams(hashes, size), window - size + 1)
    row = np.repeat(np.arange(len(column)), np.diff(words.rows))[:len(least)]
    inside = np.arange(len(least)) + window <= words.rows[row + 1]
    least, row, at = least[inside], row[inside], np.flatnonzero(inside)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return (signed(least[first]), row[first], at[first] - words.rows[row[first]],
            np.diff(np.append(first, len(at))))


def repeated_windows(rows: list[tuple[int, int, int, bytes]], window: int) -> Iterator[tuple[int, int, bytes, bool]]:
    """(row, start, words, whether an earlier document has it) of every window of a bucket.

    ``rows`` holds doc_id, any label, number of the first word, and the words.
    """
    found = []
    for number, (doc_id, _, first, packed) in enumerate(rows):
        words = packed.split(b" ")
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        begins = [0, *ends]
        found += [(packed[begins[k]:ends[k + window - 1] - 1], doc_id, number, first + k)
                  for k in range(len(words) - window + 1)]
    found.sort()
    for words, same in groupby(found, key=lambda x: x[0]):
        earliest = None
        for _, doc_id, number, start in same:
            earliest = doc_id if earliest is None else earliest
            yield number, start, words, doc_id > earliest


def repeat_spans(docs: DataFrame, window: int, bucket_rows: int) -> DataFrame:
    """Spans of words, per document and text, in windows that a smaller doc_id has too."""

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, rows, _, _ = super_kmers(batch.column(1), window)
            pairs = np.unique(np.stack([rows, keys]), axis=1)
            yield pa.record_batch([pa.array(pairs[1]), *(batch.column(k).take(pa.array(pairs[0])) for k in (0, 2))],
                                  names=["key", "doc_id", "print"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [dict(zip(k, p, strict=True)) for k, p in zip(batch.column(3).to_pylist(),
                                                                 batch.column(4).to_pylist(), strict=True)]
            texts, split_row, out = batch.column(1), -1, []
            ids, prints = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for key, row, first, count in zip(*(x.tolist() for x in super_kmers(texts, window)), strict=True):
                if key in parts[row]:
                    if row != split_row:
                        words, split_row = texts[row].as_py().encode().split(), row
                    out.append((key, ids[row] % parts[row][key], ids[row], prints[row], parts[row][key], first,
                                b" ".join(words[first:first + count + window - 1])))
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)],
                                      names=["key", "part", "doc_id", "print", "parts", "first", "words"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in sorted_groups(batches, 2):
            ids, prints, parts, first, words = (bucket.column(k).to_pylist() for k in range(2, 7))
            rows, out, seen = [], [], {}
            for row in zip(ids, prints, first, words, strict=True):
                # The same string of a later document is covered as a whole.
                if seen.setdefault(row[3], row[0]) < row[0]:
                    out.append((row[0], row[1], row[2], row[2] + row[3].count(b" ") + 1, None))
                else:
                    rows.append(row)
            for number, start, text, repeated in repeated_windows(rows, window):
                if repeated or parts[0] > 1:
                    out.append((rows[number][0], rows[number][1], start, start + window,
                                None if repeated else hashlib.sha256(text).digest()))
            if out:
                columns = list(zip(*out, strict=True))
                yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                      names=["doc_id", "print", "start", "stop", "digest"])

    keyed = stored(docs.mapInArrow(minimisers, "key long, doc_id long, print long"), "minimisers")
    shared = (keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                       F.ceil(F.count("*") / bucket_rows).alias("parts"))
              .where("low < high").select("key", "parts"))
    wanted = stored(keyed.join(shared, "key").groupBy("doc_id", "print")
                    .agg(F.collect_list("key").alias("keys"), F.collect_list("parts").alias("parts")), "shared-keys")
    maybe, _ = IdFilter(wanted.select("doc_id")).split(docs, "doc_id")
    strings = (maybe.join(wanted, ["doc_id", "print"]).select("doc_id", "text", "print", "keys", "parts")
               .mapInArrow(packed, "key long, part long, doc_id long, print long, parts long, first long, words binary"))
    found = stored(strings.repartition("key", "part").sortWithinPartitions("key", "part", "doc_id")
                   .mapInArrow(compare, "doc_id long, print long, start long, stop long, digest binary"), "repeats")
    # Windows that are new within one part of a crowded bucket may still repeat one of another part.
    open_ = found.where("digest is not null")
    late = (open_.join(open_.groupBy("digest").agg(F.min("doc_id").alias("earliest")), "digest")
            .where("earliest < doc_id"))
    columns = ["doc_id", "print", "start", "stop"]
    return (found.where("digest is null").select(columns).union(late.select(columns))
            .groupBy("doc_id", "print").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))


def without_repeats(docs: DataFrame, window: int = 50, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Documents less the words in ``window`` consecutive ones that a smaller doc_id also has.

    ``docs`` needs an integer doc_id and text; other columns are ignored. Words are separated
    by ASCII white space. Returns per row doc_id, n_words, n_removed and text (the kept words,
    joined by one space). All windows are compared as they are in the input. A null text has
    no words; a row without doc_id keeps all; rows with the same doc_id don't affect each
    other. Buckets of more than ``bucket_rows`` strings are split over several tasks.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("print", F.xxhash64("text"))
    spans = stored(repeat_spans(docs.where("doc_id is not null and text is not null"), window, bucket_rows), "spans")
    maybe, rest = IdFilter(spans.select("doc_id")).split(docs, "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (text or "").encode().split()
                kept, at = [], 0
                for span in sorted(spans or (), key=lambda s: s["start"]):
                    kept += words[at:span["start"]]
                    at = max(at, span["stop"])
                kept += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode())
            yield pa.record_batch([batch.column(0), pa.array(counts), pa.array(removed), pa.array(texts, pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "text"])

    marked = maybe.join(spans, ["doc_id", "print"], "left").select("doc_id", "text", "spans")
    untouched = rest.select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return marked.union(untouched).mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words lie in 50-word passages of earlier documents, and a digest of the rest."""
    kept = without_repeats(read_table(spark, base_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
