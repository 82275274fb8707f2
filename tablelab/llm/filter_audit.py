"""Audit of text filters: what each one removes alone, after others, and in every order.

One pass of a byte transducer measures each text: a table says, for the state (between words or
in one) and the kind of byte, what that byte starts or adds. Words go into a hash table whose
hits are verified byte by byte, which gives the number of distinct ones. The audit itself works
on the few combinations of failed filters, not on documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tablelab.llm.graph import read_table, stored
from tablelab.llm.scan import SPACE_BYTES, mix, slices, text_offsets

SPACE, CAPITAL, SYMBOL, CONTINUED, OTHER = range(5)
MARKS = b"#$%&*|"

KIND = np.full(256, OTHER, dtype=np.uint8)
KIND[list(SPACE_BYTES)] = SPACE
KIND[ord("A"):ord("Z") + 1] = CAPITAL
KIND[list(MARKS)] = SYMBOL
KIND[0x80:0xC0] = CONTINUED

# What a byte adds, by state (0 between words, 1 in a word) and kind. Two counters share a number:
# characters and capitals, words and symbols.
UPPER = 1 << 32
CHARACTERS_CAPITALS = np.array([1, 1 + UPPER, 1, 0, 1] * 2, dtype=np.int64)
WORDS_SYMBOLS = np.array([0, 1, 1 + UPPER, 1, 1, 0, 0, UPPER, 0, 0], dtype=np.int64)

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which of the spans are the entry of their word in the hash table; a row has its own words.

    ``data`` needs eight bytes of padding. All spans are inserted side by side with linear
    probing: equal words probe the same slots at the same time, so one of them becomes the entry.
    """
    loads = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    sizes = ends - starts
    first = loads[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
    keys = mix(first ^ mix(rows.astype(np.uint64) * _PRIME + sizes.astype(np.uint64)))
    more, at = np.flatnonzero(sizes > 8), 8
    while len(more):
        rest = sizes[more] - at
        keys[more] = mix(keys[more] * _PRIME ^ (loads[starts[more] + at] & _LOW_BYTES[np.minimum(rest, 8)]))
        more, at = more[rest > 8], at + 8
    slots = 1 << max(int(2 * len(starts)).bit_length(), 1)
    slot = (keys & np.uint64(slots - 1)).astype(np.int64)
    table = np.full(slots, -1, dtype=np.int64)
    waiting = np.arange(len(starts))
    while len(waiting):
        free = waiting[table[slot[waiting]] < 0]
        table[slot[free]] = free
        owner = table[slot[waiting]]
        same = (rows[owner] == rows[waiting]) & (sizes[owner] == sizes[waiting]) & (first[owner] == first[waiting])
        open_ones, at = np.flatnonzero(same & (sizes[waiting] > 8) & (owner != waiting)), 8
        while len(open_ones):
            mine, other = waiting[open_ones], owner[open_ones]
            rest = sizes[mine] - at
            equal = (loads[starts[mine] + at] ^ loads[starts[other] + at]) & _LOW_BYTES[np.minimum(rest, 8)] == 0
            same[open_ones[~equal]] = False
            open_ones, at = open_ones[equal & (rest > 8)], at + 8
        waiting = waiting[~same]
        slot[waiting] = (slot[waiting] + 1) & (slots - 1)
    entry = np.zeros(len(starts), dtype=bool)
    entry[table[table >= 0]] = True
    return entry


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Per row without nulls: its words, distinct words, capitals A-Z, characters and symbols."""
    offsets = text_offsets(column)
    low, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    offsets = offsets - low
    data = np.zeros(size + 8, dtype=np.uint8)
    if size:
        data[:size] = np.frombuffer(column.buffers()[2], dtype=np.uint8)[low:low + size]
    kinds = KIND[data[:size]]
    inside = kinds != SPACE
    state = np.zeros(size + 1, dtype=np.uint8)
    state[1:] = inside
    state[offsets] = 0
    step = state[:size] * np.uint8(5) + kinds
    sums = []
    for table in (CHARACTERS_CAPITALS, WORDS_SYMBOLS):
        total = np.zeros(size + 1, dtype=np.int64)
        np.cumsum(table[step], out=total[1:])
        sums.append(np.diff(total[offsets]))
    starts = np.flatnonzero(inside & (state[:size] == 0))
    closes = np.ones(size + 1, dtype=bool)
    closes[:size] = state[:size] == 0
    closes[:size] |= ~inside
    breaks = np.flatnonzero(closes)
    ends = breaks[np.searchsorted(breaks, starts, side="right")]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    entry = distinct_words(data, starts, ends, rows)
    return {"words": sums[1] % UPPER, "distinct_words": np.bincount(rows[entry], minlength=len(column)),
            "capitals": sums[0] // UPPER, "characters": sums[0] % UPPER, "symbols": sums[1] // UPPER}


def text_measures(docs: DataFrame, *kept: str) -> DataFrame:
    """doc_id, words, distinct_words, capitals, characters, symbols, a digest of each text and the ``kept`` columns.

    ``docs`` has an integer doc_id and text; columns not named are ignored. A null text counts as
    empty, and gives zeros. Repeated rows are measured each.
    """
    names = ["words", "distinct_words", "capitals", "characters", "symbols"]
    rows = docs.select(F.col("doc_id").cast("long"), "text", *kept)
    schema = StructType([StructField("doc_id", LongType()), *(StructField(n, LongType()) for n in names),
                         StructField("digest", BinaryType()), *rows.schema.fields[2:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1).fill_null("")
            found = measure(texts)
            digests = [hashlib.blake2b(text.as_buffer(), digest_size=16).digest() for text in texts]
            yield pa.record_batch([batch.column(0), *(pa.array(found[n].astype(np.int64)) for n in names),
                                   pa.array(digests, pa.binary()), *batch.columns[2:]], names=schema.names)

    return rows.mapInArrow(run, schema)


def failures(checks: dict[str, Column]) -> Column:
    """The names of the failed checks as one string, in the order given; an undecided check is passed."""
    return F.concat(*[F.when(failed, F.lit(name)).otherwise("") for name, failed in checks.items()])


def copies_marked(docs: DataFrame, name: str, counted: list[str]) -> DataFrame:
    """Numbers of rows by ``counted`` and failed, in which copies also fail the check ``name``.

    ``docs`` has doc_id, digest, failed and the counted columns. A copy has the digest of a row with
    a smaller doc_id. A row without a doc_id is no copy, and makes none. Only the first row of each
    digest is looked up, by digest and doc_id, so that a large group of copies never meets in one task.
    """
    firsts = docs.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    own = (docs.join(firsts, ["digest", "doc_id"], "left_semi").unionByName(docs.where("doc_id is null"))
           .groupBy(*counted, "failed").agg(F.count("*").alias("n")))
    copied = F.concat("failed", F.lit(name)).alias("failed")
    every = docs.groupBy(*counted, "failed").agg(F.count("*").alias("n")).select(*counted, copied, "n")
    return (every.unionByName(own.select(*counted, copied, (-F.col("n")).alias("n"))).unionByName(own)
            .groupBy(*counted, "failed").agg(F.sum("n").alias("n")))


def audit_orders(cells: DataFrame, filters: str, measures: dict[str, str]) -> DataFrame:
    """What each filter does at each step of every order of ``filters``, for each part.

    ``filters`` has one letter a filter. ``cells`` has part, failed (the letters of the filters that
    a group of documents fails), n (documents) and the columns that ``measures`` names, each the
    number of those documents that a removal would lose; the keys of ``measures`` name the results.
    Returns part, filter_order, step (from 1), kept after the step, removed by it, redundant (failing
    the step's filter, but removed before), unique_fails (failing no other filter), the measures, and
    shapley (removed by the filter, summed over all orders). Zero counts are returned too. The work
    grows with parts and combinations of filters, not with documents.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    rows = (cells.withColumn("filter_order", F.explode(orders))
            .withColumn("step", F.explode(F.array(*[F.lit(k + 1) for k in range(len(filters))])))
            .withColumns({"own": F.expr("substring(filter_order, step, 1)"), "earlier": F.expr("left(filter_order, step - 1)")}))
    fails, before = F.expr("contains(failed, own)"), F.expr("translate(failed, earlier, '') != failed")
    # A document that fails m filters is removed by each of them in one m-th of the orders.
    share = F.col("n") * (F.lit(factorial(len(filters))) / F.length("failed"))

    def total(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    n = F.col("n")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~before, n).alias("kept"), total(fails & ~before, n).alias("removed"),
        total(fails & before, n).alias("redundant"), total(F.col("failed") == F.col("own"), n).alias("unique_fails"),
        *[total(fails & ~before, F.col(column)).alias(name) for name, column in measures.items()],
        total(fails, share).alias("shapley"))


def filter_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How five usual text filters overlap in each language, over all their orders.

    A: under 100 words. B: fewer than 80% of the words are distinct. C: over 10% capitals.
    D: a mark of ``#$%&*|``. E: the text of a document with a smaller doc_id.
    """
    docs = read_table(spark, base_dir, "documents", "doc_id", "text", "lang")
    failed = failures({"A": F.col("words") < 100, "B": 100 * F.col("distinct_words") < 80 * F.col("words"),
                       "C": 100 * F.col("capitals") > 10 * F.col("characters"), "D": F.col("symbols") > 0})
    labels = (read_table(spark, base_dir, "labels", "doc_id", "quality", "toxic").where("doc_id is not null").groupBy("doc_id")
              .agg(F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic")))
    known = stored(text_measures(docs, "lang").select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"), "digest")
                   .join(labels, "doc_id", "left").fillna(False, ["good", "toxic"]), "text-measures")
    cells = copies_marked(known, "E", ["part", "good", "toxic"])
    lost = {"good_lost": "good", "toxic_lost": "toxic"}
    cells = (cells.groupBy("part", "failed")
             .agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in lost.values()]))
    return audit_orders(cells, "ABCDE", lost)
