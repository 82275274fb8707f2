"""Licence wording in texts, by templates with optional and replaceable regions.

A template becomes an automaton over words. Optional regions are steps that may be skipped, and
replaceable ones take any words, so a text is accepted exactly if all mandatory wording is there in
order. The automaton runs only from places where two words in a row could begin a template.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.graph import read_table
from tablelab.llm.license_templates import NAMES, TEMPLATES, Template
from tablelab.llm.scan import ALPHANUMERIC_LOWER, Words, slices

PARTS = re.compile(r"\[\[|\]\]|\{\{(\d+)-(\d+)\}\}|[0-9A-Za-z\x80-\U0010FFFF]+")
LOWER = {capital: capital + 32 for capital in range(ord("A"), ord("Z") + 1)}


class Automaton:
    """The steps of a template in order; bit k of a state says that step k may come next.

    A skip (from, to) allows step ``to`` wherever one of the steps ``from`` is allowed. ``numbers``
    gives each word of any template its number; 0 stands for all other words.
    """

    def __init__(self, template: Template, numbers: dict[str, int]):
        self.template, self.skips, opened, length, fixed = template, [], [], 0, []
        self.free = 0
        for part in PARTS.finditer(template.wording):
            if part[0] == "[[":
                opened.append(length)
            elif part[0] == "]]":
                self.skips.append((1 << opened.pop(), length))
            elif part[1]:
                least, most = int(part[1]), int(part[2])
                self.free |= ((1 << most) - 1) << length
                self.skips.append((((1 << most) - (1 << least)) << length, length + most))
                length += most
            else:
                fixed.append((numbers[part[0].translate(LOWER)], length))
                length += 1
        # A skip that ends where another one begins has to come before it.
        self.skips.sort(key=lambda skip: skip[1])
        self.takes = defaultdict(lambda: self.free)
        for word, step in fixed:
            self.takes[word] |= 1 << step
        self.done = 1 << length
        self.start = self.skip(1)

    def skip(self, state: int) -> int:
        for source, target in self.skips:
            if state & source:
                state |= 1 << target
        return state

    def read(self, state: int, word: int) -> int:
        """The state after ``word``."""
        return self.skip((state & self.takes[word]) << 1)

    def end(self, words: list[int], at: int, stop: int) -> int | None:
        """Where the longest accepted wording that starts at word ``at`` ends, before ``stop``."""
        state, end = self.start, None
        while state and at < stop:
            state, at = self.read(state, words[at]), at + 1
            if state & self.done:
                state, end = state ^ self.done, at
        return end


class Scanner:
    """Finds the wording of several templates in columns of texts."""

    def __init__(self, templates: Sequence[Template]):
        words = sorted({part[0].translate(LOWER) for t in templates for part in PARTS.finditer(t.wording)
                        if part[0][0] not in "[]{"})
        hashes = Words(pa.array([" ".join(words)]), ALPHANUMERIC_LOWER).hashes()
        self.vocabulary = np.sort(hashes)
        numbers = {word: int(n) + 1 for word, n in zip(words, np.searchsorted(self.vocabulary, hashes), strict=True)}
        self.automata = [Automaton(t, numbers) for t in templates]
        size = len(words) + 1
        # For two words in a row, the automata that could accept a wording that begins with them.
        self.starts = np.zeros((size, size), dtype=object)
        for bit, automaton in enumerate(self.automata):
            for first in range(size):
                state = automaton.read(automaton.start, first)
                for second in range(size) if state else ():
                    if state & automaton.done or automaton.read(state, second):
                        self.starts[first, second] |= 1 << bit
        self.possible = self.starts != 0

    def find(self, column: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Per row, the number of its words and the accepted wordings in the order of their place."""
        words = Words(column, ALPHANUMERIC_LOWER)
        found: list[list[dict]] = [[] for _ in range(len(column))]
        if len(words.starts) and self.automata:
            hashes = words.hashes()
            at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            numbers = np.where(self.vocabulary[at] == hashes, at + 1, 0)
            following = np.append(numbers[1:], 0)
            places = np.flatnonzero(self.possible[numbers, following])
            rows = np.searchsorted(words.rows, places, side="right") - 1
            listed = numbers.tolist() if len(places) else []
            for place, row in zip(places.tolist(), rows.tolist(), strict=True):
                first, stop = int(words.rows[row]), int(words.rows[row + 1])
                for bit, automaton in enumerate(self.automata):
                    if self.starts[listed[place], following[place]] >> bit & 1 and (end := automaton.end(listed, place, stop)):
                        found[row].append({"label": automaton.template.label, "sure": automaton.template.sure,
                                           "start": place - first, "stop": end - first})
        return np.diff(words.rows), found


def licence_wording(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Where each document has the wording of a template.

    ``docs`` has doc_id and text; other columns are ignored. Words are runs of letters, digits and
    non-ASCII characters, in lower case for A-Z. Returns one row per input row: doc_id, n_words and found, an
    array of label, sure, start and stop (words from 0; stop is the first word after it), by place. Each
    place where a template accepts is listed, overlapping ones too, with the longest wording from
    there. Null and empty texts have no words and find nothing.
    """
    kind = pa.list_(pa.struct([("label", pa.string()), ("sure", pa.float64()), ("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        for batch in slices(batches):
            counts, found = scanner.find(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)], names=["doc_id", "n_words", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, found array<struct<label:string,sure:double,start:long,stop:long>>")


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences each document names, and those whose notice or text it holds.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` speak of names alone, ``labels`` of all
    wording. The score is that of the surest wording, 0 without any.
    """
    names = F.filter("found", lambda x: x["label"].isin([t.label for t in NAMES]))

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")

    return (licence_wording(read_table(spark, base_dir, "documents", "doc_id", "text")).withColumn("names", names)
            .select("doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
                    F.array_min("names.start").alias("first_word"), F.array_max("names.start").alias("last_word"),
                    labels(F.col("names")).alias("base_labels"), labels(F.col("found")).alias("labels"),
                    F.coalesce(F.array_max("found.sure"), F.lit(0.0)).alias("score")))
