"""Toxicity scores of documents from their nearest labelled examples.

Documents are compared by the cosine of TF-IDF weights over character five-grams. Each term counts
by how clearly its presence tells toxic examples from others, and terms that don't tell are
left out; plain TF-IDF would find documents on the same subject instead. The examples stand
in an inverted index, cut into blocks. The largest weight of a term in a block bounds what any
example there can score, so that only blocks that can hold a nearest example are read. The few terms
that many examples have are kept as a matrix instead, and multiplied for many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.graph import read_table, stored
from tablelab.llm.scan import SPACED_LOWER, Words, slices

TERM_BYTES = 5
SLICE = 1 << 18
# A term tells toxic examples from others if its presence explains this share of the labels' variance,
# which is its chi-square over the number of examples.
TELLING = 0.001
BLOCK = 64
# Terms in more than this share of the examples stand in the matrix.
COMMON = 1 / 32
# Blocks read before the bounds of the others are compared with what was found.
FIRST_BLOCKS = 3
# Weight of the score of documents without a known term, as if it came from that many sure neighbours.
PRIOR_WEIGHT = 0.05
LOOKUP_BITS = 22


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every ``TERM_BYTES`` consecutive bytes of each row, as a number, and the row's number."""
    words = Words(column, SPACED_LOWER)
    loads = np.ndarray(shape=(len(words.data) - 7,), dtype="<u8", buffer=words.data, strides=(1,))
    counts = np.maximum(np.diff(words.offsets) - TERM_BYTES + 1, 0)
    rows = np.repeat(np.arange(len(column)), counts)
    at = np.arange(len(rows)) + np.repeat(words.offsets[:-1] - np.cumsum(counts) + counts, counts)
    return loads[at] & np.uint64((1 << (8 * TERM_BYTES)) - 1), rows


def distinct_pairs(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each row: the row's number, the term, and how often it occurs there."""
    shift = np.uint64(8 * TERM_BYTES)
    pairs, counts = np.unique(terms.astype(np.uint64) | rows.astype(np.uint64) << shift, return_counts=True)
    return (pairs >> shift).astype(np.int64), pairs & ((np.uint64(1) << shift) - np.uint64(1)), counts


class Vocabulary:
    """Known terms by their place; a table of hashed bits turns most others away at once."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms.astype(np.uint64))
        self.maybe = np.zeros(1 << LOOKUP_BITS, dtype=bool)
        self.maybe[self.slot(self.terms)] = True

    @staticmethod
    def slot(terms: np.ndarray) -> np.ndarray:
        return (terms * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - LOOKUP_BITS)).astype(np.int64)

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct known terms of each row: the row's number, the term's place, and how often it occurs there."""
        terms, rows = terms_of(column)
        near = np.flatnonzero(self.maybe[self.slot(terms)])
        terms, rows = terms[near], rows[near]
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        hit = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), dtype=bool)
        found, places, counts = distinct_pairs(rows[hit], at[hit])
        return found, places.astype(np.int64), counts


def telling_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The terms whose presence tells toxic examples (doc_id, text, toxic) from others, and the root of their chi-square."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, 16 * SLICE):
            terms, rows = terms_of(batch.column(0))
            rows, terms, _ = distinct_pairs(rows, terms)
            own, number = np.unique(terms, return_inverse=True)
            toxic = batch.column(1).to_numpy()[rows]
            yield pa.record_batch([pa.array(own.astype(np.int64)), pa.array(np.bincount(number, minlength=len(own))),
                                   pa.array(np.bincount(number, toxic, minlength=len(own)).astype(np.int64))], names=["term", "rows", "hits"])

    size, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / max(size, 1)
    spread = F.col("rows") * (1 - F.col("rows") / (size + 1)) * (share * (1 - share))
    chi_square = F.try_divide(F.pow(F.col("hits") - F.col("rows") * share, 2), spread)
    found = (examples.select("text", "toxic").mapInArrow(run, "term long, rows long, hits long").groupBy("term")
             .agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits")).select("term", chi_square.alias("x"))
             .where(F.col("x") > TELLING * size).toArrow().sort_by("term"))
    return found["term"].to_numpy().astype(np.uint64), np.sqrt(found["x"].to_numpy())


def document_frequencies(docs: DataFrame, shared) -> tuple[np.ndarray, int]:
    """In how many documents each term of the broadcast vocabulary occurs, and the number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(shared.value.terms) + 1, dtype=np.int64)
        for batch in slices(batches, 0, SLICE):
            found[:-1] += np.bincount(shared.value.find(batch.column(0))[1], minlength=len(found) - 1)
            found[-1] += batch.num_rows
        terms = np.flatnonzero(found)
        yield pa.record_batch([pa.array(terms), pa.array(found[terms])], names=["term", "rows"])

    sums = docs.select("text").mapInArrow(run, "term long, rows long").groupBy("term").agg(F.sum("rows").alias("rows")).toArrow()
    out = np.zeros(len(shared.value.terms) + 1, dtype=np.int64)
    out[sums["term"].to_numpy()] = sums["rows"].to_numpy()
    return out[:-1], int(out[-1])


def example_vectors(examples: DataFrame, shared) -> list[tuple]:
    """The examples by their known terms, as ``ExampleIndex`` takes them.

    Terms and counts are slices of two flat arrays: as lists of numbers they would take ten times the memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            rows, terms, counts = shared.value.find(batch.column(1))
            cuts = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.record_batch([batch.column(0), *(pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (terms, counts)),
                                   batch.column(2)], names=["doc_id", "terms", "counts", "toxic"])

    found = examples.select("doc_id", "text", "toxic").mapInArrow(run, "doc_id long, terms array<int>, counts array<int>, toxic long").toArrow()
    order = pc.sort_indices(found["doc_id"]).to_pylist()
    ids, toxic = found["doc_id"].to_pylist(), found["toxic"].to_pylist()
    lists = found["terms"].combine_chunks()
    terms, counts, cuts = lists.values.to_numpy(), found["counts"].combine_chunks().values.to_numpy(), lists.offsets.to_pylist()
    return [(ids[n], terms[cuts[n]:cuts[n + 1]], counts[cuts[n]:cuts[n + 1]], toxic[n]) for n in order]


class ExampleIndex:
    """Labelled examples (doc_id, terms, counts, toxic) by term and block; ``weights`` has the weight of each term.

    Everything is in flat arrays, so that a worker loads it once and at once. Examples with the
    same label and the same heaviest term are neighbours, which keeps the bounds of blocks low.
    """

    def __init__(self, examples: list[tuple], weights: np.ndarray):
        self.weights = weights
        vectors, heaviest = [], []
        for _, terms, counts, _ in examples:
            vector = self.vector(np.asarray(terms, dtype=np.int64), np.asarray(counts))
            heaviest.append(int(terms[int(np.argmax(vector))]) if len(vector) else -1)
            vectors.append(vector.astype(np.float32))
        order = sorted(range(len(examples)), key=lambda n: (examples[n][3], heaviest[n], examples[n][0]))
        self.ids = np.array([examples[n][0] for n in order], dtype=np.int64)
        self.toxic = np.array([examples[n][3] for n in order], dtype=np.float64)
        self.row_of = {int(doc_id): row for row, doc_id in enumerate(self.ids)}
        self.blocks = max(1, -(-len(examples) // BLOCK))
        terms = np.concatenate([np.empty(0, dtype=np.int32), *(np.asarray(examples[n][1], dtype=np.int32) for n in order)])
        owners = np.repeat(np.arange(len(order), dtype=np.int32), [len(examples[n][1]) for n in order])
        values = np.concatenate([np.empty(0, dtype=np.float32), *(vectors[n] for n in order)])
        del vectors
        common = np.bincount(terms, minlength=len(weights)) > COMMON * len(examples)
        # The row of each common term in the matrix; -1 for others.
        self.place = np.where(common, np.cumsum(common) - 1, -1)
        self.matrix = np.zeros((int(common.sum()), self.blocks * BLOCK), dtype=np.float32)
        dense = common[terms]
        self.matrix[self.place[terms[dense]], owners[dense]] = values[dense]
        terms, owners, values = terms[~dense], owners[~dense], values[~dense]
        cells = terms.astype(np.int64) * self.blocks + owners // BLOCK
        by_cell = np.argsort(cells, kind="stable")
        self.owners, self.values = owners[by_cell], values[by_cell]
        del terms, owners, dense, by_cell
        self.cuts = np.zeros(len(weights) * self.blocks + 1, dtype=np.int32)
        np.cumsum(np.bincount(cells, minlength=len(self.cuts) - 1), out=self.cuts[1:])
        peaks = np.zeros(len(self.cuts) - 1, dtype=np.float32)
        np.maximum.at(peaks, cells, values)
        self.peaks = peaks.reshape(-1, self.blocks)
        plain = [e[3] for e in examples if not len(e[1])]
        self.prior = (sum(plain) + 0.5) / (len(plain) + 1) if plain else float(self.toxic.mean()) if examples else 0.0

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Term weights of unit length."""
        weights = (1 + np.log(counts)) * self.weights[terms] if len(terms) else np.empty(0)
        return weights / max(np.sqrt(weights @ weights), 1e-300)

    def listed_scores(self, terms: np.ndarray, values: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """What the listed terms of a document give the examples in ``blocks``, one row a block."""
        cells = (terms[:, None] * self.blocks + blocks).ravel()
        starts = self.cuts[cells]
        lengths = self.cuts[cells + 1] - starts
        some = np.flatnonzero(lengths)
        starts, lengths = starts[some], lengths[some]
        at = np.repeat(starts - np.cumsum(lengths, dtype=np.int32) + lengths, lengths) + np.arange(lengths.sum(), dtype=np.int32)
        place = np.repeat(some % len(blocks) * BLOCK, lengths) + self.owners[at] % BLOCK
        weights = np.repeat(values[some // len(blocks)], lengths) * self.values[at]
        return np.bincount(place, weights, minlength=len(blocks) * BLOCK).reshape(-1, BLOCK)

    def best(self, scores: np.ndarray, terms: np.ndarray, values: np.ndarray, own: int, k: int) -> list[tuple[float, int]]:
        """The ``k`` best examples, given what the common terms of a document score, and its other terms."""
        scores = scores.reshape(-1, BLOCK)
        bounds = scores.max(axis=1) + values @ self.peaks[terms]
        order = np.argsort(-bounds)
        numbers, found, least = np.empty(0, dtype=np.int64), np.empty(0), 0.0
        for blocks in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            blocks = blocks[(bounds[blocks] > 0) & (bounds[blocks] >= least - 1e-5)]
            if len(blocks):
                numbers = np.append(numbers, (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel())
                found = np.append(found, scores[blocks] + self.listed_scores(terms, values, blocks))
                found[numbers == own] = 0
                least = np.partition(found, -k)[-k] if len(found) > k else 0.0
        near = np.flatnonzero((found >= least) & (found > 0))
        near = near[np.lexsort((self.ids[numbers[near]], -found[near]))][:k]
        return list(zip(found[near].tolist(), numbers[near].tolist(), strict=True))

    def nearest(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, own: list[int | None], k: int) -> list[list[tuple[float, int]]]:
        """The (cosine, number) of the ``k`` examples nearest to each document, without the one of its own name.

        The documents' terms come one after the other, with the number of their document in ``rows``.
        """
        cuts = np.searchsorted(rows, np.arange(len(own) + 1)).tolist()
        values = np.concatenate([np.empty(0), *(self.vector(terms[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))])
        values = values.astype(np.float32)
        place = self.place[terms]
        common = np.zeros((len(own), len(self.matrix)), dtype=np.float32)
        common[rows[place >= 0], place[place >= 0]] = values[place >= 0]
        scores, out = common @ self.matrix, []
        for n, (doc_id, a, b) in enumerate(zip(own, cuts, cuts[1:], strict=False)):
            rare = np.flatnonzero(place[a:b] < 0) + a
            out.append(self.best(scores[n], terms[rare], values[rare], self.row_of.get(doc_id, -1), k) if b > a else [])
        return out


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = 8000, neighbours: int = 15) -> DataFrame:
    """Score each document's toxicity by a vote of its nearest labelled examples.

    ``docs`` needs an integer doc_id and text, ``labels`` doc_id and toxic (0 or 1); other
    columns are ignored. At most ``max_examples`` labelled documents are learned from, picked
    by a hash of their id; term frequencies come from all documents. Returns doc_id, score
    (0 to 1) and evidence, the (doc_id, similarity, toxic) of the examples that voted. Votes
    count by the fourth power of similarity. A document that shares no telling term with any example, also
    one with a null or empty text, gets the share of toxic ones among such examples. A document never votes on
    itself. Without labels of both kinds, all documents get the same score.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    picked = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("toxic").cast("long").alias("toxic")).join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    picked = F.broadcast(stored(picked, "labelled"))
    examples = stored(docs.join(picked, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")), "examples")
    context = docs.sparkSession.sparkContext
    terms, telling = telling_terms(examples)
    vocabulary = context.broadcast(Vocabulary(terms))
    frequency, size = document_frequencies(docs, vocabulary)
    weights = (np.log((size + 1) / (frequency + 1)) + 1) * telling
    shared = context.broadcast(ExampleIndex(example_vectors(examples, vocabulary), weights))
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in slices(batches, limit=SLICE):
            scores, evidence = [], []
            for near in index.nearest(*vocabulary.value.find(batch.column(1)), batch.column(0).to_pylist(), neighbours):
                votes = np.array([s**4 for s, _ in near])
                toxic = index.toxic[[n for _, n in near]] if near else votes
                scores.append(float((votes @ toxic + PRIOR_WEIGHT * index.prior) / (votes.sum() + PRIOR_WEIGHT)))
                evidence.append([{"doc_id": int(index.ids[n]), "similarity": s, "toxic": int(index.toxic[n])} for s, n in near])
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, kind)],
                                  names=["doc_id", "score", "evidence"])

    return docs.mapInArrow(
        run, "doc_id long, score double, evidence array<struct<doc_id:long,similarity:double,toxic:long>>")


def held_out() -> Column:
    """Whether a document's label is kept for measuring, and never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    labels = read_table(spark, base_dir, "labels", "doc_id", "toxic").where(~held_out())
    scores = toxicity_scores(read_table(spark, base_dir, "documents", "doc_id", "text"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` less those that score 0.5 or more; rows without a doc_id stay."""
    toxic = toxicity_scores(docs, labels).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
