"""Mining of hard negatives: for an anchor and a positive, unlike-labelled vectors that score almost as high.

Scores are exact integers. Whole components are reduced modulo several small primes, the matrices of
residues are multiplied in single precision, which is exact at that size, and the signed products
are put together again by Chinese remaindering. As many primes are used as the vectors' lengths call for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.graph import stored

# The largest primes for which 64 products of two residues, each at most half the prime, add up to
# less than 2**24, where single precision still holds every whole number. Together they pass 2**63.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
COLUMNS = 64
ANCHOR_BLOCK, VECTOR_BLOCK, TILE = 4096, 16_384, 256


def residue_product(a: np.ndarray, b: np.ndarray, prime: int) -> np.ndarray:
    """The products of the rows of two whole-number matrices modulo ``prime``, from 0."""
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    half = prime // 2
    for k in range(0, a.shape[1], COLUMNS):
        x, y = (((m[:, k:k + COLUMNS] + half) % prime - half).astype(np.float32) for m in (a, b))
        total += (x @ y.T).astype(np.int64)
    return total % prime


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``a`` with each row of ``b``, all whole numbers, exactly.

    The squared lengths of rows must be below 2**62.
    """
    longest = [np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for m in (a, b)]
    result, modulus = residue_product(a, b, PRIMES[0]), PRIMES[0]
    for prime in PRIMES[1:]:
        if modulus > 2.01 * longest[0] * longest[1] + 1:
            break
        digit = (residue_product(a, b, prime) - result) % prime * pow(modulus, -1, prime) % prime
        if modulus * prime >= 1 << 63:
            # The last digit, taken from its middle, gives the signed result without passing 63 bits.
            return result + modulus * np.where(digit > prime // 2, digit - prime, digit)
        result, modulus = result + modulus * digit, modulus * prime
    return np.where(result > modulus // 2, result - modulus, result)


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among the allowed ones; the earlier place wins a tie."""
    found = np.flatnonzero(allowed)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], len(found) - k)[len(found) - k]]
    return found[np.argsort(-scores[found], kind="stable")][:k]


def in_blocks(anchors: DataFrame, vectors: DataFrame, keys: list[str], choose: Callable, schema: str) -> DataFrame:
    """Rows that ``choose`` yields for each anchor, its scores with a block of vectors, and that block.

    Anchors and vectors with equal ``keys`` meet in blocks of bounded size, dealt by vec_id; the
    vectors of a block are in the order of their vec_id.
    """
    sides = []
    blocks = [max(1, -(-rows.count() // size)) for rows, size in ((anchors, ANCHOR_BLOCK), (vectors, VECTOR_BLOCK))]
    for rows, own, other in ((anchors, 0, 1), (vectors, 1, 0)):
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
        dealt = rows.withColumn(f"block{own}", F.expr(f"cast(pmod(xxhash64(vec_id), {blocks[own]}) as int)"))
        sides.append(dealt.withColumn(f"block{other}", every).groupBy(*keys, "block0", "block1"))

    def run(asked: pa.Table, block: pa.Table) -> pa.Table:
        names = [field.split(" ")[0] for field in schema.split(", ")]
        found, block = [], block.sort_by("vec_id").combine_chunks()
        if len(asked) and len(block):
            matrix = whole_rows(block)
            ids, labels = (block.column(c).to_numpy() for c in ("vec_id", "label"))
            for start in range(0, len(asked), TILE):
                tile = asked.slice(start, TILE).combine_chunks()
                for anchor, scores in zip(tile.drop_columns("vector").to_pylist(), exact_products(whole_rows(tile), matrix), strict=True):
                    found += choose(anchor, scores, ids, labels)
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] if found
                        else [pa.array([], pa.int64())] * len(names), names=names)

    return sides[0].cogroup(sides[1]).applyInArrow(run, schema)


def whole_rows(rows: pa.Table) -> np.ndarray:
    """The vectors of a table as a matrix of whole numbers."""
    return pa.concat_arrays(rows.column("vector").chunks).flatten().to_numpy().astype(np.int64).reshape(len(rows), -1)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring vectors of other labels within the window.

    ``vectors`` has vec_id, label (both whole numbers) and embedding; ``anchors`` has the vec_id of
    those to mine for; other columns are ignored. A component x becomes floor(scale * x), and a score
    is the inner product of two such vectors. An anchor's positives are the ``positives`` other
    vectors of its label with the highest scores. Their negatives score at least window[0] and at
    most window[1] percent of the positive's own score; the ``negatives`` highest are returned.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Ties go to the smaller vec_id. Fewer candidates give fewer rows, and an anchor alone with its label
    none. Rows with a null id or label take no part, nor do vectors that are null or empty, hold a null or
    non-finite component, or are so long that scores could pass 62 bits. Of rows with the same
    vec_id the one with the smallest label, then vector, counts. Vectors meet only those of their own size.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    fits = (F.forall("vector", lambda x: x.between(-(2**31), 2**31 - 1))
            & (F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")) < 2.0**62))
    usable = (vectors.where("vec_id is not null and label is not null").where((F.size("embedding") > 0) & finite)
              .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
              .where(fits).groupBy("vec_id").agg(F.min(F.struct("label", F.col("vector").cast("array<int>").alias("vector"))).alias("row"))
              .select("vec_id", "row.label", "row.vector", F.size("row.vector").alias("size")))
    index = stored(usable, "whole-vectors")
    asked = stored(index.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi"), "anchors")

    def nearest(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        return [(anchor["vec_id"], int(ids[at]), int(scores[at])) for at in highest(scores, ids != anchor["vec_id"], positives)]

    def almost(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        found, other = [], labels != anchor["label"]
        for positive, best in zip(anchor["positive_ids"], anchor["positive_scores"], strict=True):
            low, high = -(-window[0] * best // 100), window[1] * best // 100
            found += [(anchor["vec_id"], positive, best, int(ids[at]), int(scores[at]))
                      for at in highest(scores, other & (scores >= low) & (scores <= high), negatives)]
        return found

    def best(rows: DataFrame, group: list[str], score: str, tie: str, k: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    same = in_blocks(asked, index, ["size", "label"], nearest, "anchor_id long, vec_id long, score long")
    chosen = (best(same, ["anchor_id"], "score", "vec_id", positives).groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.array_sort(F.collect_list(F.struct("vec_id", "score"))).alias("p"))
              .select("vec_id", F.col("p.vec_id").alias("positive_ids"), F.col("p.score").alias("positive_scores")))
    paired = stored(asked.join(chosen, "vec_id"), "anchors-with-positives")
    unlike = in_blocks(paired, index, ["size"], almost,
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (best(unlike, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
