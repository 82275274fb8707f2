"""Nearest-neighbour search by inner product over one-bit codes.

Every vector is rotated at random and kept as the signs of its coordinates, with its length
and how well the signs point its way. From these, packed bits estimate each inner product
with a bound on the error, and only candidates whose upper bound reaches the k-th best
lower bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.llm.graph import read_table, stored
from tablelab.llm.groups import sorted_groups

QUERY_BLOCK, CANDIDATE_BLOCK = 8192, 16_384
QUERY_BITS = 6
# Width of the error bound in standard deviations; at 3, about one estimate in 400 lies outside it.
SURE = 3.0


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for all vectors of a size."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def vector_rows(column: pa.Array) -> np.ndarray:
    """A list column whose rows have equal lengths, as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def one_bit_index(vectors: DataFrame) -> DataFrame:
    """Adds each vector's code, norm and alignment (cosine of the vector and its signs) to (size, vec_id, vector)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                values = vector_rows(rows.column(2))
                turned, norms = values @ rotation(int(size)), np.linalg.norm(values, axis=1)
                aligned = np.abs(turned).sum(axis=1) / norms / np.sqrt(size)
                codes = [row.tobytes() for row in packed(turned > 0)]
                yield pa.record_batch([*rows.columns, pa.array(codes, pa.binary()), pa.array(norms), pa.array(aligned)],
                                      names=["size", "vec_id", "vector", "code", "norm", "aligned"])

    return vectors.mapInArrow(
        run, "size long, vec_id long, vector array<double>, code binary, norm double, aligned double")


def nearest_in_block(queries: pa.RecordBatch, block: pa.RecordBatch, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, candidate, inner product) of each query's ``k`` best of a block; columns as in the index."""
    ids, vectors = block.column(1).to_numpy(), vector_rows(block.column(2))
    codes = np.frombuffer(b"".join(block.column(3).to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
    norms, aligned = block.column(4).to_numpy(), block.column(5).to_numpy()
    size = vectors.shape[1]
    values = vector_rows(queries.column(2))
    turned = values @ rotation(size)
    noise = norms * np.sqrt(np.maximum(1 - aligned**2, 0) / max(size - 1, 1)) / aligned
    scale = norms / aligned / np.sqrt(size)
    for own, exact, query in zip(queries.column(1).to_pylist(), values, turned, strict=True):
        # The query in whole steps, bit by bit, so that set bits can be counted against the codes.
        low, step = query.min(), max(np.ptp(query) / (2**QUERY_BITS - 1), 1e-300)
        levels = np.rint((query - low) / step).astype(np.int64)
        planes = packed(np.array([(levels >> bit) & 1 for bit in range(QUERY_BITS)], dtype=bool))
        total = sum(np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << bit for bit, plane in enumerate(planes))
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        estimate = scale * (2 * (step * total + low * ones) - query.sum())
        error = SURE * np.linalg.norm(query) * noise + scale * step * size / 2
        mine = ids != own
        lower = np.where(mine, estimate - error, -np.inf)
        bar = np.partition(lower, len(lower) - k)[len(lower) - k] if len(lower) > k else -np.inf
        chosen = np.flatnonzero(mine & (estimate + error >= bar))
        scores = (vectors[chosen] * exact).sum(axis=1)
        for at in np.lexsort([ids[chosen], -scores])[:k]:
            yield own, int(ids[chosen[at]]), float(scores[at])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product to each query.

    Both inputs have vec_id (integer) and embedding (a list of numbers); other columns are
    ignored. Returns query_id, rank from 1, vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id. A query doesn't find rows with its own vec_id,
    and meets only vectors of its own size. Vectors that are null, empty or zero, or hold a null
    or non-finite component, take no part. Both sides meet in blocks of bounded size.
    """

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.select(F.size("embedding").cast("long").alias("size"), F.col("vec_id").cast("long"),
                            F.col("embedding").cast("array<double>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & (F.col("size") > 0) & finite & F.exists("vector", lambda x: x != 0)))

    index = stored(one_bit_index(usable(vectors)), "vector-codes")
    asked = stored(one_bit_index(usable(queries)), "vector-queries")
    blocks = max(1, -(-index.count() // CANDIDATE_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, side: int) -> DataFrame:
        return (rows.withColumn(own, F.expr(f"pmod(xxhash64(vec_id), {own_blocks})"))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))
                .select("size", "q", "c", F.lit(side).alias("side"), *rows.columns[1:]))

    met = dealt(index, "c", blocks, "q", query_blocks, 1).union(dealt(asked, "q", query_blocks, "c", blocks, 0))
    keys = ["size", "q", "c"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, len(keys)):
            first = int((group.column(3).to_numpy() == 0).sum())
            rows = group.select([0, *range(4, group.num_columns)])
            if 0 < first < len(rows):
                found = list(nearest_in_block(rows.slice(0, first), rows.slice(first), k))
                if found:
                    yield pa.record_batch([pa.array(c) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    found = (met.repartition(*keys).sortWithinPartitions(*keys, "side")
             .mapInArrow(run, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of each embedding whose vec_id is divisible by 20."""
    vectors = read_table(spark, base_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
