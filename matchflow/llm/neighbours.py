"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A vector is normalised, rotated, and kept as the signs of its components, packed into
64-bit words, with one correction scalar. Bit counts against a query (rotated alike, in four
bit planes) estimate the inner product, and the scalar bounds the error of the estimate.
Only vectors whose upper bound reaches the best exact scores so far are scored exactly.

Vectors and queries are dealt into blocks of bounded size and every block of vectors meets
every block of queries, so all vectors are searched and no task holds more than two blocks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS, QUERIES = 16_384, 4_096  # rows of a block
PLANES = 4
# Width of the error bound in standard deviations: a true neighbour is missed about once in a thousand.
CONFIDENCE = 3.0


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """The random rotation for vectors of ``size`` components, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words, the last word filled up with zeros."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), dtype=np.uint8)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


class CodedBlock:
    """The one-bit codes of a block of vectors, beside the vectors themselves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors, size = ids, vectors, vectors.shape[1]
        self.length = np.linalg.norm(vectors, axis=1)
        turned = (vectors / self.length[:, None]) @ rotation(size)
        bits = turned > 0
        self.codes, self.ones = _packed(bits).T.copy(), bits.sum(axis=1)
        self.overlap = np.abs(turned).sum(axis=1) / np.sqrt(size)
        self.doubt = CONFIDENCE * np.sqrt(np.maximum(1 - self.overlap**2, 0) / max(1, size - 1)) / self.overlap

    def estimates(self, query: np.ndarray) -> np.ndarray:
        """Estimated cosines of all vectors with a query of length one, from packed bits."""
        size = len(query)
        turned = query @ rotation(size)
        low = turned.min()
        step = (turned.max() - low) / ((1 << PLANES) - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.uint8)
        planes = _packed((levels >> np.arange(PLANES, dtype=np.uint8)[:, None]) & 1)
        shared = np.zeros(len(self.ids))
        for plane, words in enumerate(planes):
            for word, codes in zip(words, self.codes):
                shared += np.bitwise_count(codes & word) * float(1 << plane)
        inner = 2 * step * shared + 2 * low * self.ones - step * levels.sum(dtype=np.int64) - size * low
        return inner / np.sqrt(size) / self.overlap

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact inner products of the ``k`` nearest, nearest first, without ``own``."""
        length = np.linalg.norm(query)
        near = self.estimates(query / length) * self.length * length
        near[self.ids == own] = -np.inf
        first = np.argpartition(-near, 4 * k)[:4 * k] if len(near) > 4 * k else np.arange(len(near))
        scores = self._exact(first, query)
        scores[self.ids[first] == own] = -np.inf
        least = np.partition(scores, len(scores) - k)[-k] if len(scores) > k else -np.inf
        kept = np.flatnonzero(near + self.doubt * self.length * length >= least)
        kept = kept[self.ids[kept] != own]
        scores = self._exact(kept, query)
        order = np.lexsort((self.ids[kept], -scores))[:k]
        return self.ids[kept][order], scores[order]

    def _exact(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Summed row by row, so that equal vectors get equal scores wherever they stand.
        return (self.vectors[rows] * query).sum(axis=1)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(table), -1)


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(vectors) and len(queries):
            block = CodedBlock(vectors["vec_id"].to_numpy(), _matrix(vectors))
            for own, query in zip(queries["vec_id"].to_pylist(), _matrix(queries)):
                ids, scores = block.search(own, query, k)
                found.append((np.full(len(ids), own, dtype=np.int64), ids, scores))
        return pa.table({name: np.concatenate(column)
                         for name, column in zip(("query_id", "vec_id", "score"), zip(*found))})
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of every row chosen by ``is_query``.

    ``vectors`` has vec_id (unique, not null) and embedding; other columns are ignored. Score
    is the inner product in double precision, rank starts at 1 and equal scores go to the
    smaller vec_id. Candidates are all rows but the query's own with as many components.
    Null, empty and zero vectors and those with null or non-finite components take no part.
    """
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select("vec_id", "embedding", is_query.alias("asked"), F.size("embedding").alias("size"))
            .where(F.col("embedding").isNotNull() & ~wrong & F.exists("embedding", lambda x: x != 0)))
    sizes = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.count_if("asked").alias("asked")).agg(
        F.max("n"), F.max("asked")).first()
    blocks, asked = (-(-(n or 1) // most) for n, most in zip(sizes, (VECTORS, QUERIES)))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    left = rows.select("size", "vec_id", "embedding", dealt(blocks).alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(asked - 1))).alias("part"))
    right = rows.where("asked").select("size", "vec_id", "embedding", dealt(asked).alias("part"),
                                       F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    key = ["size", "block", "part"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        _search(k), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
