"""Approximate nearest neighbours by counting collisions of projections.

Every vector is projected on many random directions, and each direction keeps its projections
in one sorted array.  A query opens a window around its own projection in every array and
widens all windows step by step, which is what rehashing with wider buckets would do.  A vector
that falls into enough windows is verified by its true distance.  The search ends when the
windows are so wide that a vector nearer than those found would almost surely have been counted.

The vectors are dealt over indexes of bounded size, each built and searched in one task for one
block of queries; a query's answers from all indexes are merged by distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_INDEX = 16_000
QUERIES_PER_BLOCK = 16_000

#: Queries whose windows widen together.
BATCH = 200


class CollisionIndex:
    """Sorted projections of some vectors of one length.

    A vector is verified once it shares the windows of ``share`` of the directions.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: int = 96,
                 share: float = 0.65, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], directions))
        projected = vectors @ self.lines
        self.order = np.argsort(projected, axis=0, kind="stable").T.astype(np.int32)
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)
        self.threshold = int(np.ceil(directions * share))
        # Windows begin at half of the projections' spread; narrower ones verify next to nothing.
        self.narrowest = max(float(np.median(projected.std(axis=0))) / 2, 1e-12)

    def _places(self, centres: np.ndarray) -> np.ndarray:
        """Where values would stand in the sorted arrays: a row for each query, a column for each array."""
        return np.array([np.searchsorted(line, c) for line, c in zip(self.sorted, centres.T)]).T

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, reach: float = 0.9,
               growth: float = 1.25) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query the ids and distances of the k nearest found, ties to smaller ids.

        A window of half-width ``reach`` times a distance holds vectors at that distance in
        nearly two of three directions, which is about the share that gets a vector verified.
        """
        centres, n = queries @ self.lines, len(self.ids)
        low = self._places(centres)
        high = low.copy()
        hits = np.zeros((len(queries), n), np.int16)
        verified = self.ids == query_ids[:, None]
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        active, half = np.flatnonzero(~verified.all(axis=1)), self.narrowest
        while len(active):
            wider = self._places(centres[active] - half), self._places(centres[active] + half)
            going = []
            for q, a, b in zip(active.tolist(), *wider):
                a, b = np.minimum(a, low[q]), np.maximum(b, high[q])
                met = [line[i:j] for line, i, j in zip(self.order, a.tolist(), low[q].tolist())]
                met += [line[i:j] for line, i, j in zip(self.order, high[q].tolist(), b.tolist())]
                low[q], high[q] = a, b
                hits[q] += np.bincount(np.concatenate(met), minlength=n).astype(np.int16)
                new = np.flatnonzero((hits[q] >= self.threshold) & ~verified[q])
                verified[q, new] = True
                near = np.append(found[q][0], self.ids[new])
                far = np.append(found[q][1], np.sqrt(((self.vectors[new] - queries[q]) ** 2).sum(axis=1)))
                best = np.lexsort((near, far))[:k]
                found[q] = near[best], far[best]
                if not verified[q].all() and (len(best) < k or half < reach * far[best[-1]]):
                    going.append(q)
            active, half = np.array(going, np.int64), half * growth
        return found


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def _search_group(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            index = CollisionIndex(vectors.column("id").to_numpy(), _matrix(vectors))
            ids, asked = queries.column("id").to_numpy(), _matrix(queries)
            for i in range(0, len(ids), BATCH):
                batch = ids[i:i + BATCH]
                for query_id, (near, far) in zip(batch, index.search(batch, asked[i:i + BATCH], k)):
                    found.append((np.full(len(near), query_id), near, far))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(),
                                                                  pa.float64()))],
                        names=["query_id", "id", "score"])
    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors found for every query: query_id, rank (from 1), id and score.

    ``score`` is the Euclidean distance in double precision; ties go to smaller ids, and a query
    never finds its own id.  Vectors that are null, empty, all zero, or hold a null or
    non-finite component take no part; only vectors of equal length are compared.
    """
    def usable(df: DataFrame) -> DataFrame:
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
                .filter(F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))
                .withColumn("size", F.size("vector")))

    data, asked = usable(vectors), usable(queries)
    indexes = -(-data.count() // ROWS_PER_INDEX) or 1
    blocks = -(-asked.count() // QUERIES_PER_BLOCK) or 1
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    data = data.select("*", F.pmod(F.xxhash64("id"), F.lit(indexes)).cast("int").alias("part"),
                       every(blocks, "block"))
    asked = asked.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                         every(indexes, "part"))
    keys = ("size", "part", "block")
    found = (data.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(_search_group(k), "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
