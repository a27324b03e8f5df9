"""Approximate nearest neighbours by inner product, over balanced posting lists.

Centroids fitted on a bounded sample divide the vectors into lists of similar length. A
vector near a border is put in several lists. A graph between neighbouring centroids,
small enough for every task's memory, finds the nearest of them. A query reads the lists whose
centroids are not much farther than its nearest one. Lists that are too long for one task are
split, so one very frequent vector is no burden.

The largest inner product becomes the smallest distance by one more coordinate, which
brings all stored vectors to the same length. Scores are exact inner products of the
original vectors, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.common import documents_of, map_arrow, read_table
from shelfspark.session import saved

#: Centroids are fitted on at most so many vectors, and there are at most so many centroids.
SAMPLE, CENTROIDS = 20_000, 2_000
LIST_LENGTH = 200
#: A vector is copied to lists up to this much farther than its nearest. How much farther a query reads is fitted:
#: far enough to meet this share of the neighbours of some sampled queries.
COPY_RATIO, READ_SHARE, FITTED_QUERIES = 1.03, 0.96, 400
COPIES, LEAST_READ = 4, 1_000
#: Lists are searched in groups of about so many vectors, by so many queries at once.
GROUP_ROWS, TASK_QUERIES, SCORED = 20_000, 10_000, 4_000_000


def matrix_of(column: pa.ListArray) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


@dataclass
class CentroidGraph:
    """Centroids, links from each to its nearest others and to a few far ones, and the longest stored length."""

    centroids: np.ndarray
    links: np.ndarray
    longest: float

    @classmethod
    def fit(cls, vectors: np.ndarray, count: int, longest: float) -> CentroidGraph:
        """Centroids by k-means; in each round, the emptiest tenth move into the fullest clusters."""
        rng = np.random.default_rng(7)
        x = cls(np.zeros((0, 0)), np.zeros((0, 0)), longest).stored(vectors)
        c = x[rng.permutation(len(x))[:count]].copy()
        for step in range(12):
            near = np.concatenate([(np.square(c).sum(axis=1) - 2 * part @ c.T).argmin(axis=1)
                                   for part in np.array_split(x, len(x) // 2000 + 1)])
            sizes = np.bincount(near, minlength=len(c))
            order = np.argsort(near, kind="stable")
            filled = np.flatnonzero(sizes)
            c[filled] = np.add.reduceat(x[order], (np.cumsum(sizes) - sizes)[filled]) / sizes[filled, None]
            if step < 8:
                rank = np.argsort(sizes, kind="stable")
                for low, high in zip(rank[:len(c) // 10], rank[::-1]):
                    if sizes[high] > 2 * sizes[low] + 2:
                        c[low] = x[rng.choice(np.flatnonzero(near == high))]
        apart = np.square(c).sum(axis=1) - 2 * c @ c.T
        near = np.argsort(apart, axis=1, kind="stable")[:, :17]
        return cls(c, np.concatenate([near, rng.integers(0, len(c), (len(c), 4))], axis=1), longest)

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors scaled to length 1 at most, with the coordinate that brings them to length 1."""
        v = vectors / self.longest
        return np.column_stack([v, np.sqrt(np.maximum(0, 1 - np.square(v).sum(axis=1)))])

    @staticmethod
    def asked(vectors: np.ndarray) -> np.ndarray:
        """Queries at length 1."""
        v = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.column_stack([v, np.zeros(len(v))])

    def nearest(self, points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each point, centroids by rising distance and those distances; the first ``n`` are searched for.

        Follows links from the nearest centroid not yet left, until that is farther than the n-th found.
        """
        k, rows = len(self.centroids), np.arange(len(points))[:, None]
        n = min(n, k)
        found = np.full((len(points), k), np.inf)
        left = np.zeros((len(points), k), bool)
        start = np.linspace(0, k - 1, min(k, 12)).astype(int)
        size = np.square(self.centroids).sum(axis=1)
        found[:, start] = size[start] - 2 * points @ self.centroids[start].T
        for _ in range(k):
            open_ = np.where(left, np.inf, found)
            best = open_.argmin(axis=1)
            limit = np.partition(found, n - 1, axis=1)[:, n - 1]
            active = np.flatnonzero((open_[rows[:, 0], best] <= limit) & np.isfinite(open_[rows[:, 0], best]))
            if not len(active):
                break
            left[active, best[active]] = True
            to = self.links[best[active]]
            found[active[:, None], to] = size[to] - 2 * np.einsum("nd,nld->nl", points[active], self.centroids[to])
        order = np.argsort(found, axis=1, kind="stable")
        own = np.square(points).sum(axis=1)[:, None]
        return order, np.sqrt(np.maximum(0, np.take_along_axis(found, order, 1) + own))


def read_ratio(graph: CentroidGraph, vectors: np.ndarray, k: int) -> float:
    """How much farther than its nearest list a query must read, to meet most of its neighbours in a sample."""
    queries = vectors[:FITTED_QUERIES]
    c, x = graph.centroids, graph.stored(vectors)
    size = np.square(c).sum(axis=1)
    home = np.concatenate([(size - 2 * part @ c.T).argmin(axis=1) for part in np.array_split(x, len(x) // 2000 + 1)])
    far = np.sqrt(np.maximum(0, 1 + size - 2 * graph.asked(queries) @ c.T))
    scores = queries @ vectors.T
    scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    top = np.argpartition(-scores, min(k, len(vectors) - 1), axis=1)[:, :k]
    ratios = np.take_along_axis(far, home[top], 1) / np.maximum(far.min(axis=1), 1e-9)[:, None]
    return float(np.quantile(ratios, READ_SHARE))


def usable_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, v) of rows with an id and a vector that is neither null nor zero and has only finite components.

    Equal rows count once. Vectors of another length than most are left out.
    """
    t = documents_of(table, key, vector).toDF("id", "v").where("id is not null and v is not null")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    t = t.where(finite & F.exists("v", lambda x: x != 0))
    lengths = t.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return t.where(F.size("v") == (lengths["n"] if lengths else 0)).distinct()


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest found in ``vectors`` for each of ``queries``; both have columns id and v.

    Columns: query_id, rank (from 1), vec_id, score; nearest first, ties to the smaller id. A
    vector with the query's own id is no candidate. Where there are fewer than ``k`` candidates, all are returned.
    """
    vectors = saved(vectors, "vectors")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows, longest = vectors.agg(F.count("*"), F.max(length)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not rows:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["v"]
    fitted = np.array(sample.to_list(), np.float64)
    graph = CentroidGraph.fit(fitted, int(np.clip(rows // LIST_LENGTH, 1, min(CENTROIDS, len(fitted)))), longest)
    shared, ratio = vectors.sparkSession.sparkContext.broadcast(graph), read_ratio(graph, fitted, k)

    def lists_of(points: np.ndarray, n: int, ratio: float, enough: np.ndarray | None) -> list[np.ndarray]:
        order, far = shared.value.nearest(points, n)
        near = far <= ratio * far[:, :1] + 1e-9
        if enough is not None:
            held = enough[order]
            near |= (held.cumsum(axis=1) - held < LEAST_READ) & np.isfinite(far)
        else:
            near[:, n:] = False
        return [o[m] for o, m in zip(order, near)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = lists_of(shared.value.stored(matrix_of(part.column("v"))), COPIES, COPY_RATIO, None)
                row = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))
                yield pa.record_batch({"list": pa.array(np.concatenate(found), pa.int64()),
                                       "id": part.column("id").take(row), "v": part.column("v").take(row)})

    v_type = vectors.schema["v"].dataType.simpleString()
    postings = saved(map_arrow(vectors, place, f"list long, id long, v {v_type}"), "posting-lists")
    sizes = {r["list"]: r["count"] for r in postings.groupBy("list").count().collect()}  # CENTROIDS rows at most
    reads = np.array([sizes.get(i, 0) for i in range(len(graph.centroids))])
    groups = int(np.ceil(reads.sum() / GROUP_ROWS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each query and group of lists, with the lists it reads there."""
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = lists_of(shared.value.asked(matrix_of(part.column("v"))), 24, ratio, reads)
                rows = [(i, g, x[x % groups == g]) for i, x in enumerate(found) for g in np.unique(x % groups)]
                row = pa.array([i for i, _, _ in rows], pa.int64())
                yield pa.record_batch({"group": pa.array([g for _, g, _ in rows], pa.int64()),
                                       "id": part.column("id").take(row), "v": part.column("v").take(row),
                                       "lists": pa.array([x for _, _, x in rows], pa.list_(pa.int64()))})

    asked = saved(map_arrow(queries.select("id", "v"), ask, f"group long, id long, v {v_type}, lists array<long>"), "asked-lists")
    postings = postings.withColumn("group", F.pmod("list", F.lit(groups)))
    parts = postings.groupBy("group").agg(F.ceil(F.count("*") / (2 * GROUP_ROWS)).alias("parts"))
    asks = asked.groupBy("group").agg(F.ceil(F.count("*") / TASK_QUERIES).alias("asks"))
    both = F.broadcast(parts.join(asks, "group"))  # a row for each group, fewer than there are lists
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    stored = postings.join(both, "group").select("group", F.pmod(F.xxhash64("id"), "parts").alias("part"),
                                                 every("asks").alias("ask"), "list", "id", "v")
    asked = asked.join(both, "group").select("group", every("parts").alias("part"),
                                             F.pmod(F.xxhash64("id"), "asks").alias("ask"), "id", "v", "lists")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best of one group for each query. Fast products choose candidates; those are scored exactly."""
        found = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            ids, v = right.column("id").to_numpy(), matrix_of(right.column("v").combine_chunks())
            names, home = np.unique(right.column("list").to_numpy(), return_inverse=True)
            asking, q = left.column("id").to_numpy(), matrix_of(left.column("v").combine_chunks())
            lists = left.column("lists").to_pylist()
            step = max(SCORED // len(ids), 1)
            for at in range(0, len(q), step):
                part = q[at:at + step]
                read = np.array([np.isin(names, x) for x in lists[at:at + step]])
                rough = np.where(read[:, home] & (ids != asking[at:at + step, None]), part @ v.T, -np.inf)
                n = min(k * COPIES, len(ids))  # a vector may be in several lists
                least = np.partition(rough, len(ids) - n, axis=1)[:, len(ids) - n]
                slack = 1e-9 * np.abs(rough, where=np.isfinite(rough), out=np.zeros_like(rough)).max(axis=1)
                for query, row, line, low in zip(asking[at:at + step], part, rough, least - slack):
                    near = np.flatnonzero((line >= low) & np.isfinite(line))
                    name, first = np.unique(ids[near], return_index=True)
                    scores = (v[near[first]] * row).sum(axis=1)
                    top = np.argsort(-scores, kind="stable")[:k]
                    found["query_id"].append(np.full(len(top), query)), found["vec_id"].append(name[top])
                    found["score"].append(scores[top])
        columns = {c: np.concatenate(x) if x else [] for c, x in found.items()}
        return pa.table({c: pa.array(columns[c], t) for c, t in (("query_id", pa.int64()), ("vec_id", pa.int64()),
                                                                 ("score", pa.float64()))})

    keys = ["group", "part", "ask"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """The nearest neighbours, among all embeddings, of those whose id is divisible by ``every``."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(F.col("id") % every == 0))
