"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised separately; a pair of centroids names a
cell of the index.  A query walks the cells from the nearest pair outwards, a
heap giving the next one, until it has met its share of all vectors, and ranks
the vectors of those cells by their exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.llm.tables import read_table, staged

#: Centroids for each half, and vectors, about, that they are fitted on.
CENTROIDS = 16
TRAINING_VECTORS = 20_000
#: Share of the index that each query visits; sets the recall.
VISITED = 0.7
NEIGHBOURS = 20
#: Vectors, about, that meet in one group: of the index and of the queries.
BLOCK = 2048
_ROWS = 256


def _centroids(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """K-means centroids of the sample; fewer if it has fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centers = distinct[np.random.default_rng(0).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest = _nearest(points, centers)
        centers = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else center
                            for i, center in enumerate(centers)])
    return centers


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmin((centers ** 2).sum(axis=1) - 2 * points @ centers.T, axis=1)


def fit(vectors: DataFrame, k: int = CENTROIDS, training_vectors: int = TRAINING_VECTORS) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of the vectors' first and second halves, from a bounded sample chosen by hash."""
    share = training_vectors / max(vectors.count(), 1)
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = np.array([row[0] for row in vectors.filter(draw < share).select("vector").collect()])
    if not len(sample):
        sample = np.array([row[0] for row in vectors.select("vector").take(1)])
    half = sample.shape[1] // 2
    return _centroids(sample[:, :half], k), _centroids(sample[:, half:], k)


def cells_by_distance(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells in order of summed distance until they hold ``wanted`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of each
    half; ``sizes`` counts the vectors of each pair.  Empty cells are left out.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, met = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and met < wanted:
        _, i, j = heapq.heappop(heap)
        if size := sizes[rows[i], columns[j]]:
            cells.append(int(rows[i] * len(second) + columns[j]))
            met += size
        if j + 1 < len(second):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def _best(queries: pd.DataFrame, entries: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The best entries of a block for each query of a block, by exact inner product."""
    empty = pd.DataFrame({"query_id": np.array([], np.int64), "vec_id": np.array([], np.int64), "score": np.array([], float)})
    if not len(queries) or not len(entries):
        return empty
    entries = entries.sort_values("id")
    ids, base = entries["id"].to_numpy(), np.frombuffer(b"".join(entries["packed"])).reshape(len(entries), -1).T.copy()
    found = [empty]
    for start in range(0, len(queries), _ROWS):
        part = queries.iloc[start:start + _ROWS]
        own, asked = part["id"].to_numpy(), np.frombuffer(b"".join(part["packed"])).reshape(len(part), -1)
        scores = np.zeros((len(part), len(ids)))
        for i in range(len(base)):  # one component at a time: equal vectors get equal scores
            scores += asked[:, i:i + 1] * base[i]
        scores[own[:, None] == ids] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :neighbours]
        top = np.take_along_axis(scores, best, axis=1)
        real = top > -np.inf
        found.append(pd.DataFrame({"query_id": np.repeat(own, real.sum(axis=1)), "vec_id": ids[best][real], "score": top[real]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding",
                       neighbours: int = NEIGHBOURS, visited: float = VISITED, k: int = CENTROIDS) -> DataFrame:
    """For the rows where ``is_query`` holds, their nearest other rows by inner product.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; equal scores
    rank the smaller id first.  Vectors that are null, all zero, or hold a null or
    non-finite component take no part, nor do those of another length than most.
    """
    value = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.exists("vector", lambda x: x != 0) & ~F.exists("vector", value))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == length["n"])
    first, second = fit(rows, k)
    half = first.shape[1]

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch["vector"]) if len(batch) else np.zeros((0, length["n"]))
            cell = _nearest(points[:, :half], first) * len(second) + _nearest(points[:, half:], second)
            yield pd.DataFrame({"id": batch["id"], "asks": batch["asks"], "cell": cell, "packed": [p.tobytes() for p in points]})

    index = staged(rows.mapInPandas(coded, "id long, asks boolean, cell long, packed binary"), "vector-index")
    sizes = np.zeros(len(first) * len(second), np.int64)
    for row in index.groupBy("cell").count().collect():  # at most one row per pair of centroids
        sizes[row["cell"]] = row["count"]
    blocks = -(-sizes // BLOCK)
    most = int(blocks.max())  # a cell's blocks are numbered from cell * most
    wanted = max(visited * sizes.sum(), neighbours + 1)  # a query meets itself too
    query_blocks = max(1, -(-index.filter("asks").count() // BLOCK))

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.frombuffer(b"".join(batch["packed"])).reshape(len(batch), -1)
            near, far = -points[:, :half] @ first.T, -points[:, half:] @ second.T
            cells = [cells_by_distance(a, b, sizes.reshape(len(first), -1), wanted) for a, b in zip(near, far)]
            yield pd.DataFrame({"id": batch["id"], "packed": batch["packed"],
                                "at": [[int(c * most + b) for c in own for b in range(blocks[c])] for own in cells]})

    spread = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), n)
    asked = (index.filter("asks").select("id", "packed").mapInPandas(routed, "id long, packed binary, at array<long>")
             .select("id", "packed", spread("query", F.lit(query_blocks)).alias("part"), F.explode("at").alias("at")))
    counts = F.array(*[F.lit(int(n)) for n in blocks])
    held = index.select("id", "packed", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("part"),
                        (F.col("cell") * most + spread("entry", F.get(counts, F.col("cell").cast("int")))).alias("at"))
    near = asked.groupBy("at", "part").cogroup(held.groupBy("at", "part")).applyInPandas(
        lambda queries, entries: _best(queries, entries, neighbours), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
