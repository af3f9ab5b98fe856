"""Approximate nearest neighbours by learned partitions of a neighbour graph.

On a bounded sample of vectors, a graph links each vector with its nearest ones. The
graph is cut into parts of equal size with few links between them. A softmax classifier
learns to tell from a vector where its neighbours lie. It files every row under its
likeliest part and routes a query to several likely parts, whose rows are compared
exactly. How many parts a query visits is measured on sampled vectors that the classifier
hasn't seen: few where the vectors have structure, most of them where they have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage, read_table, ship_package

# Vectors that the partitions are learned from at most.
SAMPLE = 6_000
PARTS = 32
# Share of the sampled nearest neighbours that the visited parts must hold.
RECALL = 0.94
# Rows of a part that one task compares at a time, and as many queries beside them.
BLOCK = 4_096
GRAPH_LINKS = 10


def filed_as(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Stored vectors on the unit sphere, by one more coordinate: the larger a query's inner product, the smaller its angle.

    ``longest`` is the length that needs no filling up; longer vectors are cut to it.
    """
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.maximum(lengths, longest)
    return np.column_stack((vectors / scale, np.sqrt(np.maximum(0.0, 1.0 - (lengths / scale) ** 2))))


def asked_as(vectors: np.ndarray) -> np.ndarray:
    """Queries on the same sphere: their own length changes no order."""
    return np.column_stack((vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors))))


def neighbour_graph(vectors: np.ndarray, links: int = GRAPH_LINKS) -> np.ndarray:
    """The rows with the largest inner products for each row, itself excluded."""
    out = []
    for low in range(0, len(vectors), 1000):
        near = vectors[low:low + 1000] @ vectors.T
        near[np.arange(len(near)), np.arange(low, low + len(near))] = -np.inf
        out.append(np.argpartition(-near, min(links, near.shape[1] - 1), axis=1)[:, :links])
    return np.concatenate(out)


def balanced_partition(vectors: np.ndarray, graph: np.ndarray, parts: int, seed: int = 5, turns: int = 12) -> np.ndarray:
    """Part of each row: equal sizes, with neighbours together where room allows.

    Starts from a split along a random projection and moves rows to the part that holds
    most of their neighbours, those with the most to gain first.
    """
    rng = np.random.default_rng(seed)
    n, room = len(vectors), -(-len(vectors) // parts)
    seeds = vectors[rng.choice(n, parts, replace=False)]
    wish = vectors @ seeds.T
    wish /= np.abs(wish).max() + 1e-12
    part = np.zeros(n, dtype=np.int64)
    for turn in range(turns):
        part = np.full(n, -1, dtype=np.int64)
        left = np.full(parts, room)
        top = np.sort(wish, axis=1)
        for row in np.argsort(-(top[:, -1] - top[:, -2] if parts > 1 else top[:, -1])).tolist():
            choice = int(np.argmax(np.where(left > 0, wish[row], -np.inf)))
            part[row] = choice
            left[choice] -= 1
        if turn < turns - 1:
            member = np.eye(parts)[part]
            both = member[graph].sum(1)
            for k in range(graph.shape[1]):
                np.add.at(both, graph[:, k], member)
            wish = both / both.sum(1, keepdims=True) + 0.2 * member + 1e-6 * rng.random((n, parts))
    return part


def learn_router(vectors: np.ndarray, wanted: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Softmax classifier from a vector to its share in each part (the columns of ``wanted``); a row's sum is its weight."""
    weight = wanted.sum(1, keepdims=True)
    x, y, parts = np.column_stack((vectors, np.ones(len(vectors)))), wanted, wanted.shape[1]
    weights, speed, square = np.zeros((x.shape[1], parts)), 0.0, 0.0
    for step in range(1, steps + 1):
        raw = x @ weights
        p = np.exp(raw - raw.max(1, keepdims=True))
        slope = x.T @ (p / p.sum(1, keepdims=True) * weight - y) / len(x) + 1e-5 * weights
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights[:-1], weights[-1]


def learn_partitions(vectors: np.ndarray, parts: int, recall: float = RECALL) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """The router, and how many parts a query must visit to find that share of the largest inner products."""
    if parts == 1:
        return (np.zeros((vectors.shape[1] + 1, 1)), np.zeros(1)), 1
    stored, asked = filed_as(vectors, np.linalg.norm(vectors, axis=1).max()), asked_as(vectors)
    graph = neighbour_graph(vectors)
    member = np.eye(parts)[balanced_partition(stored, graph, parts)]
    unseen = len(vectors) // 6
    # A row should go where it is a member, a query where its neighbours are.
    weights, offset = learn_router(np.concatenate((stored[unseen:], asked[unseen:])), np.concatenate((0.6 * member[unseen:], 1.4 * member[graph[unseen:]].mean(1))))
    turn = np.argsort(np.argsort(-(asked[:unseen] @ weights + offset), axis=1, kind="stable"), axis=1)  # when a query visits each part
    home = np.argmax(stored @ weights + offset, axis=1)
    found = np.take_along_axis(turn, home[graph[:unseen]], 1)
    return (weights, offset), next(v for v in range(1, parts + 1) if v == parts or (found < v).mean() >= recall)


def in_blocks(rows: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``block`` and ``query_block``: each row of a part meets each query of it in one pair of blocks.

    Blocks hold about ``BLOCK`` rows and ``BLOCK`` queries at most, however large a part is.
    """
    def count(df: DataFrame) -> int:
        return -(-(df.groupBy("part").count().agg(F.max("count")).first()[0] or 1) // BLOCK)

    def own(blocks: int):
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def each(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    row_blocks, query_blocks = count(rows), count(queries)
    return (rows.withColumn("block", own(row_blocks)).withColumn("query_block", each(query_blocks)),
            queries.withColumn("query_block", own(query_blocks)).withColumn("block", each(row_blocks)))


def nearest(df: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            parts: int = PARTS, recall: float = RECALL, sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``df`` with the largest inner products found.

    ``queries`` has the same two columns; a row never finds itself. Ties go to the
    smaller id. Vectors that are NULL, all zero, hold a NULL or non-finite number, or are
    not as long as most sampled ones take no part. Equal vectors are compared once: of a
    group only the k + 1 smallest ids can be among the nearest. A row that occurs several
    times with the same id and vector counts once.
    """
    spark = df.sparkSession
    ship_package(spark)

    def sound(source: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
        return source.select(F.col(vec_id).cast("long").alias("id"), values.alias("v")).where(F.col("id").isNotNull() & good)

    rows, asked = sound(df), sound(queries)
    drawn = [r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample).collect()]  # bounded by the parameter
    if not drawn:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    length = int(np.median([len(v) for v in drawn]))
    vectors = np.array([v for v in drawn if len(v) == length])
    longest = float(np.linalg.norm(vectors, axis=1).max())
    parts = max(1, min(parts, len(vectors) // 50))
    router_model, visits = learn_partitions(vectors, parts, recall)
    model = spark.sparkContext.broadcast(router_model)  # of fixed size

    def router(count: int, stored: bool):
        @F.pandas_udf("array<int>")
        def likely(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:

            weights, offset = model.value
            for values in batches:
                if not len(values):
                    yield pd.Series([], dtype=object)
                    continue
                x = np.stack(values.to_numpy())
                raw = (filed_as(x, longest) if stored else asked_as(x)) @ weights + offset
                yield pd.Series(list(np.argsort(-raw, axis=1, kind="stable")[:, :count].astype(np.int32)))

        return likely("v")

    same = Window.partitionBy("v").orderBy("id")
    fits = F.size("v") == length
    first_ids = rows.where(fits).withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= k + 1)
    distinct = first_ids.withColumn("before", F.lag("id").over(same)).where("before is null or before <> id").drop("place", "before")
    filed = cut_lineage(distinct.withColumn("part", router(1, True)[0]), spark, "nearest-rows")
    placed, routed = in_blocks(filed, asked.where(fits).distinct().withColumn("part", F.explode(router(visits, False))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            order = np.argsort(right["id"].to_numpy(), kind="stable")
            ids, x = right["id"].to_numpy()[order], np.stack(right["v"].to_numpy())[order]
            for low in range(0, len(left), 1000):
                own = left["id"].to_numpy()[low:low + 1000]
                score = np.stack(left["v"].to_numpy()[low:low + 1000]) @ x.T
                score[own[:, None] == ids[None, :]] = -np.inf
                best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                value = np.take_along_axis(score, best, 1)
                real = value > -np.inf
                found.append(pd.DataFrame({"query_id": np.repeat(own, real.sum(1)), "vec_id": ids[best][real], "score": value[real]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})

    close = routed.groupBy("part", "block", "query_block").cogroup(placed.groupBy("part", "block", "query_block")).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all rows of ``embeddings``."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
