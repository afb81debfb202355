"""Exact top-k search by inner product with a KD-tree for each shard of the vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored
from contrail.session import ship_package
from contrail.sources.tables import table_path

NEIGHBOURS = 20
QUERY_STEP = 20
SCALE = 64
# Rows of one shard's tree, queries searched together, and rows of a leaf.
SHARD_ROWS = 4096
QUERY_ROWS = 1024
LEAF_ROWS = 128


class KdTree:
    """Median splits along the widest side, with the tight bounding box of each node."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        lows, highs = [], []
        order = np.argsort(ids, kind="stable")
        todo = [(0, len(ids), -1, 0)]
        while todo:
            first, last, parent, side = todo.pop()
            node = len(self.spans)
            part = rows[order[first:last]]
            low, high = part.min(0), part.max(0)
            self.spans.append((first, last))
            self.children.append(None)
            lows.append(low)
            highs.append(high)
            if parent >= 0:
                pair = self.children[parent] or (0, 0)
                self.children[parent] = (node, pair[1]) if side == 0 else (pair[0], node)
            axis = int(np.argmax(high - low))
            if last - first > LEAF_ROWS and high[axis] > low[axis]:
                middle = (last - first) // 2
                order[first:last] = order[first:last][np.argsort(part[:, axis], kind="stable")]
                todo += [(first, first + middle, node, 0), (first + middle, last, node, 1)]
        self.ids, self.rows = ids[order], rows[order]
        self.low, self.high = np.array(lows), np.array(highs)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query the ids and scores that can be among its ``k`` best, best first.

        Nodes are visited by their box's greatest possible score until it falls below the k-th score, which
        starts at ``known`` from other shards. Equal scores are still followed, as smaller ids win ties.
        """
        reach = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for at, query in enumerate(queries):
            bound, best = known[at], reach[at]
            ids, scores = np.empty(0, np.int64), np.empty(0)
            heap = [(-best[0], 0)]
            while heap and -heap[0][0] >= bound:
                node = heapq.heappop(heap)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        if best[child] >= bound:
                            heapq.heappush(heap, (-best[child], child))
                    continue
                first, last = self.spans[node]
                found = self.rows[first:last] @ query
                near = (found >= bound) & (self.ids[first:last] != own[at])
                ids, scores = np.append(ids, self.ids[first:last][near]), np.append(scores, found[near])
                if len(ids) > k:
                    top = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[top], scores[top]
                if len(ids) == k:
                    bound = max(bound, scores.min())
            top = np.lexsort((ids, -scores))[:k]
            yield at, ids[top], scores[top]


def _search(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    if queries.empty or rows.empty:
        return empty
    tree = KdTree(rows["vec_id"].to_numpy(np.int64), np.stack(rows["vector"]).astype(np.float64))
    own = queries["query_id"].to_numpy(np.int64)
    vectors = np.stack(queries["query"]).astype(np.float64)
    found = [
        pd.DataFrame({"query_id": own[at], "vec_id": ids, "score": scores.astype(np.int64)})
        for at, ids, scores in tree.search(vectors, own, k, queries["bound"].to_numpy(np.float64))
        if len(ids)
    ]
    return pd.concat(found, ignore_index=True) if found else empty


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_products(queries: DataFrame, rows: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each query its ``k`` rows of largest inner product, except the row of its own id; ties go to the smaller id.

    ``queries`` has query_id and vector, ``rows`` has vec_id and vector, with whole numbers of equal dimension and
    no nulls. Rows go to shards of about 4,096 by a hash of their id, queries to blocks of about 1,024, and each
    pair of a block and a shard is one task's work. Every block first searches one shard; the k-th score found
    there bounds its search of all others. No queries or no rows give no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shards = -(-rows.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    queries = queries.select("query_id", F.col("vector").alias("query"), block.alias("block"))

    def search(asked: DataFrame, among: DataFrame) -> DataFrame:
        pairs = asked.groupBy("shard", "block").cogroup(among.groupBy("shard", "block"))
        return pairs.applyInPandas(partial(_search, k=k), "query_id long, vec_id long, score long")

    home = F.pmod(F.col("block"), F.lit(shards)).cast("int")
    met = rows.withColumn("block", every(blocks))
    first = stored(
        search(queries.select("*", home.alias("shard"), F.lit(float("-inf")).alias("bound")), met.filter(F.col("shard") == home)),
        "nearest",
    )
    bounds = _best(first, k).filter(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("bound"))
    bounded = queries.join(bounds, "query_id", "left").fillna(float("-inf"), ["bound"])
    others = bounded.withColumn("shard", every(shards)).filter(F.col("shard") != home)
    found = first.unionByName(search(others, met.filter(F.col("shard") != home)))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def usable_vectors(df: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that have both, with finite components only.

    Products need vectors of one length: those of another than the table's most frequent one (of equals, the greater) are left out.
    """
    value = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0)
    vectors = df.select("vec_id", "embedding").filter(whole).filter(~F.exists("embedding", value))
    length = F.size("embedding")
    lengths = vectors.groupBy(length.alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    return vectors.filter(length == F.lit(usual))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding, exactly, on components rounded down to 1/64."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    vectors = usable_vectors(spark.read.parquet(table_path(base_dir, "embeddings"))).select("vec_id", whole.alias("vector"))
    queries = vectors.filter(F.col("vec_id") % QUERY_STEP == 0).withColumnRenamed("vec_id", "query_id")
    return top_products(queries, vectors)
