"""Approximate nearest neighbours: lists around centroids, scanned by an adaptive number of dimensions."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.kd_search import usable_vectors
from contrail.llm.storage import stored
from contrail.session import ship_package
from contrail.sources.tables import table_path

NEIGHBOURS = 20
QUERY_STEP = 20
# Centroids are fitted on about this many vectors; all vectors are indexed.
SAMPLE_ROWS = 20_000
# Vectors of a list on average, and the share of lists (at least the number) that a query probes. Directions of
# near-isotropic vectors hardly cluster, so their neighbours are spread over most lists, however many there are.
LIST_ROWS = 1000
PROBED_SHARE = 0.75
PROBED_LISTS = 8
# A list's rows, and its queries, are searched in blocks of about these sizes.
BLOCK_ROWS = 2048
BLOCK_QUERIES = 512
COLUMNS = 16
# Standard errors by which a partial distance must exceed the k-th distance to abandon a candidate.
CONFIDENCE = 2.1


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, after which any few columns sample a vector's length evenly."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, dimensions)))[0]


def raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component that makes them equally long, so the largest product is the least distance."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.hstack([vectors, rest[:, None]])


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Means of ``lists`` groups of the sample's distinct vectors."""
    distinct = np.unique(sample, axis=0)
    centroids = distinct[np.random.default_rng(7).permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        nearest = np.argmin((centroids**2).sum(1) - 2 * distinct @ centroids.T, axis=1)
        sums, counts = np.zeros_like(centroids), np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, distinct)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def _assign(batches: Iterator[pd.DataFrame], centroids: np.ndarray, longest: float, probes: int) -> Iterator[pd.DataFrame]:
    """Each vector once, with its ``probes`` nearest lists; a query's own length does not matter, so it is not raised."""
    for batch in batches:
        for first in range(0, len(batch), BLOCK_ROWS):
            block = batch.iloc[first : first + BLOCK_ROWS]
            vectors = np.stack(block["embedding"]).astype(np.float64)
            vectors = raised(vectors, longest) if probes == 1 else np.hstack([vectors, np.zeros((len(vectors), 1))])
            order = np.argsort((centroids**2).sum(1) - 2 * vectors @ centroids.T, axis=1, kind="stable")[:, :probes]
            yield block.assign(lists=list(order.astype(np.int32)))


def scan(query: np.ndarray, columns: np.ndarray, k: int, bound: float) -> np.ndarray:
    """Positions of the rows of a list that may be among the query's ``k`` nearest.

    ``columns`` holds the rotated rows, a dimension a line. Block after block of dimensions, a row goes on only
    while its distance so far, scaled to all dimensions, is not significantly above ``bound``.
    """
    dimensions = len(columns)
    alive, partial_sums = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for first in range(0, dimensions, COLUMNS):
        block = columns[first : first + COLUMNS]
        block = block if len(alive) == columns.shape[1] else block[:, alive]
        apart = block - query[first : first + COLUMNS, None]
        partial_sums = partial_sums + np.einsum("ij,ij->j", apart, apart)
        seen = min(first + COLUMNS, dimensions)
        if seen < dimensions:
            stays = partial_sums * dimensions / seen <= bound * (1 + CONFIDENCE / np.sqrt(seen)) ** 2
            alive, partial_sums = alive[stays], partial_sums[stays]
    return alive[partial_sums <= bound * (1 + 1e-9) + 1e-9]


def _search(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame, k: int, longest: float) -> pd.DataFrame:
    owners, found, products = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    if len(queries) and len(rows):
        rows = rows.sort_values("vec_id", ignore_index=True)
        ids, vectors = rows["vec_id"].to_numpy(np.int64), np.stack(rows["embedding"]).astype(np.float64)
        turn = rotation(vectors.shape[1] + 1)
        turned = raised(vectors, longest) @ turn
        columns = np.ascontiguousarray(turned.T)
        for own, vector, known in zip(queries["query_id"], queries["query"], queries["known"]):
            vector = np.asarray(vector, np.float64)
            query = np.append(vector, 0.0) @ turn
            # The k-th distance in nearer lists, or else among the first rows, bounds the scan of all.
            bound = longest**2 + vector @ vector - 2 * known
            if bound == np.inf:
                start = ((turned[: 8 * k] - query) ** 2).sum(1)[ids[: 8 * k] != own]
                bound = np.partition(start, k - 1)[k - 1] if len(start) >= k else np.inf
            near = scan(query, columns, k, bound)
            near = near[ids[near] != own]
            scores = (vectors[near] * vector).sum(1)
            top = np.lexsort((ids[near], -scores))[:k]
            owners.append(np.full(len(top), own, np.int64))
            found.append(ids[near][top])
            products.append(scores[top])
    return pd.DataFrame({"query_id": np.concatenate(owners), "vec_id": np.concatenate(found), "score": np.concatenate(products)})


def nearest_products(queries: DataFrame, rows: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each query about its ``k`` rows of largest inner product, except its own id's; ties go to the smaller id.

    ``queries`` has query_id and embedding, ``rows`` has vec_id and embedding, all finite and of one dimension.
    Centroids come from a bounded sample, and every row is in a list. Large lists are searched in blocks of rows and
    of queries, so equal vectors never meet in one task. A query's nearest lists are searched first; from the others
    come only rows that reach the k-th score found there. No queries or no rows give no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    count, longest = rows.agg(F.count("*"), F.max(length)).first()
    lists = max(1, min(SAMPLE_ROWS // 20, count // LIST_ROWS))
    picked = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1e6 * min(1.0, SAMPLE_ROWS / max(1, count)))
    sample = [row["embedding"] for row in picked.select("embedding").collect()]
    if not sample:
        return queries.limit(0).selectExpr("query_id", "0 AS rank", "query_id AS vec_id", "0D AS score")
    centroids = fit_centroids(raised(np.array(sample, np.float64), longest), lists)
    probes = min(len(centroids), max(PROBED_LISTS, math.ceil(PROBED_SHARE * len(centroids))))
    assigned = lambda df, key, count: stored(
        df.select(key, "embedding").mapInPandas(partial(_assign, centroids=centroids, longest=longest, probes=count), f"{key} long, embedding array<float>, lists array<int>"),
        "lists",
    )
    listed = assigned(rows, "vec_id", 1).select("vec_id", "embedding", F.col("lists")[0].alias("list"))
    # A query is repeated for its lists only here, row by row, and not in a Python worker's memory.
    probing = assigned(queries, "query_id", probes).select("query_id", F.col("embedding").alias("query"), F.posexplode("lists").alias("turn", "list"))
    blocks = lambda df, size, name: df.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")

    def search(asked: DataFrame) -> DataFrame:
        sizes = F.broadcast(blocks(listed, BLOCK_ROWS, "row_blocks").join(blocks(asked, BLOCK_QUERIES, "query_blocks"), "list"))
        left = asked.join(sizes, "list").select("list", "query_id", "query", "known", own("query_id", "query_blocks").alias("q"), each("row_blocks").alias("r"))
        right = listed.join(sizes, "list").select("list", "vec_id", "embedding", own("vec_id", "row_blocks").alias("r"), each("query_blocks").alias("q"))
        pairs = left.groupBy("list", "q", "r").cogroup(right.groupBy("list", "q", "r"))
        return pairs.applyInPandas(partial(_search, k=k, longest=longest), "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    unknown = F.lit(float("-inf"))
    found = search(probing.filter(F.col("turn") < PROBED_LISTS).withColumn("known", unknown))
    if probes > PROBED_LISTS:
        near = stored(best(found), "nearest")
        bounds = near.filter(F.col("rank") == k).select("query_id", F.col("score").alias("known"))
        others = probing.filter(F.col("turn") >= PROBED_LISTS).join(bounds, "query_id", "left").withColumn("known", F.coalesce("known", unknown))
        found = near.drop("rank").unionByName(search(others))
    return best(found)


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """About the 20 nearest of every 20th embedding, by inner product."""
    vectors = usable_vectors(spark.read.parquet(table_path(base_dir, "embeddings"))).filter(F.exists("embedding", lambda x: x != 0))
    queries = vectors.filter(F.col("vec_id") % QUERY_STEP == 0).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("embedding"))
    return nearest_products(queries, vectors)
