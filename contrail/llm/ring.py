"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib
import json
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources.tables import table_path

SHARDS = 40
VIRTUAL_NODES = 256
# The ring has 2 to this power places.
RING_BITS = 60
_CELLS = "array<struct<_cell:bigint,_before:int,_places:array<bigint>>>"
_ROUTES = "array<struct<_arc:int,_first:bigint,_last:bigint,_shard:int,_slot:bigint>>"


def ring_places(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Place and shard of each virtual node, clockwise. A shard's places do not depend on how many other shards there are."""
    return sorted(
        (int(hashlib.md5(f"{shard}/{node}".encode()).hexdigest(), 16) >> (128 - RING_BITS), shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def ring_nodes(shards: int, virtual_nodes: int) -> list[int]:
    """The shard of each virtual node, clockwise."""
    return [shard for _, shard in ring_places(shards, virtual_nodes)]


def ring_cells(places: list[int], bits: int) -> list[tuple[int, int, list[int]]]:
    """The ring cut into 2 ** ``bits`` equal cells: (cell, how many nodes lie before it, the places of those in it)."""
    inside: list[list[int]] = [[] for _ in range(1 << bits)]
    for place in places:
        inside[place >> (RING_BITS - bits)].append(place)
    before = [0, *accumulate(map(len, inside))]
    return [(cell, before[cell], found) for cell, found in enumerate(inside)]


def ring_routes(loads: dict[int, int], nodes: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the keys of each arc go when no shard may hold more than its even part.

    ``loads`` counts the keys of each arc. All arcs fill their own shard first; what finds it full moves on
    to the next virtual node clockwise, lap by lap, until everything has a place. Returns
    (arc, first rank, last rank, shard, slot of the first rank); ranks count an arc's keys from 0.
    """
    total = sum(loads.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    routes = []
    waiting = [(arc, arc, 0, count) for arc, count in sorted(loads.items()) if count]
    while waiting:
        moved = []
        for arc, node, first, count in waiting:
            shard = nodes[node]
            taken = min(count, room[shard] - filled[shard])
            if taken:
                routes.append((arc, first, first + taken - 1, shard, filled[shard]))
                filled[shard] += taken
            if taken < count:
                moved.append((arc, (node + 1) % len(nodes), first + taken, count - taken))
        waiting = moved
    return routes


def _table(spark: SparkSession, rows: list[tuple], schema: str, names: tuple[str, ...]) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([dict(zip(names, row)) for row in rows])), schema)))


def shard_rows(
    df: DataFrame, key: str, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard); shard sizes differ by one row at most.

    A key's hash is its place on the ring, and the next virtual node clockwise names its shard. Only the number of
    keys per arc reaches the driver (shards x virtual nodes counts, whatever the input's size). Adding a shard
    moves the keys of its new arcs and the few that overflow. Rows with equal keys (null is a key too) keep
    their own slots, in no fixed order among themselves. An empty table gives no rows. Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    spark = df.sparkSession
    ring = ring_places(shards, virtual_nodes)
    nodes = [shard for _, shard in ring]
    bits = len(ring).bit_length()
    cells = _table(spark, ring_cells([place for place, _ in ring], bits), _CELLS, ("_cell", "_before", "_places"))
    place = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - RING_BITS)
    passed = F.size(F.filter("_places", lambda node: node < F.col("_place")))
    # Packed, the input's columns can have any names.
    placed = (
        df.select(F.struct(*df.columns).alias("_row"), F.col(key).alias("_key"), place.alias("_place"))
        .withColumn("_cell", F.shiftright("_place", RING_BITS - bits))
        .join(F.broadcast(cells), "_cell")
        .withColumn("_arc", F.pmod(F.col("_before") + passed, F.lit(len(ring))))
        .drop("_cell", "_before", "_places")
    )
    loads = {row["_arc"]: row["count"] for row in placed.groupBy("_arc").count().collect()}
    table = _table(spark, ring_routes(loads, nodes, shards), _ROUTES, ("_arc", "_first", "_last", "_shard", "_slot"))
    rank = F.row_number().over(Window.partitionBy("_arc").orderBy("_place", "_key")) - F.lit(1)
    routed = placed.withColumn("_rank", rank).join(F.broadcast(table), "_arc")
    return routed.filter(F.col("_rank").between(F.col("_first"), F.col("_last"))).select(
        *[F.col("_row")[name].alias(name) for name in df.columns if name not in ("shard", "slot")],
        F.col("_shard").alias("shard"),
        (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"),
    )


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt to 40 shards of equal row counts, with each text's size and checksum.

    A null text counts as empty. The text itself is read once and never shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = spark.read.parquet(table_path(base_dir, "documents")).select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_rows(sized, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
