"""Packing documents into training sequences of fixed length by best-two-fit."""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored
from contrail.llm.word_ids import vocabulary_path, word_encoder
from contrail.session import ship_package
from contrail.sources.tables import table_path

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("part", pa.int32()),
        ("nth", pa.int64()),
    ]
)


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: str, size: int, separator: int) -> Iterator[pa.RecordBatch]:
    """Pieces of at most ``size`` tokens; ``nth`` counts a partition's pieces of one length from 0."""
    encoder = word_encoder(vocabulary)
    end = separator.to_bytes(4, "little")
    part = TaskContext.get().partitionId()
    seen: Counter[int] = Counter()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(text.as_py()) + end
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                cut = ids[at : at + 4 * size]
                length = len(cut) // 4
                rows.append((doc_id, piece, at // 4, length, zlib.crc32(cut), part, seen[length]))
                seen[length] += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)


class Lengths:
    """The unpacked pieces, as counts by length."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: count for length, count in counts.items() if count}
        self.order = sorted(self.counts)

    def largest(self, most: int) -> int:
        """The greatest length up to ``most``, or 0."""
        at = bisect.bisect_right(self.order, most)
        return self.order[at - 1] if at else 0

    def take(self, length: int, count: int = 1) -> None:
        self.counts[length] = self.counts.get(length, 0) - count
        if not self.counts[length]:
            del self.counts[length]
            self.order.remove(length)

    def put(self, length: int) -> None:
        if length not in self.counts:
            bisect.insort(self.order, length)
        self.counts[length] = self.counts.get(length, 0) + 1

    def closest_pair(self, gap: int) -> tuple[int, int]:
        """Two pieces whose sum comes closest to ``gap`` from below, or (0, 0)."""
        best, low, high = (0, 0), 0, bisect.bisect_right(self.order, gap) - 1
        while low <= high:
            small, large = self.order[low], self.order[high]
            if small + large > gap or low == high and self.counts[small] < 2:
                high -= 1
                continue
            if small + large > sum(best):
                best = (small, large)
            low += 1
        return best


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Sequences as (lengths in order, how many alike).

    A sequence is filled greedily with the largest pieces that fit. If a gap is left, its smallest piece gives
    way to the two unpacked ones that fill the widened gap best, where they fill more. While enough pieces of
    the same lengths remain, the same choice is repeated at once, so the work depends on the number of
    distinct lengths and not on the number of pieces.
    """
    left, packed = Lengths(counts), []
    while left.order:
        row, gap = [], size
        while gap and (length := left.largest(gap)):
            row.append(length)
            left.take(length)
            gap -= length
        if gap and len(row) > 1:
            smallest = row[-1]
            left.put(smallest)
            pair = left.closest_pair(gap + smallest)
            row[-1:] = sorted(pair, reverse=True) if sum(pair) > smallest else [smallest]
            for length in row[-2:] if sum(pair) > smallest else [smallest]:
                left.take(length)
        need = Counter(row)
        again = min(left.counts.get(length, 0) // count for length, count in need.items())
        if again:
            for length, count in need.items():
                left.take(length, again * count)
        packed.append((row, again + 1))
    return packed


def _places(packed: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each run of like sequences and each of its pieces: length, rank of the first such piece, place."""
    rows, used, sequence = [], Counter(), 0
    for row, alike in packed:
        offset = 0
        for length in row:
            rows.append((length, used[length], used[length] + alike - 1, sequence, offset))
            used[length] += alike
            offset += length
        sequence += alike
    return rows


def pack_documents(df: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID) -> DataFrame:
    """Every piece of every text with its place in a sequence of at most ``size`` tokens.

    ``df`` needs ``doc_id`` and ``text``; other columns are ignored. Each text is followed by the separator;
    null and empty texts are just that. Only texts longer than a sequence are cut. The plan is made from the
    number of pieces of each length (at most ``size`` counts), so it is one plan for the whole input. Repeated
    rows are packed each by itself. No rows give no rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    cut = df.select("doc_id", "text").mapInArrow(
        partial(_cut, vocabulary=vocabulary, size=size, separator=separator),
        "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long",
    )
    pieces = stored(cut, "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    totals = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    lookup = PlaceLookup(_places(pack_lengths(totals, size)))
    ranked = pieces.join(bases, ["part", "length"]).withColumn("rank", F.col("base") + F.col("nth"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        lookup, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


class PlaceLookup:
    """Gives each piece its sequence and offset from its length and its rank among pieces of that length."""

    def __init__(self, places: list[tuple[int, int, int, int, int]]):
        table = np.array(sorted(places), np.int64).reshape(-1, 5)
        self.length, self.first, _, self.sequence, self.offset = table.T.copy()

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.searchsorted(self.length, np.arange(self.length[-1] + 2 if len(self.length) else 1))
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.empty(len(length), np.int64)
            for value in np.unique(length):
                low, high = bounds[value], bounds[value + 1]
                same = length == value
                at[same] = low + np.searchsorted(self.first[low:high], rank[same], "right") - 1
            columns = [*batch.columns[:5], pa.array(self.sequence[at] + rank - self.first[at]), pa.array(self.offset[at])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2,048 tokens as best-two-fit finds."""
    return pack_documents(spark.read.parquet(table_path(base_dir, "documents")), vocabulary_path())
