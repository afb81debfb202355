"""Drawing the documents that look most like a target text collection, by importance weights over hashed features."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.storage import stored
from contrail.operators.numbering import number_rows
from contrail.session import ship_package
from contrail.sources.tables import table_path

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# Keys left between the bounds of the cutoff when they are few enough to be sorted at once.
SETTLED_KEYS = 10_000
# Bytes of words stay, A to Z as small letters; all others end a word. Bytes from 128 belong to longer characters.
_WORD_BYTES = bytes(at + 32 if 65 <= at <= 90 else at if 48 <= at <= 57 or 97 <= at <= 122 or at >= 128 else 32 for at in range(256))


def text_features(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each word and each pair of neighbours."""
    words = (text or b"").translate(_WORD_BYTES).split()
    single = list(map(crc32, words))
    double = list(map(crc32, words[1:], map(crc32, repeat(b" "), single)))
    return len(words), np.array(single + double, np.int64) % BUCKETS


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    return (text.as_buffer().to_pybytes() if text.is_valid else None for text in column)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in _texts(batch.column(0)):
            total += np.bincount(text_features(text)[1], minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket. One row a bucket reaches the driver."""
    counted = texts.select("text").mapInArrow(_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the source."""
    s_all, t_all = int(source.sum()), int(target.sum())
    ratios = ((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS)) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def random_bonus(doc_id: int | None) -> int:
    """Thousandths of a Gumbel value from the id's hash: the highest sums are then a draw without replacement."""
    drawn = int(hashlib.sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _scores(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
            words, buckets = text_features(text)
            weight = int(gains[buckets].sum()) // len(buckets) if words else 0
            rows.append((doc_id, len(buckets), weight, weight + random_bonus(doc_id), words >= LEAST_WORDS))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "n_features", "weight", "score", "long"])


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The middle key of a partition, with the number of its keys."""
    held = [(np.asarray(batch.column(0)), np.asarray(batch.column(1))) for batch in batches if batch.num_rows]
    if held:
        first, second = map(np.concatenate, zip(*held))
        middle = np.lexsort((second, first))[len(first) // 2]
        yield pa.RecordBatch.from_pydict({"first": first[[middle]], "second": second[[middle]], "n": [len(first)]})


def up_to(key: tuple[int, int], inclusive: bool = True) -> Column:
    """Whether a row's key (first, second) comes before ``key``, or is it."""
    second = F.col("second") <= key[1] if inclusive else F.col("second") < key[1]
    return (F.col("first") < key[0]) | ((F.col("first") == key[0]) & second)


def key_at(keys: DataFrame, place: int) -> tuple[int, int]:
    """The key (``first``, ``second``) at ``place``, from 1, in ascending order.

    Each round takes the median of every partition's remaining keys and their median weighted by the partitions' sizes. At
    least a quarter of the keys lies on either side of it, and the side without the sought one goes. One row a
    partition reaches the driver, and at last a bounded number of keys.
    """
    left = keys.select("first", "second")
    remaining = left.count()
    while remaining > SETTLED_KEYS:
        medians = sorted(map(tuple, left.mapInArrow(_medians, "first long, second long, n long").collect()))
        sizes = np.cumsum([n for _, _, n in medians])
        pivot = medians[int(np.searchsorted(sizes, (remaining + 1) // 2))][:2]
        below, within = left.agg(F.count_if(up_to(pivot, inclusive=False)), F.count_if(up_to(pivot))).first()
        if below < place <= within:
            return pivot
        if place <= below:
            left, remaining = left.filter(up_to(pivot, inclusive=False)), below
        else:
            left, remaining, place = left.filter(~up_to(pivot)), remaining - within, place - within
    return sorted(map(tuple, left.collect()))[place - 1]


def draw_similar(df: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """Each document's features, weight, score and, if it is among the ``percent`` drawn, its rank.

    ``df`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are ignored. Texts without words have
    no features and weight 0. Documents of fewer than 20 words are never drawn. Equal scores rank by id, rows
    without an id last; rows that share an id and text have equal scores and a rank each. No rows give no rows.
    """
    ship_package(df.sparkSession)
    gains = bucket_gains(bucket_counts(df), bucket_counts(target))
    scored = df.select("doc_id", "text").mapInArrow(
        partial(_scores, gains=gains), "doc_id long, n_features long, weight long, score long, long boolean"
    )
    last = F.lit(int(np.iinfo(np.int64).max))
    rows = stored(scored.withColumns({"first": -F.col("score"), "second": F.coalesce("doc_id", last)}), "scores")
    eligible = rows.filter("long")
    places = eligible.count() * percent // 100
    columns = ("doc_id", "n_features", "weight", "score")
    if not places:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    within = F.col("long") & up_to(key_at(eligible, places))
    ranked = number_rows(rows.filter(within), [F.col("first"), F.col("second")], "rank", start=1)
    # Only rows with the cutoff's own key can come after the last place.
    rank = F.when(F.col("rank") <= places, F.col("rank")).cast("long").alias("rank")
    return ranked.select(*columns, rank).unionByName(rows.filter(~within).select(*columns, F.lit(None).cast("long").alias("rank")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, with a quarter of them drawn for their likeness to the benchmark's texts."""
    documents, benchmark = (spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "benchmark"))
    return draw_similar(documents, benchmark)
