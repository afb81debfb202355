"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them, full sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.storage import stored
from contrail.session import ship_package
from contrail.sources.tables import table_path

SHINGLE_WORDS = 5
# Documents with at least this share of shingles in common, in per cent, are linked.
SIMILARITY = 75
# A pair at that similarity misses all bands with a chance below one in ten million.
BANDS, BAND_ROWS = 32, 3
# MinHash samples of a sketch, one for each part of the hash range, and bits they are folded into.
SAMPLE_BITS, SKETCH_BITS = 9, 1024
# Candidates are dropped if their estimated similarity is this many standard errors below the threshold.
SAFE_ERRORS = 4
# Documents drawn from each bucket to be compared with all others in it.
STARS = 3
# Document ids, of 8 bytes each, that may be sent to all executors.
SENT_IDS = 1_000_000
SKETCH = ("sketch", "samples", "n_shingles")
_RANDOM = np.random.default_rng(11)
_MULTIPLIERS = _RANDOM.integers(1, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_KEYS = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct runs of five words, in lower-case ASCII letters.

    Shorter texts are one run; null and blank ones have none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE_WORDS:
        hashes = np.pad(hashes, (0, SHINGLE_WORDS - len(words))) if words else hashes
    runs = max(0, len(hashes) - SHINGLE_WORDS + 1)
    return np.unique(_mixed(sum((hashes[i : i + runs] * key for i, key in enumerate(_WORD_KEYS)), np.zeros(runs, np.uint64))))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key a band from the set's MinHash values; equal keys make two documents candidates."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 4096):
        least = np.minimum(least, (_MULTIPLIERS[:, None] * shingles[None, first : first + 4096]).min(1))
    rows = _mixed(least).reshape(BANDS, BAND_ROWS)
    return _mixed(rows[:, 0] + rows[:, 1] * np.uint64(3) + rows[:, 2] * np.uint64(5) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)


def odd_sketch(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The parity bitmap of the set's MinHash samples, and their number."""
    part = shingles >> np.uint64(64 - SAMPLE_BITS)
    samples = shingles[np.append(True, part[1:] != part[:-1])[: len(shingles)]]
    places = (_mixed(samples) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=SKETCH_BITS) & 1).view(np.int64), len(samples)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            shingles = shingle_set(text.as_py())
            if len(shingles):
                sketch, samples = odd_sketch(shingles)
                whole = xxhash.xxh3_128_digest(shingles.tobytes())
                rows.append((doc_id, len(shingles), whole, band_keys(shingles), sketch, samples))
            else:
                rows.append((doc_id, 0, None, None, None, 0))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
            ["doc_id", "n_shingles", "whole", "bands", "sketch", "samples"],
        )


def _likely(a: str, b: str) -> Column:
    """Whether two odd sketches leave it open that the documents are linked.

    They imply a similarity: the count of differing bits tells how many samples differ. A small set leaves parts of the hash range empty, so that fewer samples differ than in a large one. The
    factor makes up for that, exactly so at the similarity that links documents. The error comes from the shingles
    that are not among the samples, and from samples that fall on the same bit.
    """
    bits = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{a}_sketch")[i].bitwiseXOR(F.col(f"{b}_sketch")[i])) for i in range(SKETCH_BITS // 64)])
    differ = F.log(F.greatest(1 - 2 * bits / F.lit(SKETCH_BITS), F.lit(1e-3))) * F.lit(-SKETCH_BITS / 2)
    load = (F.col(f"{a}_n_shingles") + F.col(f"{b}_n_shingles")) / F.lit(2 << SAMPLE_BITS)
    empty, empty_in_both = F.exp(-load), F.exp(-load * F.lit(200 / (100 + SIMILARITY)))
    factor = 2 * (1 - empty) / ((1 - empty_in_both) * (2 - empty))
    samples = (F.col(f"{a}_samples") + F.col(f"{b}_samples")) / 2
    least = SIMILARITY / 100
    unsampled = least * (1 - least) * (1 / samples - F.lit(1 / (1 << SAMPLE_BITS)) / load)
    same_bit = 3e-4 * F.pow(samples / F.lit(1 << SAMPLE_BITS), F.lit(2))
    return 1 - factor * differ / (2 * samples) >= least - SAFE_ERRORS * F.sqrt(unsampled + same_bit)


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def documents_in(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents with these ``ids``, one a document.

    While the ids are few they are sent to where the texts are read; only beyond that are texts shuffled.
    """
    few = ids.count() <= SENT_IDS
    return df.select("doc_id", "text").join(F.broadcast(ids) if few else ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def shingle_sets(ids: DataFrame, df: DataFrame) -> DataFrame:
    """The full shingle sets of the documents with these ``ids``, whose texts are read again, each once."""
    needed = stored(ids.distinct(), "paired")
    return stored(documents_in(df, needed).mapInArrow(_shingled, "doc_id long, shingles array<long>"), "sets")


def _alike(a: str, b: str) -> Column:
    """Whether two full shingle sets are similar enough for a link."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= SIMILARITY * (F.size(a) + F.size(b) - common)


def confirmed_links(pairs: DataFrame, df: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sets = shingle_sets(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), df)
    a, b = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    return stored(pairs.join(a, "a").join(b, "b").filter(_alike("a_set", "b_set")).select("a", "b"), "links")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``label``, the smallest id reachable over the links, for each document that has one.

    Labels pass along links and then jump to their label's label, so long chains take few rounds.
    """
    ends = stored(links.filter("a != b").select("a", "b").union(links.filter("a != b").select("b", "a")).distinct(), "links")
    labels = stored(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "doc_id"), "labels")
    while True:
        near = labels.select(F.col("doc_id").alias("b"), F.col("label").alias("near"))
        least = ends.join(near, "b").groupBy("a").agg(F.min("near").alias("near")).withColumnRenamed("a", "doc_id")
        passed = labels.join(least, "doc_id").select("doc_id", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        jump = labels.select(F.col("doc_id").alias("label"), F.col("label").alias("further"))
        moved = stored(passed.join(jump, "label", "left").select("doc_id", F.least("label", "further").alias("label"), "old"), "labels")
        labels = moved.select("doc_id", "label")
        if moved.filter("label < old").isEmpty():
            return labels


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def star_pairs(buckets: DataFrame) -> DataFrame:
    """Each document with a few drawn from each of its buckets.

    The draw goes by the documents' hashes, so that a group of copies meets the same few documents in all its buckets.
    """
    drawn = [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(turn))) for turn in range(STARS)]
    heads = buckets.groupBy("key").agg(F.array(*drawn).alias("heads"))
    met = buckets.join(heads, "key").select("doc_id", F.explode(F.array_distinct("heads")).alias("head"))
    return met.filter("doc_id != head").select(*_pair("doc_id", "head")).distinct()


def apart_links(buckets: DataFrame, labels: DataFrame, sketches: DataFrame, df: DataFrame) -> DataFrame:
    """Links among the documents of a bucket that are still in different groups.

    In each bucket the largest group is not held against itself, only the others against it and each other. A large
    group whose members lie just below the threshold has far more likely pairs than documents. So the pairs are never
    written: the documents that have a likely partner get their full sets, and only links leave the comparison.
    """
    labelled = buckets.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    sizes = labelled.groupBy("key", "label").agg(F.count("*").alias("n"))
    split = sizes.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    apart = stored(labelled.join(split.select("key", "main"), "key").join(sketches, "doc_id"), "apart")
    a, b = (apart.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("doc_id", "label", "main", "bands", *SKETCH)]) for side in "ab")
    a = a.filter("a_label != a_main")
    # Each pair is met in the first bucket that both are in.
    first = F.element_at(F.filter(F.zip_with("a_bands", "b_bands", lambda x, y: F.when(x == y, x)), lambda key: key.isNotNull()), 1) == F.col("a.key")
    # Of two outsiders the smaller id asks.
    asks = (F.col("a_label") != F.col("b_label")) & ((F.col("b_label") == F.col("b_main")) | (F.col("a_doc_id") < F.col("b_doc_id")))
    likely = (F.col("a.key") == F.col("b.key")) & asks & _likely("a", "b") & first
    asking = stored(a.alias("a").join(b.alias("b"), likely, "left_semi"), "asking")
    asked = stored(b.alias("b").join(asking.alias("a"), likely, "left_semi"), "asked")
    sets = shingle_sets(asking.select(F.col("a_doc_id").alias("doc_id")).union(asked.select("b_doc_id")), df)
    a, b = (rows.join(sets.select(F.col("doc_id").alias(f"{side}_doc_id"), F.col("shingles").alias(f"{side}_set")), f"{side}_doc_id").alias(side)
            for side, rows in (("a", asking), ("b", asked)))
    return stored(a.join(b, likely & _alike("a_set", "b_set")).select(*_pair("a_doc_id", "b_doc_id")), "links")


def near_copies(df: DataFrame) -> DataFrame:
    """Each document's number of shingles, its component and whether it is the one to keep.

    ``df`` needs ``doc_id`` and ``text``; other columns are ignored. Documents with equal sets are one class from
    the start. Every document is held against a few drawn from each of its buckets, which joins groups of copies
    without comparing all their pairs. Then what is still apart in a bucket is compared. Null and
    blank texts are linked with nothing. Rows that repeat an id share its component. No rows give no rows.
    """
    ship_package(df.sparkSession)
    signatures = stored(df.select("doc_id", "text").mapInArrow(_signatures, "doc_id long, n_shingles long, whole binary, bands array<long>, sketch array<long>, samples int"), "signatures")
    classes = stored(signatures.filter(F.col("whole").isNotNull()).groupBy("whole").agg(F.min("doc_id").alias("first")), "classes")
    firsts = signatures.select("doc_id", "bands").join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    rows = firsts.dropDuplicates(["doc_id"]).select("doc_id", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    buckets = stored(rows.join(shared, "key"), "buckets")
    met = buckets.select("doc_id").distinct()
    sketches = stored(signatures.select("doc_id", "bands", *SKETCH).join(met, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "sketches")

    a, b = (sketches.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in SKETCH]) for side in "ab")
    likely = star_pairs(buckets).join(a, "a").join(b, "b").filter(_likely("a", "b"))
    labels = components(confirmed_links(stored(likely.select("a", "b"), "pairs"), df))

    # Links between groups join the groups as wholes.
    between = apart_links(buckets, labels, sketches, df)
    for side in "ab":
        group = labels.select(F.col("doc_id").alias(side), F.col("label").alias("group"))
        between = between.join(group, side, "left").withColumn(side, F.coalesce("group", side)).drop("group")
    joined = components(between).select(F.col("doc_id").alias("group"), F.col("label").alias("joined"))

    classed = signatures.select("doc_id", "n_shingles", "whole").join(classes, "whole", "left")
    found = classed.join(labels.withColumnRenamed("doc_id", "first"), "first", "left").withColumn("group", F.coalesce("label", "first", "doc_id"))
    component = F.coalesce("joined", "group")
    return found.join(joined, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their groups of near copies."""
    return near_copies(spark.read.parquet(table_path(base_dir, "documents")))


def remove_copies(df: DataFrame) -> DataFrame:
    """``df`` with one document, that of the smallest id, of each group of near copies.

    Documents with null or blank texts, and those without an id, all stay; rows that repeat an id stay or go together.
    """
    dropped = near_copies(df).filter(~F.col("kept")).select("doc_id").distinct()
    return df.join(dropped, "doc_id", "left_anti").select(df.columns)
