"""Mixing the sources of a corpus to target weights, in blocks of equal length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored
from contrail.session import spread
from contrail.sources.tables import table_path

# The sources' weights, in the order of their names; further sources begin anew.
WEIGHTS = (5, 2, 1)
# No word is taken more often than this.
MOST_REPEATS = 3
BLOCK_WORDS = 256
SHARD_BLOCKS = 1024
SEED = 12
# Documents on average whose places are summed together, and slots that one row stands for before they are listed.
GROUP_ROWS = 2_000
SHUFFLE_TURNS = 24


def permuted(index: Column, size: Column, *salt: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1 that ``salt`` chooses.

    Each turn pairs all places by a random sum and swaps each pair or leaves it, so that no two ever share a place.
    """

    def turned(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, *salt), size) - at, size)
        return F.when(F.xxhash64(F.greatest(at, other), turn, *salt) < 0, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_TURNS)), index, turned)


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row a source: its number, words and target. ``sized`` has ``source`` and ``size``.

    All words are shared by weight. A target stops at three times the source's words; the rest is shared anew among
    the others. Sources in the order of what they can give for their weight are full up to some point; the
    share of one unit of weight is greatest there.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", number)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * MOST_REPEATS
    every = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (
        sources.withColumns({"weight": weight, "limit": limit})
        .withColumn("unit", left / F.sum("weight").over(onward))
        .withColumn("target", F.least(F.max("unit").over(every) * F.col("weight"), F.col("limit").cast("double")))
        .select("source", "source_no", "source_size", "target")
    )


def placed_documents(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Each document's source number and ``place``: the words that stand before its own in the source's stream.

    Documents are summed in groups by the hash of their id, and then the groups, so that a large source takes many tasks.
    """
    groups = max(1, sized.count() // GROUP_ROWS)
    number = targets.select(F.col("source").alias("named"), "source_no")
    grouped = sized.join(number, F.col("source").eqNullSafe(F.col("named"))).select(
        "doc_id", "size", "source_no", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group")
    )
    inside = Window.partitionBy("source_no", "group").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    totals = grouped.groupBy("source_no", "group").agg(F.sum("size").alias("words"))
    bases = totals.select("source_no", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    before = grouped.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return before.join(bases, ["source_no", "group"]).select("doc_id", "size", "source_no", (F.col("base") + F.col("before")).alias("place"))


def document_blocks(placed: DataFrame) -> DataFrame:
    """The part of each document in each block of its source: where it begins in both, and its words."""
    first, last = F.expr(f"place div {BLOCK_WORDS}"), F.expr(f"(place + size - 1) div {BLOCK_WORDS}")
    begin = F.col("block") * BLOCK_WORDS
    return placed.filter("size > 0").withColumn("block", F.explode(F.sequence(first, last))).select(
        "source_no",
        "block",
        "doc_id",
        "size",
        "place",
        F.greatest(begin - F.col("place"), F.lit(0)).alias("start"),
        F.greatest(F.col("place") - begin, F.lit(0)).alias("offset"),
        (F.least(F.col("place") + F.col("size"), begin + BLOCK_WORDS) - F.greatest(F.col("place"), begin)).alias("words"),
    )


def drawn_slots(targets: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix's slots: shard, slot, and the block of a source that fills it with its first ``length`` words.

    One permutation deals the slots of all sources to the shards. The sources of a shard are so a multinomial draw
    under the condition that over all shards every source meets its target. A source goes through its blocks in another
    pseudorandom order each time, its short last block coming last, and its last slot ends where the target is met.
    """
    order = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    planned = (
        targets.withColumn("quota", F.round("target").cast("long"))
        .filter("quota > 0")
        .withColumns({"full": F.expr(f"source_size div {BLOCK_WORDS}"), "blocks": F.expr(f"(source_size + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}")})
        .withColumn("slots", F.expr(f"quota div source_size * blocks + (quota % source_size + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}"))
        .withColumns({"base": F.coalesce(F.sum("slots").over(order), F.lit(0)), "total": F.sum("slots").over(Window.partitionBy())})
    )
    # The few rows that stand for all slots are dealt out first, so that many tasks list a large source's slots.
    runs = spread(planned.withColumn("run", F.explode(F.expr(f"sequence(0, (slots - 1) div {GROUP_ROWS})"))), "source_no", "run")
    listed = runs.withColumn("at", F.explode(F.expr(f"sequence(run * {GROUP_ROWS}, least((run + 1) * {GROUP_ROWS}, slots) - 1)")))
    turns = listed.withColumns({"turn": F.expr("at div blocks"), "step": F.expr("at % blocks")})
    block = F.when(F.col("step") < F.col("full"), permuted(F.col("step"), F.greatest("full", F.lit(1)), F.lit(seed), F.col("source_no"), F.col("turn")))
    done = F.col("step") * BLOCK_WORDS
    return turns.withColumn("position", permuted(F.col("base") + F.col("at"), F.col("total"), F.lit(seed))).select(
        F.expr(f"position div {SHARD_BLOCKS}").alias("shard"),
        (F.col("position") % SHARD_BLOCKS).alias("slot"),
        "source",
        "source_no",
        block.otherwise(F.col("full")).alias("block"),
        F.least(F.lit(BLOCK_WORDS), F.col("source_size") - done, F.col("quota") - F.col("turn") * F.col("source_size") - done).alias("length"),
    )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _mixed(placed: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    # Slots grow with the corpus, which the size of the few rows they are listed from does not show: no broadcast.
    slots = drawn_slots(targets, seed).hint("merge")
    met = slots.join(document_blocks(placed), ["source_no", "block"]).filter("offset < length")
    return met.withColumn("words", F.least("words", F.col("length") - F.col("offset")))


def _prepared(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    sized = stored(df.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sized), "targets")
    return stored(placed_documents(sized, targets), "places"), targets


def mix_sources(df: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus: for each shard and slot the pieces of documents that fill it.

    A piece has the document's ``doc_id``, its first word's ``start`` there and ``offset`` in the slot, and its number of ``words``.

    ``df`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored. A null source is one of its own. Null
    and blank texts have no words and no pieces. Rows that repeat an id are documents of their own. No words give no rows.
    The same rows and seed give the same mix, however they are partitioned.
    """
    return _mixed(*_prepared(df), seed).select("shard", "slot", "offset", "source", "doc_id", "start", "words")


def mix_shares(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Per document its words, its source's words and target, and the words that the mix takes, repeats counted.

    Rows are treated as in ``mix_sources``; documents that the mix leaves out take 0.
    """
    placed, targets = _prepared(df)
    key = ["source_no", "place", "size"]
    taken = _mixed(placed, targets, seed).groupBy(*key).agg(F.sum("words").alias("taken"))
    shares = placed.join(taken, key, "left").join(targets, "source_no")
    return shares.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix of all documents takes from each."""
    return mix_shares(spark.read.parquet(table_path(base_dir, "documents")))
