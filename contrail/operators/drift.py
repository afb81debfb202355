"""How far the delay model's features have moved since it was trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.model import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from contrail.operators.numbering import running_totals


def _values(rows: DataFrame, features: list[str], kind: str, side: str) -> DataFrame:
    """How often each feature has each value in ``rows``; NaN counts as missing."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in features]
    value = F.nanvl("value", F.lit(None)) if kind == "double" else F.col("value")
    listed = rows.select(F.inline(F.array(*pairs))).select("feature", value.alias("value"))
    both = {name: F.count(F.lit(1)) if name == side else F.lit(0).cast("bigint") for name in ("train", "current")}
    return listed.groupBy("feature", "value").agg(*[count.alias(name) for name, count in both.items()])


def feature_drift(train: DataFrame, current: DataFrame) -> DataFrame:
    """Per model feature the share of missing values on both sides, and how far the other values are apart.

    For numbers that is the largest difference between the two cumulative distributions, for texts half the sum of the
    differences between their shares: 0 for equal distributions, 1 for disjoint ones. Rows are first counted by
    value, and only the distinct values are put in order.
    """
    counts = {}
    for kind, features in (("double", NUMERIC_FEATURES), ("string", TEXT_FEATURES)):
        sides = _values(train, features, kind, "train").unionByName(_values(current, features, kind, "current"))
        counts[kind] = sides.groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("current").alias("current"))

    def present(kind: str) -> DataFrame:
        return counts[kind].filter(F.col("value").isNotNull())

    def totals(kind: str) -> DataFrame:
        missing = [F.sum(F.when(F.col("value").isNull(), F.col(side)).otherwise(0)).alias(f"{side}_null") for side in ("train", "current")]
        return counts[kind].groupBy("feature").agg(F.sum("train").alias("train_rows"), F.sum("current").alias("current_rows"), *missing)

    sizes = totals("double").unionByName(totals("string"))
    filled = sizes.select("feature", *[(F.col(f"{s}_rows") - F.col(f"{s}_null")).alias(f"{s}_filled") for s in ("train", "current")])
    ordered = running_totals(present("double"), [F.col("feature"), F.col("value")], ["train", "current"])
    # The totals run on from one feature to the next; each feature's begin after its first row's predecessors.
    starts = ordered.groupBy("feature").agg(*[F.min(F.col(f"{s}_total") - F.col(s)).alias(f"{s}_start") for s in ("train", "current")])
    below = ordered.join(F.broadcast(starts), "feature").join(F.broadcast(filled), "feature")
    share = {s: F.try_divide(F.col(f"{s}_total") - F.col(f"{s}_start"), F.col(f"{s}_filled")) for s in ("train", "current")}
    numbers = below.groupBy("feature").agg(F.max(F.abs(share["train"] - share["current"])).alias("drift"))
    apart = F.abs(F.try_divide(F.col("train"), F.col("train_filled")) - F.try_divide(F.col("current"), F.col("current_filled")))
    texts = present("string").join(F.broadcast(filled), "feature").groupBy("feature").agg((F.sum(apart) / 2).alias("drift"))
    features = train.sparkSession.createDataFrame([(name,) for name in FEATURES], "feature string")
    found = features.join(sizes, "feature", "left").join(numbers.unionByName(texts), "feature", "left")
    return found.select(
        "feature",
        F.try_divide(F.col("train_null"), F.when(F.col("train_rows") > 0, F.col("train_rows"))).alias("train_missing"),
        F.try_divide(F.col("current_null"), F.when(F.col("current_rows") > 0, F.col("current_rows"))).alias("current_missing"),
        "drift",
    )
