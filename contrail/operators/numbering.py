"""Dense, gap-free numbering of rows in a global order, computed in parallel.

A ranking window without a partition (``row_number().over(Window.orderBy(...))``)
moves every row into one task. Instead the rows are range-partitioned and
sorted by the order, each partition numbers its own rows, and a small table of
per-partition counts (one row per partition) turns those into global numbers.
The partitioned rows are stored once: range bounds come from a sample, so a
second pass could cut them elsewhere and the counts would not fit the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no", start: int | Column = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (which must be a total order).

    Without ``partitions`` the rows go to as many as ``spark.sql.shuffle.partitions`` says, and adaptive execution
    merges small ones.
    """
    ranged = (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumns({
        "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    tagged = materialize(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # At most one row per partition: a bounded table, safe to number in one task and broadcast.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, start_col + F.col("_off") + F.col("_local"))
        .drop("_mid", "_part", "_local", "_off")
    )


def running_totals(df: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """Add ``{column}_total``: the column's sum over the row and all rows before it in ``order`` (a total order).

    As with ``number_rows``, each range of rows is summed by itself, and the few ranges' sums are carried on.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    sums = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("_part", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({f"{c}_total": F.sum(c).over(inside) for c in columns}).join(F.broadcast(bases), "_part")
    return summed.select(*df.columns, *[(F.col(f"{c}_total") + F.col(f"_{c}")).alias(f"{c}_total") for c in columns])
