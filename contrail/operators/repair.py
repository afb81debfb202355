"""Repair of flights stored twice because their page was seen after midnight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import clock_seconds
from contrail.functions.timeutil import epoch_seconds
from contrail.operators.ingest import upsert_legs
from contrail.schemas import LEG_COLUMNS, POSITION_COLUMNS

# A flight seen under way cannot depart this much later than its last update.
MOST_HOURS_AHEAD = 6


def misdated_legs(legs: DataFrame) -> DataFrame:
    """Flown legs dated a day late, with ``old_key``, and the date and key that they should have."""
    departs = F.unix_date("flight_date") * 86400 + clock_seconds(F.col("departure_scheduled"))
    late = F.col("status").isin("en route", "arrived") & (departs > epoch_seconds(F.col("last_update")) + MOST_HOURS_AHEAD * 3600)
    day = F.date_sub("flight_date", 1)
    key = F.regexp_replace("unique_key", F.lit(r"_\d{4}-\d{2}-\d{2}_"), F.concat(F.lit("_"), F.date_format(day, "yyyy-MM-dd"), F.lit("_")))
    return legs.filter(late).withColumn("old_key", F.col("unique_key")).withColumns({"unique_key": key, "flight_date": day})


def repaired_legs(legs: DataFrame, misdated: DataFrame) -> DataFrame:
    """``legs`` with the misdated ones under their right keys, applied to the leg that has such a key already."""
    others = legs.join(misdated.select(F.col("old_key").alias("unique_key")), "unique_key", "left_anti")
    stored = others.select("unique_key", F.col("last_update").alias("stored_update"))
    updates = misdated.join(stored, "unique_key", "left").withColumns({
        "observed_at": F.col("last_update"), "page_id": F.lit(None).cast("bigint"), "last_update": F.greatest("last_update", "stored_update")})
    return upsert_legs(others, updates).select(*LEG_COLUMNS)


def repaired_positions(positions: DataFrame, misdated: DataFrame) -> DataFrame:
    """``positions`` with those of misdated legs moved to the legs' right keys and dates."""
    moves = misdated.select(F.col("old_key").alias("unique_key"), F.col("unique_key").alias("new_key"), F.col("flight_date").alias("new_date"))
    return positions.join(moves, "unique_key", "left").withColumns({
        "unique_key": F.coalesce("new_key", "unique_key"), "flight_date": F.coalesce("new_date", "flight_date")}).select(*POSITION_COLUMNS)


def repair_report(legs: DataFrame, positions: DataFrame, misdated: DataFrame) -> DataFrame:
    """Per misdated leg its old and new key, whether another leg has the new key, and how many positions moved."""
    renamed = misdated.select(F.col("old_key").alias("was"), "unique_key")
    after = legs.select(F.col("unique_key").alias("was")).join(renamed, "was", "left").select(F.coalesce("unique_key", "was").alias("new_key"))
    report = misdated.select(F.col("old_key").alias("unique_key"), F.col("unique_key").alias("new_key"))
    holders = after.join(report.select("new_key"), "new_key", "left_semi").groupBy("new_key").agg((F.count("*") > 1).alias("merged"))
    moved = positions.join(report.select("unique_key"), "unique_key", "left_semi").groupBy("unique_key").agg(F.count("*").alias("positions_moved"))
    return report.join(holders, "new_key").join(moved, "unique_key", "left").select(
        "unique_key", "new_key", "merged", F.coalesce("positions_moved", F.lit(0)).cast("bigint").alias("positions_moved"))
