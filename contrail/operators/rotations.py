"""Each aircraft's flights in a chain: time on the ground and delay handed on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.timeutil import epoch_seconds


def aircraft_rotations(normalized: DataFrame, routes: DataFrame) -> DataFrame:
    """One row for each flown leg that follows another of the same aircraft.

    ``connected`` tells whether the aircraft took off where it had landed, by the two callsigns' routes. An aircraft flies
    a few legs a day, so its chain is short however many legs a callsign has.
    """
    flown = normalized.filter(F.col("status").isin("en route", "arrived") & F.col("departure_scheduled_ts").isNotNull())
    placed = flown.join(routes.select("callsign", "origin_code", "destination_code"), "callsign", "left")
    chain = Window.partitionBy("icao24").orderBy("departure_scheduled_ts", "unique_key")
    before = F.lag(F.struct("unique_key", "destination_code", "arrival_actual_ts", "arrival_difference")).over(chain)
    return placed.withColumn("previous", before).filter(F.col("previous").isNotNull()).select(
        "unique_key",
        "icao24",
        F.col("previous.unique_key").alias("previous_key"),
        (F.col("previous.destination_code") == F.col("origin_code")).alias("connected"),
        ((epoch_seconds(F.col("departure_actual_ts")) - epoch_seconds(F.col("previous.arrival_actual_ts"))) / 60).alias("ground_minutes"),
        F.col("previous.arrival_difference").alias("inbound_delay"),
        F.col("departure_difference").alias("departure_delay"),
    )
