"""The track of each flight leg, rebuilt from its recorded positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS_KM = 6371.0


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two places (structs of longitude and latitude in degrees) on a sphere; NULL without either."""
    half = lambda x, y: F.pow(F.sin(F.radians(y - x) / 2), F.lit(2))
    chord = half(a["latitude"], b["latitude"]) + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * half(
        a["longitude"], b["longitude"])
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def leg_tracks(positions: DataFrame) -> DataFrame:
    """When each leg was seen, its longest silence, the distance flown, its last place and greatest height.

    A sighting stored again under another ``indice`` counts once, and NaN counts as NULL. Sightings without a
    longitude or latitude count as seen but have no place. Positions are shuffled once, by leg; a leg holds at most
    the sightings of one flight.
    """
    doubles = {f.name for f in positions.schema.fields if isinstance(f.dataType, T.DoubleType)}
    clean = positions.select(*[F.nanvl(c, F.lit(None)).alias(c) if c in doubles else F.col(c) for c in positions.columns])
    same = [c for c in positions.columns if c != "indice"]
    sightings = clean.repartition("unique_key").groupBy(*same).agg(F.min("indice").alias("indice"))

    order = Window.partitionBy("unique_key").orderBy("observed_at", "indice")
    place = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), F.struct("longitude", "latitude"))
    steps = sightings.withColumn("place", place).select(
        "unique_key", "indice", "observed_at", "geo_altitude", "place",
        F.lag("observed_at").over(order).alias("seen_before"),
        F.last("place", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("place_before"))
    gap = F.timestamp_diff("MICROSECOND", F.col("seen_before"), F.col("observed_at")) / F.lit(60e6)
    last = F.max_by("place", F.when(F.col("place").isNotNull(), F.struct("observed_at", "indice")))
    return steps.groupBy("unique_key").agg(
        F.count("*").alias("sightings"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        F.coalesce(F.max(gap), F.lit(0.0)).alias("longest_gap_minutes"),
        F.coalesce(F.sum(great_circle_km(F.col("place_before"), F.col("place"))), F.lit(0.0)).alias("distance_km"),
        last["longitude"].alias("last_longitude"),
        last["latitude"].alias("last_latitude"),
        F.max("geo_altitude").alias("max_altitude"),
    )
