"""Arrival delays of finished flights, summed up for the network and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.model import LABEL_RANGE


def delay_report(done: DataFrame, routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights and their mean, median and 90th-percentile arrival delay for each value of each scope.

    Scopes are airline, origin, destination, the destination's country, and the whole network (value ``all``). Delays
    outside the range that the delay model learns from are left out, and so is a flight from scopes for which it has
    no value. Exact percentiles keep one count for each distinct minute of that range, so a large group stays small.
    """
    flights = (
        done.filter(F.col("arrival_difference").between(*LABEL_RANGE)).select("callsign", "arrival_difference")
        .join(routes.select("callsign", "airline_name", "origin_code", "destination_code"), "callsign", "left")
        .join(airports.select(F.col("airport_code").alias("destination_code"), "country_code"), "destination_code", "left")
    )
    scopes = {"airline": F.col("airline_name"), "origin": F.col("origin_code"), "destination": F.col("destination_code"),
              "country": F.col("country_code"), "network": F.lit("all")}
    entries = F.array(*[F.struct(F.lit(scope).alias("scope"), value.alias("value")) for scope, value in scopes.items()])
    delay = F.col("arrival_difference")
    return flights.select(delay, F.inline(entries)).filter("value <> ''").groupBy("scope", "value").agg(
        F.count("*").alias("flights"),
        F.avg(delay).alias("mean_delay"),
        F.percentile(delay, 0.5).alias("median_delay"),
        F.percentile(delay, 0.9).alias("p90_delay"),
    )
