"""Page-derived observations: route facts, flight status, clock times and leg keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import page_clock
from contrail.functions.text import airport_code, classify_status as status_of, non_empty


def build_routes(fields: DataFrame) -> DataFrame:
    """One route observation per page: airline, normalized airport codes and the commercial flag."""
    ok = F.col("page_ok")
    airline = F.when(ok, F.col("airline_raw"))
    origin = F.when(ok, airport_code(F.col("origin_raw")))
    destination = F.when(ok, airport_code(F.col("destination_raw")))
    df = fields.select(
        "page_id", "callsign",
        airline.alias("airline_name"), origin.alias("origin_code"), destination.alias("destination_code"),
    )
    commercial = non_empty(F.col("airline_name")) | non_empty(F.col("origin_code")) | non_empty(F.col("destination_code"))
    return df.withColumn("commercial_flight", ok_or_false(commercial))


def ok_or_false(c):
    """A condition where NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def classify_status(fields: DataFrame) -> DataFrame:
    """Each page's free-text status mapped to departing, en route, arrived or unknown."""
    return fields.select("page_id", status_of(F.col("status_raw")).alias("status"))


def clean_clock_times(fields: DataFrame) -> DataFrame:
    """The four clock texts of each page as 24-hour ``HH:mm:00`` or NULL."""
    return fields.select(
        "page_id",
        page_clock(F.col("dep_sched_text")).alias("departure_scheduled"),
        page_clock(F.col("dep_actual_text")).alias("departure_actual"),
        page_clock(F.col("arr_sched_text")).alias("arrival_scheduled"),
        page_clock(F.col("arr_actual_text")).alias("arrival_actual"),
    )


def leg_key(callsign, icao24, flight_date, departure_scheduled):
    """``callsign_icao24_yyyy-MM-dd_HH:mm``: the key of a flight leg."""
    return F.concat_ws(
        "_", callsign, icao24, F.date_format(flight_date, "yyyy-MM-dd"), F.substring(departure_scheduled, 1, 5)
    )


def page_observations(fields: DataFrame) -> DataFrame:
    """Fields, route facts, status, clocks and leg key of every page in one projection (no joins)."""
    ok = F.col("page_ok")
    clocks = {
        "departure_scheduled": page_clock(F.col("dep_sched_text")),
        "departure_actual": page_clock(F.col("dep_actual_text")),
        "arrival_scheduled": page_clock(F.col("arr_sched_text")),
        "arrival_actual": page_clock(F.col("arr_actual_text")),
    }
    df = fields.withColumns({
        "airline_name": F.when(ok, F.col("airline_raw")),
        "origin_code": F.when(ok, airport_code(F.col("origin_raw"))),
        "destination_code": F.when(ok, airport_code(F.col("destination_raw"))),
        "status": status_of(F.col("status_raw")),
        "flight_date": F.to_date(F.col("observed_at")),
        **clocks,
    })
    commercial = non_empty(F.col("airline_name")) | non_empty(F.col("origin_code")) | non_empty(F.col("destination_code"))
    df = df.withColumn("commercial_flight", ok & ok_or_false(commercial))
    key = F.when(
        F.col("departure_scheduled").isNotNull(),
        leg_key(F.col("callsign"), F.col("icao24"), F.col("flight_date"), F.col("departure_scheduled")),
    )
    return df.withColumn("unique_key", key)


def assign_leg_keys(fields: DataFrame) -> DataFrame:
    """Leg key of each page with a readable scheduled departure (others give no row)."""
    obs = page_observations(fields)
    return obs.filter(F.col("unique_key").isNotNull()).select("page_id", "flight_date", "departure_scheduled", "unique_key")


def scrape_counts(fields: DataFrame) -> DataFrame:
    """Per callsign: page loads, timeouts, parsed pages, pages with a leg key, latest page's commercial flag."""
    obs = page_observations(fields)
    latest = F.struct(F.col("observed_at"), F.col("page_id"))
    return obs.groupBy("callsign").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("page_ok")).alias("timeouts"),
        F.count_if(F.col("page_ok")).alias("static_parsed"),
        F.count_if(F.col("unique_key").isNotNull()).alias("dynamic_parsed"),
        F.max_by(F.col("commercial_flight"), latest).alias("last_commercial"),
    )
