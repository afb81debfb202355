"""Ingestion of one or more polls: filter states, triage, attach legs, weather, reconcile pages, fold upserts.

Per-poll inputs (states, replies, pages) are small next to the stored tables,
so stored legs are first reduced to the aircraft a poll saw (a semi join on
the seen keys) before the latest-leg aggregate runs. Upserts are keyed folds:
the stored row and the ordered updates of one key are combined by ordered
aggregates (``min_by`` / ``max_by`` on a sequence), which give exactly the
result of applying the updates one at a time, and are idempotent on replay.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import clean_callsign, non_empty
from contrail.functions.timeutil import ts_lit
from contrail.operators.legs import latest_leg
from contrail.operators.numbering import number_rows
from contrail.schemas import LEG_COLUMNS, WEATHER_COLUMNS

DEFAULT_PREFIXES = ("AFR",)
# Age of a leg's last update beyond which the flight is scraped again.
REFRESH_MINUTES = 10
REFRESH_AFTER = f"INTERVAL '{REFRESH_MINUTES}' MINUTE"
# Silence after which an active leg of a seen aircraft is closed.
CLOSE_MINUTES = 90
CLOSE_AFTER = f"INTERVAL '{CLOSE_MINUTES}' MINUTE"
UNKNOWN_AIRLINE = "Unknown Airline"
MAX_ID_LENGTH = 10


def filter_states(states: DataFrame, prefixes: tuple[str, ...] | list[str] | None = DEFAULT_PREFIXES) -> DataFrame:
    """States of the given callsign prefixes (all when none) that have coordinates; callsign cleaned."""
    df = states.withColumn("callsign", clean_callsign(F.col("callsign")))
    if prefixes:
        cond = None
        for p in prefixes:
            c = F.col("callsign").startswith(p.upper())
            cond = c if cond is None else (cond | c)
        df = df.filter(cond)
    return df.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def latest_leg_of_seen(states: DataFrame, legs: DataFrame) -> DataFrame:
    """latest_leg restricted to the aircraft present in ``states``."""
    seen = states.select("callsign", "icao24").distinct()
    return latest_leg(legs.join(seen, ["callsign", "icao24"], "left_semi"))


def triage_states(states: DataFrame, routes: DataFrame, legs: DataFrame) -> DataFrame:
    """'scrape' when the route is missing or incomplete, or the latest leg is missing or over 10 minutes old."""
    lat = latest_leg_of_seen(states, legs).select(
        "callsign", "icao24", F.col("last_update").alias("_leg_update"), F.lit(True).alias("_has_leg"))
    r = routes.select(
        "callsign", F.lit(True).alias("_has_route"),
        (non_empty(F.col("airline_name")) & non_empty(F.col("origin_code"))
         & non_empty(F.col("destination_code"))).alias("_complete"),
    )
    df = states.join(r, "callsign", "left").join(lat, ["callsign", "icao24"], "left")
    fresh = F.coalesce(F.col("_leg_update") >= F.col("observed_at") - F.expr(REFRESH_AFTER), F.lit(False))
    direct = F.coalesce(F.col("_has_route") & F.col("_complete"), F.lit(False)) \
        & F.coalesce(F.col("_has_leg"), F.lit(False)) & fresh
    return df.withColumn("triage", F.when(direct, F.lit("direct")).otherwise(F.lit("scrape"))).drop(
        "_has_route", "_complete", "_leg_update", "_has_leg")


def attach_leg(states: DataFrame, legs: DataFrame) -> DataFrame:
    """Copy flight_date, departure_scheduled and unique_key of each aircraft's latest leg (NULL if none)."""
    lat = latest_leg_of_seen(states, legs).select("callsign", "icao24", "flight_date", "departure_scheduled",
                                                  "unique_key")
    return states.join(lat, ["callsign", "icao24"], "left")


def best_weather(parsed_replies: DataFrame) -> DataFrame:
    """One reply per (request_id, latitude, longitude): a readable one, latest answered first."""
    ok = parsed_replies.filter(F.col("readable"))
    pick = F.max(F.struct(F.col("answered_at"), *[F.col(c) for c in WEATHER_COLUMNS])).alias("w")
    return ok.groupBy("request_id", "latitude", "longitude").agg(pick).select(
        "request_id", "latitude", "longitude", *[F.col(f"w.{c}").alias(c) for c in WEATHER_COLUMNS])


def enrich_weather(states: DataFrame, parsed_replies: DataFrame) -> DataFrame:
    """The seven weather columns for each state from the replies for its exact point (NULL when none)."""
    return states.join(best_weather(parsed_replies), ["request_id", "latitude", "longitude"], "left")


def reconcile_legs(observations: DataFrame, legs: DataFrame) -> DataFrame:
    """The leg row each keyed page implies, merged with the aircraft's latest stored leg when keys match.

    ``observations`` holds page_id, callsign, icao24, observed_at, status,
    flight_date, unique_key and the four clean clock times.
    """
    obs = observations.filter(F.col("unique_key").isNotNull())
    lat = latest_leg_of_seen(obs, legs).select(
        "callsign", "icao24", *[F.col(c).alias(f"L_{c}") for c in LEG_COLUMNS if c not in ("callsign", "icao24")])
    df = obs.join(lat, ["callsign", "icao24"], "left")
    same = F.coalesce(F.col("L_unique_key") == F.col("unique_key"), F.lit(False))
    arrived = F.col("status") == "arrived"
    flown = F.col("status").isin("en route", "arrived")
    page_arrival = F.when(arrived, F.col("arrival_actual"))
    return df.select(
        "page_id",
        "unique_key",
        "callsign",
        "icao24",
        F.when(same, F.col("L_flight_date")).otherwise(F.col("flight_date")).alias("flight_date"),
        F.when(same, F.col("L_departure_scheduled")).otherwise(F.col("departure_scheduled")).alias("departure_scheduled"),
        F.when(same, F.coalesce(F.col("L_departure_actual"), F.col("departure_actual")))
         .otherwise(F.when(flown, F.col("departure_actual"))).alias("departure_actual"),
        F.when(same, F.col("L_arrival_scheduled")).otherwise(F.col("arrival_scheduled")).alias("arrival_scheduled"),
        F.when(same, F.coalesce(F.col("L_arrival_actual"), page_arrival)).otherwise(page_arrival).alias("arrival_actual"),
        "status",
        "observed_at",
    )


def _seq(stored: bool, *order: Column) -> Column:
    """Fold order: the stored row first, then updates in the given order."""
    return F.struct(F.lit(0 if stored else 1).alias("k"), *order)


def _update_order(updates: DataFrame) -> list[Column]:
    """Update order: batch and the poll's turn in it (when updates come from several loads or polls), then observed_at, then page_id."""
    batch, turn = (F.col(c).cast("bigint") if c in updates.columns else F.lit(0).cast("bigint") for c in ("batch", "turn"))
    return [batch.alias("b"), turn.alias("n"), F.col("observed_at").alias("t"), F.col("page_id").cast("bigint").alias("p")]


def _stored_order() -> list[Column]:
    return [F.lit(None).cast("bigint").alias("b"), F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("timestamp_ntz").alias("t"),
            F.lit(None).cast("bigint").alias("p")]


def upsert_routes(routes: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold commercial route observations into routes, in (observed_at, page_id) order.

    A new callsign takes its first update's values. Then the airline becomes an
    update's value unless NULL or 'Unknown Airline'; codes become an update's
    value unless NULL; commercial_flight never changes.
    """
    stored = routes.select(
        "callsign", "airline_name", "origin_code", "destination_code", "commercial_flight",
        _seq(True, *_stored_order()).alias("seq"))
    upd = updates.filter(F.col("commercial_flight")).select(
        "callsign", "airline_name", "origin_code", "destination_code", "commercial_flight",
        _seq(False, *_update_order(updates)).alias("seq"))
    rows = stored.unionByName(upd)
    acceptable = F.col("airline_name").isNotNull() & (F.col("airline_name") != UNKNOWN_AIRLINE)
    folded = rows.groupBy("callsign").agg(
        # The last acceptable airline, else the first row's value (even NULL or 'Unknown Airline').
        F.coalesce(
            F.max_by("airline_name", F.when(acceptable, F.col("seq"))),
            F.min_by("airline_name", F.col("seq")),
        ).alias("airline_name"),
        F.max_by("origin_code", F.when(F.col("origin_code").isNotNull(), F.col("seq"))).alias("origin_code"),
        F.max_by("destination_code", F.when(F.col("destination_code").isNotNull(), F.col("seq"))).alias("destination_code"),
        F.min_by("commercial_flight", F.col("seq")).alias("commercial_flight"),
    )
    return folded.select("callsign", "airline_name", "origin_code", "destination_code", "commercial_flight")


def upsert_legs(legs: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold reconciled leg rows into legs, in (observed_at, page_id) order; last_update = observed_at.

    Rows lacking flight_date, departure_scheduled or unique_key are skipped.
    Status follows the latest update; actual times take the latest non-NULL
    value; identity and scheduled times keep their first values.
    """
    stored = legs.select(*LEG_COLUMNS, _seq(True, *_stored_order()).alias("seq"))
    # An update row's last_update is its page time; a closure row (status only) carries none.
    touch = F.col("last_update") if "last_update" in updates.columns else F.col("observed_at")
    upd = updates.filter(
        F.col("flight_date").isNotNull() & F.col("departure_scheduled").isNotNull() & F.col("unique_key").isNotNull()
    ).select(
        *[c for c in LEG_COLUMNS if c != "last_update"], touch.alias("last_update"),
        _seq(False, *_update_order(updates)).alias("seq"))
    rows = stored.unionByName(upd)
    first = F.min_by(
        F.struct("callsign", "icao24", "flight_date", "departure_scheduled", "arrival_scheduled"), F.col("seq")
    ).alias("f")
    folded = rows.groupBy("unique_key").agg(
        first,
        F.max_by("status", F.col("seq")).alias("status"),
        F.max_by("departure_actual", F.when(F.col("departure_actual").isNotNull(), F.col("seq"))).alias("departure_actual"),
        F.max_by("arrival_actual", F.when(F.col("arrival_actual").isNotNull(), F.col("seq"))).alias("arrival_actual"),
        F.max_by("last_update", F.when(F.col("last_update").isNotNull(), F.col("seq"))).alias("last_update"),
    )
    return folded.select(
        "unique_key", "f.callsign", "f.icao24", "f.flight_date", "f.departure_scheduled", "departure_actual",
        "f.arrival_scheduled", "arrival_actual", "status", "last_update")


LOADABLE_FIELDS = ["request_id", "callsign", "icao24", "flight_date", "departure_scheduled", "unique_key"]
LEG_FIELDS = ["callsign", "icao24", "flight_date", "departure_scheduled", "status", "unique_key"]
# The longest text that each table's columns take.
ROUTE_LENGTHS = {"callsign": MAX_ID_LENGTH, "airline_name": 100, "origin_code": 3, "destination_code": 3}
LEG_LENGTHS = {"callsign": MAX_ID_LENGTH, "icao24": MAX_ID_LENGTH, "status": 15}
POSITION_LENGTHS = {"callsign": MAX_ID_LENGTH, "icao24": MAX_ID_LENGTH, "global_condition": 100}


def _broken_field(df: DataFrame, required: list[str], lengths: dict[str, int]) -> Column:
    """missing_field if a required column is NULL, else too_long if a text exceeds its length, else NULL."""
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in required])
    too_long = reduce(Column.__or__, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in lengths.items() if c in df.columns])
    return F.when(missing, F.lit("missing_field")).when(too_long, F.lit("too_long"))


def _checked(df: DataFrame, known: DataFrame, key: str, unknown: str, required: list[str], lengths: dict[str, int]) -> DataFrame:
    known = known.select(key).distinct().withColumn("_known", F.lit(True))
    reason = F.coalesce(_broken_field(df, required, lengths), F.when(F.col("_known").isNull(), F.lit(unknown)))
    return df.join(known, key, "left").withColumn("reason", reason).drop("_known")


def route_reject_reason(updates: DataFrame) -> DataFrame:
    """Add ``reason`` to route rows: missing_field or too_long, NULL when loadable."""
    return updates.withColumn("reason", _broken_field(updates, ["callsign"], ROUTE_LENGTHS))


def leg_reject_reason(routes: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``reason`` to leg rows: missing_field, too_long or unknown_route (first that applies), NULL when loadable."""
    return _checked(updates, routes, "callsign", "unknown_route", LEG_FIELDS, LEG_LENGTHS)


def reject_reason(leg_keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``reason`` to position rows: missing_field, too_long or unknown_leg (first that applies), NULL when loadable."""
    return _checked(candidates, leg_keys, "unique_key", "unknown_leg", LOADABLE_FIELDS, POSITION_LENGTHS)


def known_reject_reason(candidates: DataFrame) -> DataFrame:
    """``reject_reason`` of rows whose column ``known`` tells whether their leg is stored."""
    unknown = F.when(~F.col("known"), F.lit("unknown_leg"))
    return candidates.withColumn("reason", F.coalesce(_broken_field(candidates, LOADABLE_FIELDS, POSITION_LENGTHS), unknown)).drop("known")


def new_position_rows(direct: DataFrame, max_indice: int | Column) -> DataFrame:
    """Loadable direct rows with fresh serial ``indice`` above ``max_indice``, following (observed_at, request_id, pos)."""
    rows = direct.filter(
        F.col("flight_date").isNotNull() & F.col("departure_scheduled").isNotNull() & F.col("unique_key").isNotNull())
    order = [F.col("observed_at"), F.col("request_id"), F.col("pos")]
    start = (max_indice if isinstance(max_indice, Column) else F.lit(max_indice)) + 1
    return number_rows(rows, order, name="indice", start=start)


def close_stale_legs(legs: DataFrame, seen: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Latest legs of seen aircraft, still active and silent for over 90 minutes, with their previous status.

    Without ``as_of`` each aircraft is judged at the time it was last seen.
    """
    lat = latest_leg_of_seen(seen, legs)
    if as_of is None:
        lat = lat.join(seen.groupBy("callsign", "icao24").agg(F.max("observed_at").alias("_now")), ["callsign", "icao24"])
    now = F.col("_now") if as_of is None else ts_lit(as_of)
    closes = F.col("status").isin("departing", "en route") & F.coalesce(
        F.col("last_update") < now - F.expr(CLOSE_AFTER), F.lit(False))
    return lat.filter(closes).select("unique_key", "callsign", "icao24", F.col("status").alias("previous_status"))


def apply_closures(legs: DataFrame, closed: DataFrame) -> DataFrame:
    """Legs with closed ones set to 'arrived' (last_update untouched)."""
    flag = closed.select("unique_key", F.lit(True).alias("_closed"))
    return legs.join(flag, "unique_key", "left").withColumn(
        "status", F.when(F.col("_closed"), F.lit("arrived")).otherwise(F.col("status"))
    ).select(*LEG_COLUMNS)


def poll_frame(states: DataFrame, routes: DataFrame, legs: DataFrame) -> DataFrame:
    """Filtered states of every poll with triage, attached leg and reject reason, in one plan."""
    filtered = filter_states(states)
    triaged = triage_states(filtered, routes, legs)
    attached = attach_leg(triaged, legs)
    return reject_reason(legs, attached)


def run_counts(polls: DataFrame, frame: DataFrame) -> DataFrame:
    """Per poll: extracted, scrape, direct, positions offered and accepted; zero when nothing applies."""
    agg = frame.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("triage") == "scrape").alias("scrape"),
        F.count_if(F.col("triage") == "direct").alias("direct"),
        F.count_if((F.col("triage") == "direct") & F.col("reason").isNull()).alias("positions_accepted"),
    )
    out = polls.select("request_id").distinct().join(agg, "request_id", "left")
    counts = ["extracted", "scrape", "direct", "positions_accepted"]
    out = out.fillna(0, subset=counts)
    return out.select("request_id", "extracted", "scrape", "direct", F.col("direct").alias("positions_offered"),
                      "positions_accepted")


def triage_share(counts: DataFrame) -> DataFrame:
    """Each triage class as a percentage of its poll's extracted flights (NULL when none)."""
    ext = F.col("extracted").cast("double")
    return counts.select(
        "request_id",
        F.try_divide(F.col("scrape") * 100.0, F.when(ext > 0, ext)).alias("scrape_pct"),
        F.try_divide(F.col("direct") * 100.0, F.when(ext > 0, ext)).alias("direct_pct"),
    )
