"""Polls applied to stored routes and legs in time order, all aircraft in parallel.

Whether a page counts depends on what earlier polls wrote, but only for the same callsign. So stored rows and polled ones
are dealt out by callsign and sorted by poll, and each task follows its callsigns through all polls in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import clock_seconds
from contrail.operators import ingest as I
from contrail.operators.legs import ACTIVE_STATUSES, FLOWN_STATUSES
from contrail.session import ship_package

ROUTE, LEG, SEEN, PAGE, CLOSURE = range(5)
BEFORE = -1  # the turn of stored rows
OUT_ROWS = 10_000
ROUTE_FIELDS = ["airline_name", "origin_code", "destination_code"]
DECISIONS = {
    "kind": pa.int32(), "turn": pa.int64(), "callsign": pa.string(), "icao24": pa.string(), "page_id": pa.int64(),
    "at": pa.timestamp("us"), "unique_key": pa.string(), "flight_date": pa.date32(), "departure_scheduled": pa.string(),
    "departure_actual": pa.string(), "arrival_scheduled": pa.string(), "arrival_actual": pa.string(), "status": pa.string(),
    "reason": pa.string(), "triage": pa.string(), "known": pa.bool_(),
}
DECISION_SCHEMA = ("kind int, turn long, callsign string, icao24 string, page_id long, at timestamp_ntz, unique_key string, "
                   "flight_date date, departure_scheduled string, departure_actual string, arrival_scheduled string, "
                   "arrival_actual string, status string, reason string, triage string, known boolean")


def _before(at: datetime | None, limit: datetime) -> bool:
    return at is not None and at < limit


def _place(leg: dict) -> tuple:
    """A leg's place among its aircraft's legs, as ``latest_leg`` orders them; missing values come first."""
    return tuple((leg[c] is not None, leg[c]) for c in ("flight_date", "seconds", "departure_scheduled", "unique_key"))


def _reconciled(page: dict, stored: dict | None) -> dict:
    """The leg row that a page implies, as ``reconcile_legs`` gives it."""
    arrival = page["arrival_actual"] if page["status"] == "arrived" else None
    if stored and stored["unique_key"] == page["unique_key"]:
        kept = {c: stored[c] for c in ("flight_date", "departure_scheduled", "arrival_scheduled", "seconds")}
        actual = {c: new if stored[c] is None else stored[c] for c, new in (("departure_actual", page["departure_actual"]), ("arrival_actual", arrival))}
        return page | kept | actual
    return page | {"departure_actual": page["departure_actual"] if page["status"] in FLOWN_STATUSES else None, "arrival_actual": arrival}


def _leg_reason(leg: dict, has_route: bool) -> str | None:
    if any(leg[c] is None for c in I.LEG_FIELDS):
        return "missing_field"
    if any(len(leg[c]) > n for c, n in I.LEG_LENGTHS.items()):
        return "too_long"
    return None if has_route else "unknown_route"


def _upsert(latest: dict, keys: set, leg: dict) -> None:
    """Fold one update into its aircraft's latest leg. Earlier legs never become the latest again, so only their keys are kept."""
    old = latest.get(leg["icao24"])
    if old and old["unique_key"] == leg["unique_key"]:
        new = {c: leg[c] for c in ("departure_actual", "arrival_actual", "at") if leg[c] is not None}
        latest[leg["icao24"]] = old | new | {"status": leg["status"]}
    elif leg["unique_key"] not in keys:
        keys.add(leg["unique_key"])
        if not old or _place(leg) > _place(old):
            latest[leg["icao24"]] = leg


def _apply_poll(route: dict | None, latest: dict, keys: set, rows: list[dict]) -> tuple[dict | None, list[dict]]:
    """One poll of one callsign: closures, triage, and the pages of the aircraft to scrape. Returns the route and the decisions."""
    seen = [row for row in rows if row["kind"] == SEEN]
    stored = {row["icao24"]: latest.get(row["icao24"]) for row in seen}
    complete = route is not None and all(route[c] for c in ROUTE_FIELDS)
    closures, scraped = [], set()
    for row in seen:
        leg = stored[row["icao24"]]
        fresh = leg and leg["at"] is not None and leg["at"] >= row["at"] - timedelta(minutes=I.REFRESH_MINUTES)
        if not (complete and fresh):
            scraped.add(row["icao24"])
        if leg and leg["status"] in ACTIVE_STATUSES and _before(leg["at"], row["at"] - timedelta(minutes=I.CLOSE_MINUTES)):
            closed = {"kind": CLOSURE, "turn": row["turn"], "status": "arrived", "departure_actual": None, "arrival_actual": None, "at": None}
            closures.append((row["polled_at"], BEFORE, leg | closed))
    pages = sorted((row for row in rows if row["kind"] == PAGE and row["icao24"] in scraped), key=itemgetter("at", "page_id"))
    for page in pages:
        if page["route_ok"]:
            accepted = {c: page[c] for c in ROUTE_FIELDS if page[c] is not None and (c, page[c]) != ("airline_name", I.UNKNOWN_AIRLINE)}
            route = page if route is None else route | accepted
    offered = [_reconciled(page, stored[page["icao24"]]) if page["unique_key"] is not None else page for page in pages]
    for leg in offered:
        leg["reason"] = _leg_reason(leg, route is not None) if leg["unique_key"] is not None else None
    updates = closures + [(leg["at"], leg["page_id"], leg) for leg in offered if leg["unique_key"] is not None and leg["reason"] is None]
    for _at, _page, leg in sorted(updates, key=itemgetter(0, 1)):
        _upsert(latest, keys, leg)
    # Scraped states take the leg just scraped for their aircraft, direct ones the stored latest leg.
    last = {leg["icao24"]: leg for leg in offered if leg["unique_key"] is not None}
    states = []
    for row in seen:
        scrape = row["icao24"] in scraped
        leg = (last if scrape else stored).get(row["icao24"]) or {}
        fields = {c: leg.get(c) for c in ("unique_key", "flight_date", "departure_scheduled")}
        states.append(row | fields | {"triage": "scrape" if scrape else "direct", "known": leg.get("unique_key") in keys})
    return route, [leg for _at, _page, leg in closures] + offered + states


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, found = pa.schema(list(DECISIONS.items())), []
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _callsign, events in groupby(rows, itemgetter("callsign")):
        route, latest, keys = None, {}, set()
        for turn, part in groupby(events, itemgetter("turn")):
            if turn == BEFORE:
                for row in part:
                    if row["kind"] == ROUTE:
                        route = row
                    else:
                        _upsert(latest, keys, row)
                continue
            route, decisions = _apply_poll(route, latest, keys, list(part))
            found += [{c: row.get(c) for c in DECISIONS} for row in decisions]
            if len(found) >= OUT_ROWS:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
    yield pa.RecordBatch.from_pylist(found, schema)


def replay_polls(states: DataFrame, observations: DataFrame, routes: DataFrame, legs: DataFrame) -> DataFrame:
    """What each poll decides, given the stored routes and legs and all that earlier polls changed.

    ``states`` has turn (the poll's place in time, from 0), polled_at, observed_at, callsign and icao24;
    ``observations`` has the page observations with turn and route_ok (whether the page's route can be stored).
    Of the rows returned, those of kind SEEN tell an aircraft's triage and leg in a poll, those of kind PAGE the leg row
    of each page that counts, with the ``reason`` if it is refused, and those of kind CLOSURE the legs closed.
    """
    ship_package(states.sparkSession)
    seen = states.groupBy("turn", "polled_at", "callsign", "icao24").agg(F.max("observed_at").alias("at"))
    parts = [
        routes.select("callsign", *ROUTE_FIELDS, F.lit(ROUTE).alias("kind"), F.lit(BEFORE).cast("long").alias("turn")),
        legs.withColumnRenamed("last_update", "at").withColumns({"kind": F.lit(LEG), "turn": F.lit(BEFORE).cast("long"), "seconds": clock_seconds(F.col("departure_scheduled"))}),
        seen.withColumn("kind", F.lit(SEEN)),
        observations.select(
            "turn", "page_id", "callsign", "icao24", "unique_key", "flight_date", "departure_scheduled", "departure_actual", "arrival_scheduled",
            "arrival_actual", "status", *ROUTE_FIELDS, "route_ok", F.col("observed_at").alias("at"), F.lit(PAGE).alias("kind"),
            clock_seconds(F.col("departure_scheduled")).alias("seconds")),
    ]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return events.repartition("callsign").sortWithinPartitions("callsign", "turn").mapInArrow(_replay, DECISION_SCHEMA)
