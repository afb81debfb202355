"""Ingestion jobs: raw polls, weather replies and schedule pages into the flight store.

Each public function takes ``(spark, base_dir)``, reads the landed inputs and
stored tables from ``base_dir`` and returns a DataFrame. Jobs whose purpose
is to change a table write the new version under a fresh run folder in the
cluster-shared work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators import ingest as I
from contrail.operators import pages as PG
from contrail.session import at_least_one_task_each, materialize, run_dir
from contrail.sources import dimensions as D
from contrail.sources import feed
from contrail.sources.pages import extract_page_fields as _page_fields
from contrail.sources.store import read_back, write_table
from contrail.sources.tables import read_table

STORE_AS_OF = "2026-03-30 12:00:00"
AIRPORT_NAME_SEARCH = "lin"
COUNTRY_NAME_SEARCH = "ra"

POSITION_OUT_COLUMNS = [
    "request_id", "pos", "indice", "callsign", "icao24", "flight_date", "departure_scheduled", "unique_key",
    "longitude", "latitude", "baro_altitude", "geo_altitude", "on_ground", "velocity", "vertical_rate",
    *schemas.WEATHER_COLUMNS,
]


def _states(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.parse_snapshot_states(read_table(spark, base_dir, "snapshots"))


def _filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.filter_states(_states(spark, base_dir))


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return at_least_one_task_each(read_table(spark, base_dir, "flight_pages"), "page_id")


def _observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return PG.page_observations(_page_fields(_pages(spark, base_dir)))


def parse_snapshot_states(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed state rows of every successful fetch; unreadable bodies go to a quarantine table."""
    out = out_dir or run_dir(spark, "parse_snapshot_states")
    bodies = materialize(feed.poll_bodies(read_table(spark, base_dir, "snapshots")))
    write_table(feed.unreadable_bodies(bodies), f"{out}/quarantine")
    write_table(feed.body_states(bodies), f"{out}/states")
    return read_back(spark, f"{out}/states", schemas.STATES)


def filter_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polled states of the tracked airline prefix that have coordinates, callsigns cleaned."""
    return _filtered(spark, base_dir)


def source_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed position-feed fetches per outcome code, usual codes always listed; quota flag on 429."""
    return feed.source_error_counts(read_table(spark, base_dir, "snapshots"))


def parse_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven weather columns of each weather reply (all NULL for a failed or unreadable reply)."""
    return feed.parse_weather(read_table(spark, base_dir, "weather_replies")).drop("readable", "answered_at")


def extract_page_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw airline, airport, status and clock texts of each landed schedule page."""
    return _page_fields(_pages(spark, base_dir))


def build_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The route observation of each page: airline, normalized airport codes, commercial flag."""
    return _observations(spark, base_dir).select(
        "page_id", "callsign", "airline_name", "origin_code", "destination_code", "commercial_flight")


def classify_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's free-text status mapped to departing, en route, arrived or unknown."""
    return _observations(spark, base_dir).select("page_id", "status")


def clean_clock_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four clock texts of each page as 24-hour HH:mm:00, NULL when unreadable."""
    return _observations(spark, base_dir).select(
        "page_id", "departure_scheduled", "departure_actual", "arrival_scheduled", "arrival_actual")


def assign_leg_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leg key, scrape date and scheduled departure of each page with a readable departure time."""
    return PG.assign_leg_keys(_page_fields(_pages(spark, base_dir)))


def scrape_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per callsign: page loads, timeouts, parsed pages, keyed pages, latest page's commercial flag."""
    return PG.scrape_counts(_page_fields(_pages(spark, base_dir)))


def load_airports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The airports dimension, first line per exact code winning; written as a table."""
    out = out_dir or run_dir(spark, "load_airports")
    write_table(D.load_airports(read_table(spark, base_dir, "airports")), f"{out}/airports")
    return read_back(spark, f"{out}/airports")


def load_countries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The countries dimension, one row per English name; written as a table."""
    out = out_dir or run_dir(spark, "load_countries")
    write_table(D.load_countries(read_table(spark, base_dir, "countries")), f"{out}/countries")
    return read_back(spark, f"{out}/countries")


def search_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports whose name contains 'lin' (case-insensitive), by code, first 50."""
    airports = D.load_airports(read_table(spark, base_dir, "airports"))
    return D.search_airports(airports, name=AIRPORT_NAME_SEARCH, limit=50)


def search_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries whose name contains 'ra' (case-insensitive), by name, first 20."""
    countries = D.load_countries(read_table(spark, base_dir, "countries"))
    return D.search_countries(countries, name=COUNTRY_NAME_SEARCH, limit=20)


def triage_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each polled state's flight must be scraped or can be loaded directly."""
    triaged = I.triage_states(_filtered(spark, base_dir), read_table(spark, base_dir, "routes"),
                              read_table(spark, base_dir, "legs"))
    return triaged.select("request_id", "pos", "callsign", "icao24", "triage")


def attach_leg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each polled state with the date, scheduled departure and key of its aircraft's latest leg."""
    attached = I.attach_leg(_filtered(spark, base_dir), read_table(spark, base_dir, "legs"))
    return attached.select("request_id", "pos", "callsign", "icao24", "flight_date", "departure_scheduled",
                           "unique_key")


def enrich_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each polled state with the weather of its exact point from the weather replies."""
    replies = feed.parse_weather(read_table(spark, base_dir, "weather_replies"))
    return I.enrich_weather(_filtered(spark, base_dir), replies).select("request_id", "pos", *schemas.WEATHER_COLUMNS)


def reconcile_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leg row each keyed page implies, merged with the aircraft's latest stored leg when keys match."""
    # Pages are parsed once, though the seen aircraft and the leg rows both come from them.
    rows = I.reconcile_legs(materialize(_observations(spark, base_dir)), read_table(spark, base_dir, "legs"))
    return rows.drop("observed_at")


def upsert_routes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routes after folding in every scraped page's commercial route observation; written as a new version."""
    out = out_dir or run_dir(spark, "upsert_routes")
    merged = I.upsert_routes(read_table(spark, base_dir, "routes"), _observations(spark, base_dir))
    write_table(merged, f"{out}/routes")
    return read_back(spark, f"{out}/routes", schemas.ROUTES)


def upsert_legs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legs after folding in every scraped page's reconciled leg row; written as a new version."""
    out = out_dir or run_dir(spark, "upsert_legs")
    legs = read_table(spark, base_dir, "legs")
    updates = I.reconcile_legs(materialize(_observations(spark, base_dir)), legs)
    write_table(I.upsert_legs(legs, updates), f"{out}/legs")
    return read_back(spark, f"{out}/legs", schemas.LEGS)


def _direct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    legs = read_table(spark, base_dir, "legs")
    filtered = _filtered(spark, base_dir)
    triaged = I.triage_states(filtered, read_table(spark, base_dir, "routes"), legs)
    attached = I.attach_leg(triaged.filter(F.col("triage") == "direct"), legs)
    replies = feed.parse_weather(read_table(spark, base_dir, "weather_replies"))
    return I.enrich_weather(attached, replies)


def append_positions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """New position rows for directly loadable states, numbered above the stored maximum; appended.

    Polls already present in the positions table are not appended again.
    """
    out = out_dir or run_dir(spark, "append_positions")
    positions = read_table(spark, base_dir, "positions")
    loaded = positions.select("request_id").distinct()
    direct = _direct_rows(spark, base_dir).join(loaded, "request_id", "left_anti")
    top = positions.agg(F.max("indice")).first()[0] or 0
    rows = I.new_position_rows(direct, top).select(*schemas.POSITION_COLUMNS, "pos")
    write_table(rows, f"{out}/positions")
    return read_back(spark, f"{out}/positions").select(*POSITION_OUT_COLUMNS)


def split_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Candidate position rows with the first constraint they break (NULL when loadable); rejects quarantined."""
    out = out_dir or run_dir(spark, "split_rejects")
    legs = read_table(spark, base_dir, "legs")
    candidates = I.attach_leg(_filtered(spark, base_dir), legs)
    rows = I.reject_reason(legs, candidates).select("request_id", "pos", "callsign", "reason")
    write_table(rows, f"{out}/candidates")
    result = read_back(spark, f"{out}/candidates")
    write_table(result.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return result


def close_stale_legs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest legs of seen aircraft closed as arrived after 90 silent minutes; legs rewritten."""
    out = out_dir or run_dir(spark, "close_stale_legs")
    legs = read_table(spark, base_dir, "legs")
    closed = I.close_stale_legs(legs, _filtered(spark, base_dir), STORE_AS_OF)
    write_table(closed, f"{out}/closed")
    closed = read_back(spark, f"{out}/closed")
    write_table(I.apply_closures(legs, closed), f"{out}/legs")
    return closed


def _run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshots = read_table(spark, base_dir, "snapshots")
    frame = I.poll_frame(feed.parse_snapshot_states(snapshots), read_table(spark, base_dir, "routes"),
                         read_table(spark, base_dir, "legs"))
    return I.run_counts(snapshots, frame)


def run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per poll: states extracted, the scrape/direct split, and position rows offered and accepted."""
    return _run_counts(spark, base_dir)


def triage_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scrape and direct shares of each poll's extracted states, in percent."""
    return I.triage_share(_run_counts(spark, base_dir))
