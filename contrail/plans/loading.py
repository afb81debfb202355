"""Loading landed polls into the flight store, in time order.

A poll's triage depends on what earlier polls wrote (a leg refreshed by the
previous poll's page is fresh for this one), but only for the same callsign.
So all pending polls are loaded together: each callsign is followed through
them in order, and everything else is DataFrame work over all polls at once.
They are committed as one batch of change rows with manifest entries; a poll
already in the manifest is skipped, so replaying landed files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.timeutil import ts_lit
from contrail.operators import ingest as I
from contrail.operators import pages as PG
from contrail.operators.numbering import number_rows
from contrail.operators.repair import misdated_legs, repair_report, repaired_legs, repaired_positions
from contrail.operators.replay import CLOSURE, PAGE, SEEN, replay_polls
from contrail.operators.run_metrics import run_samples
from contrail.session import materialize, path_exists, run_dir, spread
from contrail.sources import feed
from contrail.sources.pages import extract_page_fields
from contrail.sources.store import FlightStore, read_back, write_table
from contrail.sources.tables import read_table

ROUTE_UPDATE_COLUMNS = ["callsign", "airline_name", "origin_code", "destination_code", "commercial_flight",
                        "observed_at", "page_id"]
LEG_UPDATE_COLUMNS = [*schemas.LEG_COLUMNS, "observed_at", "page_id"]
REJECT_COLUMNS = ["table_name", "request_id", "item", "callsign", "reason"]
COUNT_COLUMNS = ["request_id", "extracted", "scrape", "direct", "positions_offered", "positions_accepted",
                 "routes_upserted", "legs_upserted"]


def _closure_rows(closed: DataFrame, legs_now: DataFrame, at) -> DataFrame:
    """Status-only leg updates for closed legs (last_update untouched)."""
    keys = closed.select("unique_key")
    return legs_now.join(keys, "unique_key", "left_semi").select(
        "unique_key", "callsign", "icao24", "flight_date", "departure_scheduled",
        F.lit(None).cast("string").alias("departure_actual"), "arrival_scheduled",
        F.lit(None).cast("string").alias("arrival_actual"), F.lit("arrived").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("last_update"), ts_lit(at).alias("observed_at"),
        F.lit(None).cast("bigint").alias("page_id"))


def _commit(store: FlightStore, batch: int, polls: DataFrame, checked: DataFrame, routes_offered: DataFrame, legs_offered: DataFrame,
            page_poll: DataFrame, route_updates: DataFrame, leg_updates: DataFrame) -> None:
    """Number the accepted positions, count each poll's rows and commit all as one batch."""
    accepted = checked.filter(F.col("reason").isNull())
    positions = I.new_position_rows(accepted, store.max_indice()).select(*schemas.POSITION_COLUMNS, "pos")
    counts = checked.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("triage") == "scrape").alias("scrape"),
        F.count_if(F.col("triage") == "direct").alias("direct"),
        F.count(F.lit(1)).alias("positions_offered"),
        F.count_if(F.col("reason").isNull()).alias("positions_accepted"),
    )
    counts = polls.join(counts, "request_id", "left")
    rejects = checked.select(F.lit("positions").alias("table_name"), "request_id", F.col("pos").cast("bigint").alias("item"), "callsign", "reason")
    for table, offered in (("routes", routes_offered), ("legs", legs_offered)):
        rows = offered.select("page_id", "callsign", "reason").join(page_poll, "page_id")
        counts = counts.join(rows.groupBy("request_id").agg(
            F.count(F.lit(1)).alias(f"{table}_offered"), F.count_if(F.col("reason").isNull()).alias(f"{table}_upserted"),
        ), "request_id", "left")
        rejects = rejects.unionByName(
            rows.select(F.lit(table).alias("table_name"), "request_id", F.col("page_id").alias("item"), "callsign", "reason"))
    counts = counts.fillna(0).select(*COUNT_COLUMNS, "routes_offered", "legs_offered")
    store.commit(batch, polls, route_updates, leg_updates, positions, counts, rejects.filter(F.col("reason").isNotNull()))


def load_poll(store: FlightStore, snapshots: DataFrame, pages: DataFrame, replies: DataFrame, batch: int) -> None:
    """Apply the polls in ``snapshots`` as one batch: close, triage, scrape, reconcile, enrich, load."""
    polls = snapshots.select("request_id").distinct()
    states = materialize(I.filter_states(feed.parse_snapshot_states(snapshots)))
    # Closures come before every page of the batch, so that a page seen in it has the last word.
    first_poll = snapshots.agg(F.min("observed_at")).first()[0]
    legs_now = materialize(store.legs(seen=states))
    routes_now = store.routes(seen=states)

    closed = I.close_stale_legs(legs_now, states)
    closures = _closure_rows(closed, legs_now, first_poll)

    triaged = I.triage_states(states, routes_now, legs_now)
    scrape = triaged.filter(F.col("triage") == "scrape")
    poll_pages = pages.join(polls, "request_id", "left_semi").join(
        scrape.select("callsign", "icao24").distinct(), ["callsign", "icao24"], "left_semi")
    obs = materialize(PG.page_observations(extract_page_fields(spread(poll_pages, "page_id"))))
    routes_offered = I.route_reject_reason(obs.filter(F.col("commercial_flight")).select(*ROUTE_UPDATE_COLUMNS))
    route_updates = routes_offered.filter(F.col("reason").isNull()).select(*ROUTE_UPDATE_COLUMNS)
    reconciled = I.reconcile_legs(obs, legs_now)
    # A leg needs a route: a stored one, or one that this batch brings and that is not itself rejected.
    known_routes = routes_now.select("callsign").unionByName(route_updates.select("callsign"))
    legs_offered = materialize(I.leg_reject_reason(known_routes, reconciled.withColumn("last_update", F.col("observed_at"))))
    page_updates = legs_offered.filter(F.col("reason").isNull()).select(*LEG_UPDATE_COLUMNS)
    leg_updates = closures.select(*LEG_UPDATE_COLUMNS).unionByName(page_updates)

    # Scraped states take the leg just scraped for their aircraft; direct states the stored latest leg.
    last_scraped = legs_offered.withColumn(
        "_r", F.row_number().over(Window.partitionBy("callsign", "icao24").orderBy(
            F.col("observed_at").desc(), F.col("page_id").desc()))).filter("_r = 1").select(
        "callsign", "icao24", "flight_date", "departure_scheduled", "unique_key")
    direct_rows = I.attach_leg(triaged.filter(F.col("triage") == "direct"), legs_now)
    scrape_rows = scrape.join(last_scraped, ["callsign", "icao24"], "left")
    rows = direct_rows.unionByName(scrape_rows)
    poll_replies = feed.parse_weather(replies.join(polls, "request_id", "left_semi"))
    rows = I.enrich_weather(rows, poll_replies)

    legs_after = I.upsert_legs(legs_now, leg_updates)
    checked = materialize(I.reject_reason(legs_after, rows))
    _commit(store, batch, polls, checked, routes_offered, legs_offered, poll_pages.select("page_id", "request_id"), route_updates, leg_updates)


def ingest_polls(store: FlightStore, snapshots: DataFrame, pages: DataFrame, replies: DataFrame) -> int:
    """Load every landed, not yet loaded poll in time order, as one batch; returns how many were loaded."""
    todo = snapshots.join(store.loaded_polls(), "request_id", "left_anti")
    times = todo.groupBy("request_id").agg(F.min("observed_at").alias("polled_at"))
    polls = materialize(number_rows(times, [F.col("polled_at"), F.col("request_id")], name="turn"))
    loaded = polls.count()
    if not loaded:
        return 0
    states = materialize(I.filter_states(feed.parse_snapshot_states(todo)).join(polls, "request_id"))
    aircraft = states.select("request_id", "callsign", "icao24").distinct()
    seen_pages = pages.join(aircraft, ["request_id", "callsign", "icao24"], "left_semi")
    page_poll = seen_pages.select("page_id", "request_id").join(polls.select("request_id", "turn"), "request_id")
    obs = PG.page_observations(extract_page_fields(spread(seen_pages, "page_id"))).join(page_poll, "page_id")
    obs = materialize(I.route_reject_reason(obs).withColumn("route_ok", F.col("commercial_flight") & F.col("reason").isNull()))

    decided = materialize(replay_polls(states, obs, store.routes(seen=states), store.legs(seen=states)))
    counted = decided.filter(F.col("kind") == PAGE)
    routes_offered = obs.filter(F.col("commercial_flight")).join(counted.select("page_id"), "page_id", "left_semi")
    route_updates = routes_offered.filter(F.col("reason").isNull()).select(*ROUTE_UPDATE_COLUMNS, "turn")
    legs_offered = counted.filter(F.col("unique_key").isNotNull())
    # A closure changes a leg's status only, and comes at its poll's time.
    closures = decided.filter(F.col("kind") == CLOSURE).join(polls.select("turn", "polled_at"), "turn").withColumn("page_id", F.lit(None).cast("bigint"))
    leg_updates = closures.unionByName(legs_offered.filter(F.col("reason").isNull()).withColumn("polled_at", F.col("at"))).select(
        *[c for c in schemas.LEG_COLUMNS if c != "last_update"], F.col("at").alias("last_update"), F.col("polled_at").alias("observed_at"), "page_id", "turn")

    triaged = decided.filter(F.col("kind") == SEEN).select("turn", "callsign", "icao24", "triage", "known", "unique_key", "flight_date", "departure_scheduled")
    rows = states.join(triaged, ["turn", "callsign", "icao24"], "left").fillna({"triage": "scrape", "known": False})
    rows = I.enrich_weather(rows, feed.parse_weather(replies.join(polls.select("request_id"), "request_id", "left_semi")))
    checked = materialize(I.known_reject_reason(rows))
    _commit(store, store.next_batch(), polls.select("request_id"), checked, routes_offered, legs_offered,
            page_poll.select("page_id", "request_id"), route_updates, leg_updates)
    return loaded


def ingest_poll_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every landed poll in order to the store; returns the per-poll load counts."""
    root = out_dir or run_dir(spark, "ingest_poll_batch")
    store = FlightStore(spark, base_dir, root)
    ingest_polls(store, read_table(spark, base_dir, "snapshots"), read_table(spark, base_dir, "flight_pages"),
                 read_table(spark, base_dir, "weather_replies"))
    counts = store.run_counts()
    if counts is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'string' if c == 'request_id' else 'bigint'}"
                                                   for c in COUNT_COLUMNS))
    return counts.select(*COUNT_COLUMNS)


def _loaded_store(spark: SparkSession, base_dir: str, root: str) -> FlightStore:
    """The store at ``root`` after loading all polls that it has not loaded yet as one batch."""
    store = FlightStore(spark, base_dir, root)
    snapshots = read_table(spark, base_dir, "snapshots").join(store.loaded_polls(), "request_id", "left_anti")
    load_poll(store, snapshots, read_table(spark, base_dir, "flight_pages"),
              read_table(spark, base_dir, "weather_replies"), store.next_batch())
    return store


def load_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all landed polls' results as one batch against the stored tables, rejecting bad rows.

    Routes (commercial only) are upserted first, then legs, then positions
    from the scraped and direct paths. Returns offered and accepted rows per
    table.
    """
    store = _loaded_store(spark, base_dir, out_dir or run_dir(spark, "load_batch"))
    accepted = {"routes": "routes_upserted", "legs": "legs_upserted", "positions": "positions_accepted"}
    total = store.run_counts().agg(*[F.sum(c).alias(c) for c in (*accepted.values(), *[f"{name}_offered" for name in accepted])]).first()
    rows = [(name, int(total[f"{name}_offered"] or 0), int(total[column] or 0), getattr(store, name)().count())
            for name, column in accepted.items()]
    return spark.createDataFrame(rows, "table_name string, rows_offered bigint, rows_accepted bigint, rows_after bigint")



def load_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every route, leg and position row that loading all landed polls turns away, with the reason, as quarantined.

    ``item`` is the page that a route or leg row came from, or a position's place in its poll. A rejected route takes
    its callsign's new legs with it, and a rejected leg its positions.
    """
    store = _loaded_store(spark, base_dir, out_dir or run_dir(spark, "load_rejects"))
    return store.rejects().select(*REJECT_COLUMNS)


def publish_run_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed poll in order and append each run's counts to the monitoring samples, once.

    Returns all samples published so far. Running totals go over all runs of the store, so a later call continues them.
    """
    root = out_dir or run_dir(spark, "publish_run_metrics")
    counts = ingest_poll_batch(spark, base_dir, root)
    samples = run_samples(counts, read_table(spark, base_dir, "snapshots"))
    published = f"{root}/metric_samples"
    if path_exists(spark, published):
        samples = samples.join(read_back(spark, published).select("request_id").distinct(), "request_id", "left_anti")
    samples.write.mode("append").parquet(published)
    return read_back(spark, published)


def repair_overnight_legs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all landed polls, then give flights stored a day late their right date and join them with their first leg.

    Writes the repaired legs and positions; returns one row for each leg that was misdated.
    """
    root = out_dir or run_dir(spark, "repair_overnight_legs")
    store = _loaded_store(spark, base_dir, root)
    legs, positions = materialize(store.legs()), store.positions()
    misdated = materialize(misdated_legs(legs))
    write_table(repaired_legs(legs, misdated), f"{root}/repaired/legs")
    write_table(repaired_positions(positions, misdated), f"{root}/repaired/positions")
    return repair_report(legs, positions, misdated)
