"""Jobs over the flight store (routes, legs, positions) read from a folder of tables.

Each public function takes ``(spark, base_dir)`` and returns a DataFrame. The
store's as-of time is the instant its history runs up to; queries about
"current" flights are evaluated at that instant, never at the wall clock.
The ``*_SQL`` constants state the same results in plain SQL over the tables
(registered as views under their names) and serve as reference checks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas
from contrail.operators import delays as D
from contrail.operators import legs as L
from contrail.operators import positions as P
from contrail.operators import rotations as R
from contrail.operators import tracks as T
from contrail.session import run_dir
from contrail.sources.dimensions import load_airports
from contrail.sources.store import counted, export_records, read_back, write_table
from contrail.sources.tables import read_table

# The instant the stored history runs up to.
STORE_AS_OF = "2026-03-30 12:00:00"
# The callsign the per-flight views and the timeline report on.
TRACKED_CALLSIGN = "AFR77"
TIMELINE_LIMIT = 500
# Flight dates that one route's nested history reaches back.
HISTORY_DAYS = 31


def _normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.normalize_legs(read_table(spark, base_dir, "legs"), STORE_AS_OF)


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.current_legs(_normalized(spark, base_dir), STORE_AS_OF)


def latest_leg(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent stored leg of each aircraft flying a callsign."""
    return L.latest_leg(read_table(spark, base_dir, "legs"))


def rebuild_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each leg's four event timestamps, repaired for flights crossing midnight."""
    return L.rebuild_timestamps(read_table(spark, base_dir, "legs"), STORE_AS_OF)


def audit_day_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day shifts each leg received, its actual duration and an implausible-duration flag."""
    return L.audit_day_shifts(read_table(spark, base_dir, "legs"), STORE_AS_OF)


def normalize_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every leg with repaired timestamps and departure/arrival delays in minutes."""
    return _normalized(spark, base_dir)


def done_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished flights with a known arrival delay."""
    return L.done_legs(_normalized(spark, base_dir))


def current_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights in progress (departing or en route), without legs gone stale."""
    return _current(spark, base_dir)


def leg_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tracked callsign's live and finished legs, most recently updated first, top 500, ranked."""
    return L.leg_timeline(_normalized(spark, base_dir), STORE_AS_OF, callsign=TRACKED_CALLSIGN, kind="all",
                          limit=TIMELINE_LIMIT)


def current_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All recorded positions of flights in progress."""
    return P.current_positions(read_table(spark, base_dir, "positions"), _current(spark, base_dir))


def history_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All recorded positions of flights not in progress (the complement of current_positions)."""
    return P.history_positions(read_table(spark, base_dir, "positions"), _current(spark, base_dir))


def current_position_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight-dynamics columns of the tracked callsign's in-progress positions."""
    return P.current_position_view(read_table(spark, base_dir, "positions"), _current(spark, base_dir),
                                   TRACKED_CALLSIGN)


def current_weather_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather columns (no temperature) of the tracked callsign's in-progress positions."""
    return P.current_weather_view(read_table(spark, base_dir, "positions"), _current(spark, base_dir),
                                  TRACKED_CALLSIGN)


def current_light_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place and weather condition of the tracked callsign's in-progress positions."""
    return P.current_light_view(read_table(spark, base_dir, "positions"), _current(spark, base_dir),
                                TRACKED_CALLSIGN)


def current_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes with at least one flight in progress."""
    return P.current_routes(read_table(spark, base_dir, "routes"), _current(spark, base_dir))


def callsign_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Callsigns seen only in positions or only in routes."""
    return P.callsign_difference(read_table(spark, base_dir, "positions"), read_table(spark, base_dir, "routes"))


def distinct_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct polls that contributed positions, and the number of position rows."""
    return P.distinct_polls(read_table(spark, base_dir, "positions"))


def flight_dossier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every route with its live and historical legs and their positions, newest leg first."""
    return P.flight_dossier(read_table(spark, base_dir, "routes"), read_table(spark, base_dir, "legs"),
                            read_table(spark, base_dir, "positions"), STORE_AS_OF)


def flight_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every route with arrays of its last month's live and finished legs, each with the array of its positions."""
    last = date.fromisoformat(STORE_AS_OF[:10])
    return P.nested_dossier(read_table(spark, base_dir, "routes"), read_table(spark, base_dir, "legs"),
                            read_table(spark, base_dir, "positions"), STORE_AS_OF, last - timedelta(days=HISTORY_DAYS), last)


def reset_live_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Close every active leg as arrived and empty the positions table; returns the rewritten legs."""
    out = out_dir or run_dir(spark, "reset_live_state")
    legs = read_table(spark, base_dir, "legs")
    write_table(L.reset_live_state(legs), f"{out}/legs")
    empty = spark.createDataFrame([], schemas.POSITIONS)
    write_table(empty, f"{out}/positions")
    return read_back(spark, f"{out}/legs", schemas.LEGS)


def _delete(spark: SparkSession, tables: dict[str, DataFrame], kept: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the kept rows of each table as a new version; count the rows of the input and those written."""
    rows = []
    for name, table in tables.items():
        after = counted(kept[name], lambda df, name=name: write_table(df, f"{out}/{name}"))
        before = table.count()
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def purge_routes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete non-commercial routes with their legs and positions; report counts per table."""
    tables = {n: read_table(spark, base_dir, n) for n in ("routes", "legs", "positions")}
    return _delete(spark, tables, P.purge_plan(**tables), out_dir or run_dir(spark, "purge_routes"))


def cascade_delete(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete the routes whose deletion was asked for, with their legs and positions; report counts per table."""
    tables = {n: read_table(spark, base_dir, n) for n in ("routes", "legs", "positions")}
    kept = P.cascade_delete(**tables, callsigns=read_table(spark, base_dir, "route_deletions"))
    return _delete(spark, tables, kept, out_dir or run_dir(spark, "cascade_delete"))


def leg_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each flight leg was seen, how far it flew and where contact was lost."""
    return T.leg_tracks(read_table(spark, base_dir, "positions"))


def delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival delays by airline, origin, destination, destination country, and for all flights."""
    return D.delay_report(L.done_legs(_normalized(spark, base_dir)), read_table(spark, base_dir, "routes"),
                          load_airports(read_table(spark, base_dir, "airports")))


def aircraft_rotations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each aircraft stood between its flights, and the delay it came with and left with."""
    return R.aircraft_rotations(_normalized(spark, base_dir), read_table(spark, base_dir, "routes"))


def export_leg_timeline(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the full leg timeline (current and finished legs) as JSON records and CSV.

    Missing values are written as JSON null (fields are never dropped from a
    record, and not-a-number never appears as text). The row count of the JSON
    is written beside the files. Returns the rows as written.
    """
    out = out_dir or run_dir(spark, "export_leg_timeline")
    rows = L.leg_timeline(_normalized(spark, base_dir), STORE_AS_OF, kind="all").drop("timeline")
    count = export_records(rows, f"{out}/json", "json")
    export_records(rows, f"{out}/csv", "csv")
    spark.createDataFrame([(count,)], "row_count bigint").coalesce(1).write.mode("overwrite").json(f"{out}/row_count")
    return spark.read.schema(rows.schema).json(f"{out}/json")
