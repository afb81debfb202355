"""Position and route queries over current and past flights, plus store consistency checks.

Positions are the largest table and grow without bound, so every query here
is a semi or anti join against the set of current legs, which is bounded by
the aircraft in the air at one time. Adaptive execution broadcasts that set when
its measured size is small; otherwise it splits skewed position partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.schemas import POSITION_COLUMNS

LEG_MATCH_KEYS = ["unique_key", "callsign", "icao24"]

POSITION_VIEW_COLUMNS = [
    "indice", "request_id", "callsign", "icao24", "longitude", "latitude", "baro_altitude", "geo_altitude",
    "on_ground", "velocity", "vertical_rate", "unique_key",
]
WEATHER_VIEW_COLUMNS = [
    "indice", "request_id", "callsign", "icao24", "longitude", "latitude", "wind_speed", "gust_speed",
    "visibility", "cloud_coverage", "rain", "global_condition", "unique_key",
]
LIGHT_VIEW_COLUMNS = [
    "indice", "request_id", "callsign", "icao24", "longitude", "latitude", "global_condition", "unique_key",
]


def current_keys(current: DataFrame) -> DataFrame:
    """Match keys of the flights in progress."""
    return current.select(*LEG_MATCH_KEYS)


def current_positions(positions: DataFrame, current: DataFrame) -> DataFrame:
    """Positions of flights in progress: (unique_key, callsign, icao24) matches a current leg."""
    return positions.join(current_keys(current), on=LEG_MATCH_KEYS, how="left_semi").select(*POSITION_COLUMNS)


def history_positions(positions: DataFrame, current: DataFrame) -> DataFrame:
    """Positions of every flight not in progress: the exact complement of current_positions."""
    return positions.join(current_keys(current), on=LEG_MATCH_KEYS, how="left_anti").select(*POSITION_COLUMNS)


def _callsign_view(positions: DataFrame, current: DataFrame, callsign: str, columns: list[str],
                   limit: int | None) -> DataFrame:
    # The callsign predicate reaches both Parquet scans: positions directly, legs before
    # the current-leg keys are computed.
    rows = current_positions(positions.filter(F.col("callsign") == callsign),
                             current.filter(F.col("callsign") == callsign))
    rows = rows.select(*columns)
    if limit is not None:
        if limit < 1:
            raise ValueError("limit must be at least 1")
        rows = rows.orderBy(F.col("request_id").desc(), F.col("indice").desc()).limit(limit)
    return rows


def current_position_view(positions: DataFrame, current: DataFrame, callsign: str, limit: int | None = None) -> DataFrame:
    """Flight-dynamics columns of one callsign's in-progress positions."""
    return _callsign_view(positions, current, callsign, POSITION_VIEW_COLUMNS, limit)


def current_weather_view(positions: DataFrame, current: DataFrame, callsign: str, limit: int | None = None) -> DataFrame:
    """Weather columns (no temperature) of one callsign's in-progress positions."""
    return _callsign_view(positions, current, callsign, WEATHER_VIEW_COLUMNS, limit)


def current_light_view(positions: DataFrame, current: DataFrame, callsign: str, limit: int | None = None) -> DataFrame:
    """Place and weather condition of one callsign's in-progress positions."""
    return _callsign_view(positions, current, callsign, LIGHT_VIEW_COLUMNS, limit)


def current_routes(
    routes: DataFrame,
    current: DataFrame,
    origin: str | None = None,
    destination: str | None = None,
    airline: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Routes with at least one flight in progress, with optional case-insensitive filters.

    Origin and destination match the whole code; airline matches a substring.
    Wildcards typed by the user (``%``, ``_``) stay active.
    """
    df = routes
    if origin is not None:
        df = df.filter(F.col("origin_code").ilike(origin))
    if destination is not None:
        df = df.filter(F.col("destination_code").ilike(destination))
    if airline is not None:
        df = df.filter(F.col("airline_name").ilike(f"%{airline}%"))
    df = df.join(current.select("callsign").distinct(), on="callsign", how="left_semi")
    df = df.select("callsign", "airline_name", "origin_code", "destination_code")
    if limit is not None:
        df = df.orderBy("callsign").limit(limit)
    return df


def callsign_difference(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Callsigns present on one side only: 'positions_only' or 'routes_only'.

    Both sides are tagged, unioned and grouped once, so each side is reduced
    by partial aggregation before a single shuffle.
    """
    p = positions.select("callsign", F.lit(True).alias("in_p"), F.lit(False).alias("in_r"))
    r = routes.select("callsign", F.lit(False).alias("in_p"), F.lit(True).alias("in_r"))
    both = p.unionByName(r).groupBy("callsign").agg(F.bool_or("in_p").alias("in_p"), F.bool_or("in_r").alias("in_r"))
    return both.filter(F.col("in_p") != F.col("in_r")).select(
        "callsign", F.when(F.col("in_p"), F.lit("positions_only")).otherwise(F.lit("routes_only")).alias("side")
    )


def distinct_polls(positions: DataFrame) -> DataFrame:
    """Number of distinct polls that contributed positions, and the number of position rows."""
    return positions.agg(
        F.count_distinct("request_id").alias("polls"),
        F.count(F.lit(1)).alias("positions"),
    )


def cascade_delete(routes: DataFrame, legs: DataFrame, positions: DataFrame,
                   callsigns: DataFrame) -> dict[str, DataFrame]:
    """Rows kept after deleting the given routes and, by cascade, their legs and those legs' positions."""
    deleted_routes = routes.join(callsigns.select("callsign").distinct(), "callsign", "left_semi").select("callsign")
    kept_routes = routes.join(deleted_routes, on="callsign", how="left_anti")
    deleted_legs = legs.join(deleted_routes, on="callsign", how="left_semi").select("unique_key")
    kept_legs = legs.join(deleted_legs, on="unique_key", how="left_anti")
    kept_positions = positions.join(deleted_legs, on="unique_key", how="left_anti")
    return {"routes": kept_routes, "legs": kept_legs, "positions": kept_positions}


def purge_plan(routes: DataFrame, legs: DataFrame, positions: DataFrame) -> dict[str, DataFrame]:
    """Rows kept after deleting non-commercial routes and, by cascade, their legs and positions."""
    non_commercial = routes.filter(~F.coalesce(F.col("commercial_flight"), F.lit(False))).select("callsign")
    return cascade_delete(routes, legs, positions, non_commercial)


def _dossier_tables(routes: DataFrame, legs: DataFrame, positions: DataFrame, as_of, callsign: str | None,
                    date_from, date_to) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Route columns, live and finished legs, and position columns of the chosen callsign and flight dates."""
    from contrail.operators.legs import normalize_legs, with_timeline

    if callsign is not None:
        routes, legs, positions = (df.filter(F.col("callsign") == callsign) for df in (routes, legs, positions))
        if routes.isEmpty():
            raise LookupError(f"no route has the callsign {callsign!r}")
    if date_from is not None:
        legs, positions = (df.filter(F.col("flight_date") >= F.lit(date_from).cast("date")) for df in (legs, positions))
    if date_to is not None:
        legs, positions = (df.filter(F.col("flight_date") <= F.lit(date_to).cast("date")) for df in (legs, positions))
    pos = positions.select("unique_key", "callsign", "icao24", "indice", "request_id", "longitude", "latitude",
                           "baro_altitude", "geo_altitude", "velocity", "on_ground", "observed_at")
    r = routes.select("callsign", "airline_name", "origin_code", "destination_code")
    return r, with_timeline(normalize_legs(legs, as_of), as_of), pos


def flight_dossier(routes: DataFrame, legs: DataFrame, positions: DataFrame, as_of,
                   callsign: str | None = None, date_from=None, date_to=None) -> DataFrame:
    """Route, its live and historical legs, and each leg's positions, as one flat table.

    One row per (leg, position), or one row per leg without positions; a
    route without legs keeps one row with its route columns only. The order is
    newest leg first (last_update descending, NULLs last), then by poll and
    serial. Kept flat rather than nested arrays so that a callsign with a very
    long history is never gathered into a single group. ``date_from`` /
    ``date_to`` bound the flight dates (inclusive) and reach both the leg and
    the position scans. Route columns are added to the legs first, so positions
    are joined on their leg's key only and a busy callsign stays spread out.
    With a ``callsign`` the rows come in order, and a callsign that no route has
    raises LookupError.
    """
    r, legs, pos = _dossier_tables(routes, legs, positions, as_of, callsign, date_from, date_to)
    flown = r.join(legs, "callsign")
    without_legs = r.join(legs.select("callsign").distinct(), "callsign", "left_anti")
    out = flown.join(pos, ["unique_key", "callsign", "icao24"], "left").unionByName(without_legs, allowMissingColumns=True)
    out = out.select(*r.columns, *[c for c in out.columns if c not in r.columns])
    if callsign is None:
        return out
    return out.orderBy(F.col("last_update").desc_nulls_last(), "unique_key", F.col("request_id").asc_nulls_last(), "indice")


def nested_dossier(routes: DataFrame, legs: DataFrame, positions: DataFrame, as_of, date_from, date_to,
                   callsign: str | None = None) -> DataFrame:
    """One row per route, with its ``live`` and ``history`` legs as arrays, and each leg's ``positions`` as an array.

    Holds the same routes, legs and positions in the same order as
    ``flight_dossier``; what is missing is an empty array, never NULL. The
    flight dates from ``date_from`` to ``date_to`` (inclusive) must be given:
    they bound how much one row holds, a callsign's flights of those days.
    """
    if date_from is None or date_to is None:
        raise ValueError("a nested dossier needs the first and the last flight date")
    r, legs, pos = _dossier_tables(routes, legs, positions, as_of, callsign, date_from, date_to)
    leg = ["unique_key", "callsign", "icao24"]
    seen = F.struct("request_id", *[c for c in pos.columns if c not in (*leg, "request_id")])
    # A leg's positions sort by poll and serial, the first fields of each.
    tracks = pos.groupBy(*leg).agg(F.sort_array(F.collect_list(seen)).alias("positions"))
    flown = legs.join(tracks, leg, "left").withColumn("positions", F.coalesce("positions", F.array()))
    newest_first = F.coalesce(-F.unix_micros(F.col("last_update").cast("timestamp")), F.lit((1 << 63) - 1))
    entry = F.struct(newest_first.alias("age"), "unique_key", F.struct(*[c for c in flown.columns if c not in ("callsign", "timeline")]).alias("leg"))
    arrays = flown.groupBy("callsign").agg(*[
        F.transform(F.sort_array(F.collect_list(F.when(F.col("timeline") == kind, entry))), lambda e: e["leg"]).alias(name)
        for name, kind in (("live", "live"), ("history", "historical"))])
    return r.join(arrays, "callsign", "left").withColumns({name: F.coalesce(name, F.array()) for name in ("live", "history")})
