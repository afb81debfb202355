"""Flight-leg operators: latest leg per aircraft, timestamp repair, delays, current and finished legs.

Stored legs keep a date and four clock texts. A flight that crosses midnight
keeps the departure's date on every clock, so the clocks must be repaired
into real timestamps before delays mean anything. The repair is a fixed
sequence of day shifts, each step seeing the results of the previous one,
with any comparison involving a missing time counting as false.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.clock import clock_seconds
from contrail.functions.timeutil import ts_lit
from contrail.schemas import LEG_COLUMNS, NORMALIZED_LEG_COLUMNS

ACTIVE_STATUSES = ["departing", "en route"]
FLOWN_STATUSES = ["en route", "arrived"]

# Hours ahead of as_of beyond which a departure is taken to belong to the previous day.
FUTURE_MARGIN_HOURS = 6
# A current leg without arrival whose scheduled arrival has passed is stale after this silence.
STALE_AFTER = "INTERVAL '2' HOUR"

# Labels of the day shifts applied to a leg.
LABEL_INITIAL = "initial"
LABEL_S1 = "shifted_J-1_global"
LABEL_S2 = "shifted_J-1_global (scheduled+actual)"
LABEL_S3 = "shifted_J+1_departure_actual"
LABEL_S4 = "shifted_J+1_arrival_scheduled"
LABEL_S5 = "shifted_J+1_arrival_actual"
SUFFIX_S4 = " + J+1_arr_sched"
SUFFIX_S5 = " + J+1_arr_actual"
SUFFIX_SUSPICIOUS = " [SUSPICIOUS_DURATION]"


def _true(c: Column) -> Column:
    """A condition where NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def latest_leg(legs: DataFrame) -> DataFrame:
    """The most recent leg of each (callsign, icao24): greatest flight_date, then scheduled departure.

    Written as a grouped ``max_by`` rather than a ranking window, so partial
    aggregation collapses each aircraft's legs inside every map task before
    the shuffle; one aircraft holding a large share of legs then costs no more
    than any other key.
    """
    order = F.struct(
        F.col("flight_date"), clock_seconds(F.col("departure_scheduled")),
        F.col("departure_scheduled"), F.col("unique_key"),
    )
    payload = F.struct(*[F.col(c) for c in LEG_COLUMNS])
    return (
        legs.groupBy("callsign", "icao24")
        .agg(F.max_by(payload, order).alias("leg"))
        .select("leg.*")
    )


def with_repaired_timestamps(legs: DataFrame, as_of: datetime | str, early_tolerance_minutes: int = 0) -> DataFrame:
    """Add the four repaired timestamps, the five shift flags, the shift label and the flight duration.

    Each step's condition reduces to comparisons of the four unshifted times:
    step 1 moves scheduled departure and arrival together, so step 4 compares
    the unshifted ones; step 3 only runs without step 1 (so without step 2);
    step 5 compares against the departure as step 3 left it. Writing the flags
    this way keeps every expression a few comparisons deep instead of nesting
    each step inside the next, so filters pushed through it stay small.

    By default an actual departure even a minute before schedule is read as
    the next day (a 5-minute early departure shows as +1435 minutes);
    ``early_tolerance_minutes`` treats departures up to that many minutes
    early as early instead.
    """
    horizon = F.lit(_epoch_seconds_of(as_of) + FUTURE_MARGIN_HOURS * 3600)
    day = F.unix_date(F.col("flight_date")).cast("long") * F.lit(DAY_SECONDS)
    # The four unshifted times are produced once per leg by a one-row generator: later
    # filters on derived columns stop there instead of repeating the clock parsing.
    base = F.struct(
        (day + clock_seconds(F.col("departure_scheduled"))).alias("_ds"),
        (day + clock_seconds(F.col("departure_actual"))).alias("_da"),
        (day + clock_seconds(F.col("arrival_scheduled"))).alias("_as"),
        (day + clock_seconds(F.col("arrival_actual"))).alias("_aa"),
    )
    df = legs.select("*", F.inline(F.array(base)))
    df = df.withColumn("_y", _true(F.col("status").isin(FLOWN_STATUSES)))
    ds, da, as_, aa = F.col("_ds"), F.col("_da"), F.col("_as"), F.col("_aa")
    df = df.withColumn("_s1", F.col("_y") & _true(ds > horizon))
    df = df.withColumns({
        "_s2": F.col("_s1") & _true((da > horizon) | (aa > horizon)),
        # An actual departure up to the tolerance before schedule counts as early, not as the next day.
        "_s3": ~F.col("_s1") & _true(da < ds - F.lit(early_tolerance_minutes * 60)),
        "_s4": _true(as_ < ds),
    })
    shift3 = F.when(F.col("_s3"), F.lit(DAY_SECONDS)).otherwise(F.lit(0))
    df = df.withColumn("_s5", _true(aa < da + shift3))

    def moved(col: Column, minus: Column | None, plus: Column | None) -> Column:
        out = col
        if minus is not None:
            out = out - F.when(minus, F.lit(DAY_SECONDS)).otherwise(F.lit(0))
        if plus is not None:
            out = out + F.when(plus, F.lit(DAY_SECONDS)).otherwise(F.lit(0))
        return out

    s1, s2, s3, s4, s5 = (F.col(f"_s{i}") for i in range(1, 6))
    df = df.withColumns({
        "_ds_final": moved(ds, s1, None),
        "_da_final": moved(da, s2, s3),
        "_as_final": moved(as_, s1, s4),
        "_aa_final": moved(aa, s2, s5),
    })
    label = F.when(s2, F.lit(LABEL_S2)).when(s1, F.lit(LABEL_S1)).when(s3, F.lit(LABEL_S3)) \
        .when(s4, F.lit(LABEL_S4)).when(s5, F.lit(LABEL_S5)).otherwise(F.lit(LABEL_INITIAL))
    label = F.concat(
        label,
        F.when(s1 & s4, F.lit(SUFFIX_S4)).otherwise(F.lit("")),
        F.when(s1 & s5, F.lit(SUFFIX_S5)).otherwise(F.lit("")),
    )
    duration = (F.col("_aa_final") - F.col("_da_final")) / F.lit(3600.0)
    suspicious = _true((duration < 0) | (duration > 24))
    return df.withColumns({
        "departure_scheduled_ts": _ts_of(F.col("_ds_final")),
        "departure_actual_ts": _ts_of(F.col("_da_final")),
        "arrival_scheduled_ts": _ts_of(F.col("_as_final")),
        "arrival_actual_ts": _ts_of(F.col("_aa_final")),
        "duration_hours": duration,
        "departure_difference": (F.col("_da_final") - F.col("_ds_final")) / F.lit(60.0),
        "arrival_difference": (F.col("_aa_final") - F.col("_as_final")) / F.lit(60.0),
        "suspicious": suspicious,
        "day_shift_label": F.concat(label, F.when(suspicious, F.lit(SUFFIX_SUSPICIOUS)).otherwise(F.lit(""))),
    })


DAY_SECONDS = 86400


def _epoch_seconds_of(value: datetime | str) -> int:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return int((value - datetime(1970, 1, 1)).total_seconds())


def _ts_of(epoch_seconds: Column) -> Column:
    """A ``timestamp_ntz`` from seconds since 1970-01-01 00:00."""
    return F.timestamp_add("SECOND", epoch_seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def rebuild_timestamps(legs: DataFrame, as_of: datetime | str) -> DataFrame:
    """Each leg's four event timestamps, repaired across midnight."""
    return with_repaired_timestamps(legs, as_of).select(
        "unique_key", "departure_scheduled_ts", "departure_actual_ts", "arrival_scheduled_ts", "arrival_actual_ts"
    )


def audit_day_shifts(legs: DataFrame, as_of: datetime | str) -> DataFrame:
    """Which day shifts each leg received, its actual duration in hours and an implausibility flag."""
    return with_repaired_timestamps(legs, as_of).select("unique_key", "day_shift_label", "duration_hours", "suspicious")


def normalize_legs(legs: DataFrame, as_of: datetime | str, early_tolerance_minutes: int = 0) -> DataFrame:
    """The normalized leg: repaired timestamps plus departure and arrival delays in minutes."""
    return with_repaired_timestamps(legs, as_of, early_tolerance_minutes).select(*NORMALIZED_LEG_COLUMNS)


def done_legs(normalized: DataFrame) -> DataFrame:
    """Finished flights with a known arrival delay."""
    return normalized.filter(done_condition())


def stale_condition(as_of: datetime | str) -> Column:
    """An active leg gone quiet: no actual arrival, scheduled arrival passed, silent for over two hours."""
    now = ts_lit(as_of)
    return _true(
        F.col("arrival_actual_ts").isNull()
        & (now > F.col("arrival_scheduled_ts"))
        & (F.col("last_update") < now - F.expr(STALE_AFTER))
    )


def current_legs(normalized: DataFrame, as_of: datetime | str) -> DataFrame:
    """Flights in progress: departing or en route, minus stale legs."""
    return normalized.filter(current_condition(as_of))


def done_condition() -> Column:
    """A finished flight: arrived, with a known arrival delay."""
    return (F.col("status") == "arrived") & F.col("arrival_difference").isNotNull()


def current_condition(as_of: datetime | str) -> Column:
    """A flight in progress: departing or en route, and not stale."""
    return F.col("status").isin(ACTIVE_STATUSES) & ~stale_condition(as_of)


def with_timeline(normalized: DataFrame, as_of: datetime | str) -> DataFrame:
    """Legs that are current ('live') or finished ('historical'), tagged in one pass; others dropped."""
    timeline = F.when(current_condition(as_of), F.lit("live")).when(done_condition(), F.lit("historical"))
    return normalized.withColumn("timeline", timeline).filter(F.col("timeline").isNotNull())


def leg_timeline(
    normalized: DataFrame,
    as_of: datetime | str,
    callsign: str | None = None,
    kind: str = "all",
    limit: int | None = None,
) -> DataFrame:
    """Live (current) and historical (done) legs, most recently updated first.

    With a ``limit`` the result is a top-k (one small sort of at most
    ``limit`` rows per partition, then a merge) and carries a 1-based ``rank``.
    """
    if kind not in ("all", "live", "historical"):
        raise ValueError(f"kind must be all, live or historical, not {kind!r}")
    if limit is not None and limit < 1:
        raise ValueError("limit must be at least 1")
    if callsign is not None:
        normalized = normalized.filter(F.col("callsign") == callsign)
    df = with_timeline(normalized, as_of)
    if kind != "all":
        df = df.filter(F.col("timeline") == kind)
    order = [F.col("last_update").desc_nulls_last(), F.col("unique_key").asc()]
    cols = ["timeline", *NORMALIZED_LEG_COLUMNS]
    if limit is None:
        return df.select(*cols)
    top = df.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


def reset_live_state(legs: DataFrame) -> DataFrame:
    """Maintenance reset of the legs table: every active leg becomes arrived; nothing else changes."""
    return legs.withColumn(
        "status", F.when(F.col("status").isin(ACTIVE_STATUSES), F.lit("arrived")).otherwise(F.col("status"))
    ).select(*LEG_COLUMNS)
