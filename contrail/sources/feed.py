"""Landed position-feed responses and weather replies, parsed into typed rows.

Bodies are parsed with ``from_json`` against explicit schemas. State vectors
are positional, mixed-type JSON arrays. The list is read as texts (Spark keeps
a non-string JSON value's raw text), each text as an array of texts, so that an
odd entry costs no other one, and each element is converted with ``try_cast``:
a number sent as text converts, anything not convertible becomes NULL, and an
element past the array's end is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
SNAPSHOT_BODY = f"struct<states:array<string>,{CORRUPT}:string>"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# Positions of the kept fields inside one state vector, and their types.
STATE_FIELDS = [
    ("icao24", 0, "string"),
    ("callsign", 1, "string"),
    ("longitude", 5, "double"),
    ("latitude", 6, "double"),
    ("baro_altitude", 7, "double"),
    ("on_ground", 8, "boolean"),
    ("velocity", 9, "double"),
    ("vertical_rate", 11, "double"),
    ("geo_altitude", 13, "double"),
]

SUCCESS = "200"
# Failure codes always reported, with zero when they did not occur.
SEEDED_ERROR_CODES = ["401", "429", "500", "network_error", "auth_error"]
QUOTA_CODE = "429"


def unique_attempts(snapshots: DataFrame) -> DataFrame:
    """One row per (request_id, attempt): a file landed twice counts once, the first landed copy wins.

    Of copies landed and observed at the same time, the least outcome and then the least body counts. ``body`` may
    be left out where it is not needed.
    """
    order = [c for c in ("landed_at", "observed_at", "outcome", "body") if c in snapshots.columns]
    first = F.min(F.struct(*order)).alias("r")
    return snapshots.groupBy("request_id", "attempt").agg(first).select("request_id", "attempt", "r.*")


def poll_bodies(snapshots: DataFrame) -> DataFrame:
    """The one successful fetch that counts for each poll: its list of states as texts, or the ``reason`` it has none.

    Of several, the one landed first counts, then the one observed first, the lowest attempt and the lowest body.
    """
    order = F.struct("landed_at", "observed_at", "attempt", F.col("body").isNull().alias("no_body"), "body")
    counted = snapshots.filter(F.col("outcome") == SUCCESS).groupBy("request_id").agg(F.min(order).alias("r"))
    parsed = counted.select("request_id", "r.*", F.from_json("r.body", SNAPSHOT_BODY, JSON_OPTIONS).alias("j"))
    reason = (
        F.when(F.col("no_body"), F.lit("missing_body"))
        .when(F.col(f"j.{CORRUPT}").isNotNull(), F.lit("invalid_json"))
        .when(F.col("j.states").isNull(), F.lit("no_states"))
    )
    return parsed.select("request_id", "attempt", "observed_at", "j.states", reason.alias("reason"))


def body_states(bodies: DataFrame) -> DataFrame:
    """One typed row per state vector of ``poll_bodies``; ``pos`` is its place in the list."""
    listed = bodies.filter(F.col("reason").isNull()).select("request_id", "observed_at", F.posexplode("states").alias("pos", "state"))
    read = listed.select("request_id", "observed_at", "pos", F.from_json("state", "array<string>").alias("s")).filter(F.col("s").isNotNull())
    cols = [F.col("request_id"), F.col("observed_at"), F.col("pos").cast("int").alias("pos")]
    for name, idx, typ in STATE_FIELDS:
        v = F.get(F.col("s"), idx)
        cols.append((v if typ == "string" else v.try_cast(typ)).alias(name))
    return read.select(*cols)


def parse_snapshot_states(snapshots: DataFrame) -> DataFrame:
    """One typed row per state vector of every poll's successful fetch."""
    return body_states(poll_bodies(snapshots))


def unreadable_bodies(bodies: DataFrame) -> DataFrame:
    """Polls whose body gives no states, with the reason, for the quarantine table."""
    return bodies.filter(F.col("reason").isNotNull()).select("request_id", "attempt", "observed_at", "reason")


def source_error_counts(snapshots: DataFrame) -> DataFrame:
    """Failed fetch attempts per outcome code, the usual codes always present; quota flag on 429."""
    failed = unique_attempts(snapshots.drop("body")).filter(F.col("outcome") != SUCCESS)
    counts = failed.groupBy(F.col("outcome").alias("status_code")).agg(F.count(F.lit(1)).alias("errors"))
    seeds = failed.sparkSession.createDataFrame([(c, 0) for c in SEEDED_ERROR_CODES], "status_code string, errors bigint")
    merged = counts.unionByName(seeds).groupBy("status_code").agg(F.sum("errors").alias("errors"))
    return merged.withColumn("quota_exceeded", (F.col("status_code") == QUOTA_CODE) & (F.col("errors") > 0))


# Weather reply fields: stored column, path under "current".
WEATHER_FIELDS = [
    ("temperature", "temp_c"),
    ("wind_speed", "wind_kph"),
    ("gust_speed", "gust_kph"),
    ("visibility", "vis_km"),
    ("cloud_coverage", "cloud"),
    ("rain", "precip_mm"),
]
WEATHER_BODY = (
    "struct<current:struct<temp_c:string,wind_kph:string,gust_kph:string,vis_km:string,cloud:string,"
    f"precip_mm:string,condition:string>,{CORRUPT}:string>"
)


def parse_weather(replies: DataFrame) -> DataFrame:
    """The seven weather columns of each reply; all NULL unless status 200 with a readable body.

    ``readable`` tells whether the reply is usable at all, and ``answered_at``
    is kept to pick the latest usable reply. Values are read as text and
    converted, so one odd field cannot void the others.
    """
    j = F.from_json(F.col("body"), WEATHER_BODY, JSON_OPTIONS)
    df = replies.withColumn("_j", j)
    readable = (F.col("http_status") == 200) & F.col("body").isNotNull() & F.col(f"_j.{CORRUPT}").isNull()
    df = df.withColumn("readable", F.coalesce(readable, F.lit(False)))
    cols = [F.col("request_id"), F.col("latitude"), F.col("longitude")]
    for name, field in WEATHER_FIELDS:
        cols.append(F.when(F.col("readable"), F.col(f"_j.current.{field}").try_cast("double")).alias(name))
    cols.append(F.when(F.col("readable"), F.get_json_object("_j.current.condition", "$.text")).alias("global_condition"))
    cols += [F.col("readable"), F.col("answered_at")]
    return df.select(*cols)
