"""Explicit schemas for every stored table and landed payload. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()
DATE = T.DateType()

LABEL = T.StructType([T.StructField("name", S), T.StructField("value", S)])
LABELS = T.ArrayType(LABEL)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ROUTES = _schema(
    ("callsign", S), ("airline_name", S), ("origin_code", S), ("destination_code", S), ("commercial_flight", B)
)

ROUTE_DELETIONS = _schema(("request_no", L), ("callsign", S))

LEGS = _schema(
    ("unique_key", S), ("callsign", S), ("icao24", S), ("flight_date", DATE), ("departure_scheduled", S),
    ("departure_actual", S), ("arrival_scheduled", S), ("arrival_actual", S), ("status", S), ("last_update", TS),
)

POSITIONS = _schema(
    ("indice", L), ("request_id", S), ("callsign", S), ("icao24", S), ("flight_date", DATE),
    ("departure_scheduled", S), ("longitude", D), ("latitude", D), ("baro_altitude", D), ("geo_altitude", D),
    ("on_ground", B), ("velocity", D), ("vertical_rate", D), ("temperature", D), ("wind_speed", D),
    ("gust_speed", D), ("visibility", D), ("cloud_coverage", D), ("rain", D), ("global_condition", S),
    ("unique_key", S), ("observed_at", TS),
)

SNAPSHOTS = _schema(
    ("request_id", S), ("attempt", I), ("observed_at", TS), ("landed_at", TS), ("outcome", S), ("body", S)
)

WEATHER_REPLIES = _schema(
    ("request_id", S), ("latitude", D), ("longitude", D), ("http_status", I), ("body", S), ("answered_at", TS)
)

FLIGHT_PAGES = _schema(
    ("page_id", L), ("request_id", S), ("callsign", S), ("icao24", S), ("observed_at", TS), ("html", S)
)

PREDICTIONS = _schema(
    ("call_id", S), ("model_alias", S), ("model_version", I), ("indice", L), ("predicted_delay", D),
    ("called_at", TS),
)

METRIC_SAMPLES = _schema(("metric", S), ("labels", LABELS), ("ts", TS), ("value", D))

MODEL_RUNS = _schema(
    ("run_seq", L), ("model_name", S), ("r2", D), ("mae", D), ("mse", D), ("max_error", D), ("latency_ms", D),
    ("model_path", S), ("logged_at", TS),
)

ALERT_RULES = _schema(
    ("rule_id", S), ("metric", S), ("matchers", LABELS), ("op", S), ("threshold", D), ("for_seconds", I),
    ("hold_seconds", I), ("severity", S), ("absent_value", D), ("reduce", S), ("window_seconds", I),
)

AIRPORTS_RAW = _schema(
    ("line_no", L), ("airport_code", S), ("airport_name", S), ("latitude", D), ("longitude", D),
    ("country_code", S), ("zone_code", S),
)

COUNTRIES_RAW = _schema(
    ("line_no", L), ("name_en", S), ("iso2", S), ("iso3", S), ("name_local", S), ("population", L)
)

TABLES: dict[str, T.StructType] = {
    "routes": ROUTES,
    "route_deletions": ROUTE_DELETIONS,
    "legs": LEGS,
    "positions": POSITIONS,
    "snapshots": SNAPSHOTS,
    "weather_replies": WEATHER_REPLIES,
    "flight_pages": FLIGHT_PAGES,
    "predictions": PREDICTIONS,
    "metric_samples": METRIC_SAMPLES,
    "model_runs": MODEL_RUNS,
    "alert_rules": ALERT_RULES,
    "airports": AIRPORTS_RAW,
    "countries": COUNTRIES_RAW,
}

# One parsed state vector of the position feed.
STATES = _schema(
    ("request_id", S), ("observed_at", TS), ("pos", I), ("icao24", S), ("callsign", S), ("longitude", D),
    ("latitude", D), ("baro_altitude", D), ("on_ground", B), ("velocity", D), ("vertical_rate", D),
    ("geo_altitude", D),
)

# Columns of the normalized leg, in output order.
NORMALIZED_LEG_COLUMNS = [
    "unique_key", "callsign", "icao24", "status", "departure_scheduled_ts", "departure_actual_ts",
    "arrival_scheduled_ts", "arrival_actual_ts", "departure_difference", "arrival_difference", "last_update",
]

LEG_COLUMNS = [f.name for f in LEGS.fields]
POSITION_COLUMNS = [f.name for f in POSITIONS.fields]
WEATHER_COLUMNS = [
    "temperature", "wind_speed", "gust_speed", "visibility", "cloud_coverage", "rain", "global_condition"
]
