"""Plain-SQL statements of the feed, weather, dimension and triage queries, for checking the Spark jobs.

Written for DuckDB over the landed inputs and stored tables registered as
views under their names.
"""

from __future__ import annotations

_STATE_FIELDS = [
    ("icao24", 0, None), ("callsign", 1, None), ("longitude", 5, "DOUBLE"), ("latitude", 6, "DOUBLE"),
    ("baro_altitude", 7, "DOUBLE"), ("on_ground", 8, "BOOLEAN"), ("velocity", 9, "DOUBLE"),
    ("vertical_rate", 11, "DOUBLE"), ("geo_altitude", 13, "DOUBLE"),
]


def _state_col(name: str, idx: int, typ: str | None) -> str:
    raw = f"json_extract_string(body, '$.states[' || pos || '][{idx}]')"
    return f"{raw} AS {name}" if typ is None else f"TRY_CAST({raw} AS {typ}) AS {name}"


PARSED_STATES_CTE = f"""
ok AS (
  SELECT * FROM (
    SELECT request_id, observed_at, body, row_number() OVER (PARTITION BY request_id
      ORDER BY landed_at, observed_at, attempt, body NULLS LAST) AS arn
    FROM snapshots WHERE outcome = '200'
  ) WHERE arn = 1
),
readable AS (
  SELECT * FROM ok
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(json_extract(body, '$.states')) = 'ARRAY'
),
expanded AS (
  SELECT request_id, observed_at, body,
    unnest(range(CAST(json_array_length(json_extract(body, '$.states')) AS BIGINT))) AS pos
  FROM readable
),
parsed AS (
  SELECT request_id, observed_at, CAST(pos AS INTEGER) AS pos,
    {", ".join(_state_col(n, i, t) for n, i, t in _STATE_FIELDS)}
  FROM expanded
  WHERE json_type(json_extract(body, '$.states[' || pos || ']')) = 'ARRAY'
),
filtered AS (
  SELECT request_id, observed_at, pos, icao24,
    upper(regexp_replace(coalesce(callsign, ''), '^\\s+|\\s+$', '', 'g')) AS callsign,
    longitude, latitude, baro_altitude, on_ground, velocity, vertical_rate, geo_altitude
  FROM parsed
  WHERE starts_with(upper(regexp_replace(coalesce(callsign, ''), '^\\s+|\\s+$', '', 'g')), 'AFR')
    AND longitude IS NOT NULL AND latitude IS NOT NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY callsign, icao24
      ORDER BY flight_date DESC, departure_scheduled DESC, unique_key DESC) AS rn
    FROM legs
  ) WHERE rn = 1
),
triaged AS (
  SELECT f.*,
    CASE WHEN r.callsign IS NOT NULL AND coalesce(r.airline_name, '') <> '' AND coalesce(r.origin_code, '') <> ''
              AND coalesce(r.destination_code, '') <> ''
              AND l.unique_key IS NOT NULL AND l.last_update IS NOT NULL
              AND l.last_update >= f.observed_at - INTERVAL 10 MINUTE
         THEN 'direct' ELSE 'scrape' END AS triage,
    l.flight_date, l.departure_scheduled, l.unique_key
  FROM filtered f
  LEFT JOIN routes r ON r.callsign = f.callsign
  LEFT JOIN latest l ON l.callsign = f.callsign AND l.icao24 = f.icao24
),
checked AS (
  SELECT t.*,
    CASE WHEN request_id IS NULL OR callsign IS NULL OR icao24 IS NULL OR flight_date IS NULL
              OR departure_scheduled IS NULL OR unique_key IS NULL THEN 'missing_field'
         WHEN length(callsign) > 10 OR length(icao24) > 10 THEN 'too_long'
         WHEN unique_key NOT IN (SELECT unique_key FROM legs WHERE unique_key IS NOT NULL) THEN 'unknown_leg'
    END AS reason
  FROM triaged t
)"""

PARSE_SNAPSHOT_STATES_SQL = f"WITH {PARSED_STATES_CTE}\nSELECT * FROM parsed"
FILTER_STATES_SQL = f"WITH {PARSED_STATES_CTE}\nSELECT * FROM filtered"
TRIAGE_STATES_SQL = f"WITH {PARSED_STATES_CTE}\nSELECT request_id, pos, callsign, icao24, triage FROM triaged"
ATTACH_LEG_SQL = (f"WITH {PARSED_STATES_CTE}\nSELECT request_id, pos, callsign, icao24, flight_date, "
                  "departure_scheduled, unique_key FROM triaged")
SPLIT_REJECTS_SQL = f"WITH {PARSED_STATES_CTE}\nSELECT request_id, pos, callsign, reason FROM checked"

_RUN_COUNTS_CTE = f"""{PARSED_STATES_CTE},
counts AS (
  SELECT p.request_id,
    count(c.pos) AS extracted,
    count(c.pos) FILTER (WHERE c.triage = 'scrape') AS scrape,
    count(c.pos) FILTER (WHERE c.triage = 'direct') AS direct,
    count(c.pos) FILTER (WHERE c.triage = 'direct' AND c.reason IS NULL) AS positions_accepted
  FROM (SELECT DISTINCT request_id FROM snapshots) p LEFT JOIN checked c ON c.request_id = p.request_id
  GROUP BY p.request_id
)"""

RUN_COUNTS_SQL = (f"WITH {_RUN_COUNTS_CTE}\nSELECT request_id, extracted, scrape, direct, direct AS positions_offered, "
                  "positions_accepted FROM counts")
TRIAGE_SHARE_SQL = (f"WITH {_RUN_COUNTS_CTE}\nSELECT request_id, "
                    "CASE WHEN extracted > 0 THEN 100.0 * scrape / extracted END AS scrape_pct, "
                    "CASE WHEN extracted > 0 THEN 100.0 * direct / extracted END AS direct_pct FROM counts")

SOURCE_ERROR_COUNTS_SQL = """
WITH attempts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, attempt
      ORDER BY landed_at NULLS FIRST, observed_at NULLS FIRST, outcome NULLS FIRST, body NULLS FIRST) AS arn
    FROM snapshots
  ) WHERE arn = 1
),
failed AS (SELECT outcome AS status_code, count(*) AS errors FROM attempts WHERE outcome <> '200' GROUP BY 1),
seeded AS (
  SELECT status_code, sum(errors) AS errors FROM (
    SELECT * FROM failed
    UNION ALL SELECT * FROM (VALUES ('401', 0), ('429', 0), ('500', 0), ('network_error', 0), ('auth_error', 0))
      AS s(status_code, errors)
  ) GROUP BY status_code
)
SELECT status_code, CAST(errors AS BIGINT) AS errors, status_code = '429' AND errors > 0 AS quota_exceeded
FROM seeded"""


def _weather(field: str) -> str:
    return (f"CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.current.{field}') AS DOUBLE) END")


_PARSED_WEATHER_CTE = f"""
w0 AS (SELECT *, coalesce(http_status = 200 AND body IS NOT NULL AND json_valid(body), FALSE) AS ok
       FROM weather_replies),
weather AS (
  SELECT request_id, latitude, longitude,
    {_weather('temp_c')} AS temperature, {_weather('wind_kph')} AS wind_speed, {_weather('gust_kph')} AS gust_speed,
    {_weather('vis_km')} AS visibility, {_weather('cloud')} AS cloud_coverage, {_weather('precip_mm')} AS rain,
    CASE WHEN ok THEN json_extract_string(body, '$.current.condition.text') END AS global_condition,
    ok, answered_at
  FROM w0
)"""

PARSE_WEATHER_SQL = f"""WITH {_PARSED_WEATHER_CTE}
SELECT request_id, latitude, longitude, temperature, wind_speed, gust_speed, visibility, cloud_coverage, rain,
  global_condition FROM weather"""

ENRICH_WEATHER_SQL = f"""WITH {PARSED_STATES_CTE}, {_PARSED_WEATHER_CTE},
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, latitude, longitude
      ORDER BY answered_at DESC, temperature DESC NULLS LAST, wind_speed DESC NULLS LAST, gust_speed DESC NULLS LAST,
        visibility DESC NULLS LAST, cloud_coverage DESC NULLS LAST, rain DESC NULLS LAST,
        global_condition DESC NULLS LAST) AS rn
    FROM weather WHERE ok
  ) WHERE rn = 1
)
SELECT f.request_id, f.pos, b.temperature, b.wind_speed, b.gust_speed, b.visibility, b.cloud_coverage, b.rain,
  b.global_condition
FROM filtered f LEFT JOIN best b
  ON b.request_id = f.request_id AND b.latitude = f.latitude AND b.longitude = f.longitude"""

LOAD_AIRPORTS_SQL = """
SELECT airport_code, airport_name, latitude, longitude, country_code FROM (
  SELECT *, row_number() OVER (PARTITION BY airport_code ORDER BY line_no) AS rn FROM airports
) WHERE rn = 1"""

LOAD_COUNTRIES_SQL = """
SELECT name_en AS country_name, min(nullif(iso2, '')) AS country_code
FROM countries WHERE name_en IS NOT NULL GROUP BY name_en"""

SEARCH_AIRPORTS_SQL = f"""
SELECT * FROM ({LOAD_AIRPORTS_SQL}) WHERE airport_name ILIKE '%lin%' ORDER BY airport_code LIMIT 50"""

SEARCH_COUNTRIES_SQL = f"""
SELECT * FROM ({LOAD_COUNTRIES_SQL}) WHERE country_name ILIKE '%ra%' ORDER BY country_name LIMIT 20"""

CLOSE_STALE_LEGS_SQL = f"""WITH {PARSED_STATES_CTE},
seen AS (SELECT DISTINCT callsign, icao24 FROM filtered)
SELECT l.unique_key, l.callsign, l.icao24, l.status AS previous_status
FROM latest l JOIN seen s ON s.callsign = l.callsign AND s.icao24 = l.icao24
WHERE l.status IN ('departing', 'en route')
  AND l.last_update < TIMESTAMP '2026-03-30 12:00:00' - INTERVAL 90 MINUTE"""

APPEND_POSITIONS_SQL = f"""WITH {PARSED_STATES_CTE}, {_PARSED_WEATHER_CTE},
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, latitude, longitude
      ORDER BY answered_at DESC, temperature DESC NULLS LAST, wind_speed DESC NULLS LAST, gust_speed DESC NULLS LAST,
        visibility DESC NULLS LAST, cloud_coverage DESC NULLS LAST, rain DESC NULLS LAST,
        global_condition DESC NULLS LAST) AS rn
    FROM weather WHERE ok
  ) WHERE rn = 1
),
direct AS (
  SELECT t.*, b.temperature, b.wind_speed, b.gust_speed, b.visibility, b.cloud_coverage, b.rain, b.global_condition
  FROM triaged t LEFT JOIN best b
    ON b.request_id = t.request_id AND b.latitude = t.latitude AND b.longitude = t.longitude
  WHERE t.triage = 'direct' AND t.flight_date IS NOT NULL AND t.departure_scheduled IS NOT NULL
    AND t.unique_key IS NOT NULL
    AND t.request_id NOT IN (SELECT DISTINCT request_id FROM positions)
)
SELECT request_id, pos,
  (SELECT coalesce(max(indice), 0) FROM positions) + row_number() OVER (ORDER BY observed_at, request_id, pos)
    AS indice,
  callsign, icao24, flight_date, departure_scheduled, unique_key, longitude, latitude, baro_altitude, geo_altitude,
  on_ground, velocity, vertical_rate, temperature, wind_speed, gust_speed, visibility, cloud_coverage, rain,
  global_condition
FROM direct"""
