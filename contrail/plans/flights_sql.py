"""Plain-SQL statements of the flight-store queries, for checking the Spark jobs.

Written for DuckDB over the stored tables registered as views under their
names. The store's as-of time is 2026-03-30 12:00:00.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-03-30 12:00:00'"


def _clock_ts(col: str) -> str:
    """flight_date at a stored HH:mm:ss clock; NULL if unreadable."""
    pat = r"'^(\d{1,2}):(\d{2}):(\d{2})$'"
    h = f"TRY_CAST(regexp_extract({col}, {pat}, 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({col}, {pat}, 2) AS INTEGER)"
    s = f"TRY_CAST(regexp_extract({col}, {pat}, 3) AS INTEGER)"
    return (f"CASE WHEN regexp_matches({col}, {pat}) "
            f"AND {h} < 24 AND {m} < 60 AND {s} < 60 "
            f"THEN CAST(flight_date AS TIMESTAMP) + to_seconds({h} * 3600 + {m} * 60 + {s}) END")


# Shared chain: legs with repaired timestamps, shift flags, label and delays.
REPAIRED_LEGS_CTE = f"""
t0 AS (
  SELECT *,
    {_clock_ts('departure_scheduled')} AS ds0,
    {_clock_ts('departure_actual')} AS da0,
    {_clock_ts('arrival_scheduled')} AS as0,
    {_clock_ts('arrival_actual')} AS aa0,
    COALESCE(status IN ('en route', 'arrived'), FALSE) AS y
  FROM legs
),
t1 AS (
  SELECT *, y AND COALESCE(ds0 > {AS_OF} + INTERVAL 6 HOUR, FALSE) AS s1 FROM t0
),
t2 AS (
  SELECT *,
    CASE WHEN s1 THEN ds0 - INTERVAL 1 DAY ELSE ds0 END AS ds1,
    CASE WHEN s1 THEN as0 - INTERVAL 1 DAY ELSE as0 END AS as1,
    s1 AND COALESCE(da0 > {AS_OF} + INTERVAL 6 HOUR OR aa0 > {AS_OF} + INTERVAL 6 HOUR, FALSE) AS s2
  FROM t1
),
t3 AS (
  SELECT *,
    CASE WHEN s2 THEN da0 - INTERVAL 1 DAY ELSE da0 END AS da1,
    CASE WHEN s2 THEN aa0 - INTERVAL 1 DAY ELSE aa0 END AS aa1
  FROM t2
),
t4 AS (
  SELECT *, NOT s1 AND COALESCE(da1 < ds1, FALSE) AS s3, COALESCE(as1 < ds1, FALSE) AS s4 FROM t3
),
t5 AS (
  SELECT *,
    CASE WHEN s3 THEN da1 + INTERVAL 1 DAY ELSE da1 END AS da2,
    CASE WHEN s4 THEN as1 + INTERVAL 1 DAY ELSE as1 END AS as2
  FROM t4
),
t6 AS (
  SELECT *, COALESCE(aa1 < da2, FALSE) AS s5 FROM t5
),
t7 AS (
  SELECT *, CASE WHEN s5 THEN aa1 + INTERVAL 1 DAY ELSE aa1 END AS aa2 FROM t6
),
repaired AS (
  SELECT *,
    ds1 AS departure_scheduled_ts, da2 AS departure_actual_ts, as2 AS arrival_scheduled_ts,
    aa2 AS arrival_actual_ts,
    (epoch(aa2) - epoch(da2)) / 3600.0 AS duration_hours,
    (epoch(da2) - epoch(ds1)) / 60.0 AS departure_difference,
    (epoch(aa2) - epoch(as2)) / 60.0 AS arrival_difference
  FROM t7
),
normalized AS (
  SELECT unique_key, callsign, icao24, status, departure_scheduled_ts, departure_actual_ts,
    arrival_scheduled_ts, arrival_actual_ts, departure_difference, arrival_difference, last_update
  FROM repaired
),
done AS (
  SELECT * FROM normalized WHERE status = 'arrived' AND arrival_difference IS NOT NULL
),
curr AS (
  SELECT * FROM normalized
  WHERE status IN ('departing', 'en route')
    AND NOT COALESCE(arrival_actual_ts IS NULL AND {AS_OF} > arrival_scheduled_ts
                     AND last_update < {AS_OF} - INTERVAL 2 HOUR, FALSE)
)"""

REBUILD_TIMESTAMPS_SQL = f"""WITH {REPAIRED_LEGS_CTE}
SELECT unique_key, departure_scheduled_ts, departure_actual_ts, arrival_scheduled_ts, arrival_actual_ts
FROM repaired"""

AUDIT_DAY_SHIFTS_SQL = f"""WITH {REPAIRED_LEGS_CTE},
labelled AS (
  SELECT unique_key, duration_hours,
    COALESCE(duration_hours < 0 OR duration_hours > 24, FALSE) AS suspicious,
    CASE WHEN s2 THEN 'shifted_J-1_global (scheduled+actual)'
         WHEN s1 THEN 'shifted_J-1_global'
         WHEN s3 THEN 'shifted_J+1_departure_actual'
         WHEN s4 THEN 'shifted_J+1_arrival_scheduled'
         WHEN s5 THEN 'shifted_J+1_arrival_actual'
         ELSE 'initial' END
    || CASE WHEN s1 AND s4 THEN ' + J+1_arr_sched' ELSE '' END
    || CASE WHEN s1 AND s5 THEN ' + J+1_arr_actual' ELSE '' END AS base_label
  FROM repaired
)
SELECT unique_key,
  base_label || CASE WHEN suspicious THEN ' [SUSPICIOUS_DURATION]' ELSE '' END AS day_shift_label,
  duration_hours, suspicious
FROM labelled"""

NORMALIZE_LEGS_SQL = f"WITH {REPAIRED_LEGS_CTE}\nSELECT * FROM normalized"
DONE_LEGS_SQL = f"WITH {REPAIRED_LEGS_CTE}\nSELECT * FROM done"
CURRENT_LEGS_SQL = f"WITH {REPAIRED_LEGS_CTE}\nSELECT * FROM curr"

LEG_TIMELINE_SQL = f"""WITH {REPAIRED_LEGS_CTE},
cand AS (
  SELECT 'live' AS timeline, * FROM curr WHERE callsign = 'AFR77'
  UNION ALL
  SELECT 'historical' AS timeline, * FROM done WHERE callsign = 'AFR77'
)
SELECT CAST(row_number() OVER (ORDER BY last_update DESC NULLS LAST, unique_key ASC) AS INTEGER) AS rank, *
FROM cand
ORDER BY last_update DESC NULLS LAST, unique_key ASC
LIMIT 500"""

EXPORT_LEG_TIMELINE_SQL = f"""WITH {REPAIRED_LEGS_CTE}
SELECT * FROM curr UNION ALL SELECT * FROM done"""

LATEST_LEG_SQL = """
SELECT unique_key, callsign, icao24, flight_date, departure_scheduled, departure_actual, arrival_scheduled,
  arrival_actual, status, last_update
FROM (
  SELECT *, row_number() OVER (PARTITION BY callsign, icao24
    ORDER BY flight_date DESC, departure_scheduled DESC, unique_key DESC) AS rn
  FROM legs
) WHERE rn = 1"""

POSITION_COLUMNS = ("indice, request_id, callsign, icao24, flight_date, departure_scheduled, longitude, latitude, "
                    "baro_altitude, geo_altitude, on_ground, velocity, vertical_rate, temperature, wind_speed, "
                    "gust_speed, visibility, cloud_coverage, rain, global_condition, unique_key, observed_at")

CURRENT_POSITIONS_SQL = f"""WITH {REPAIRED_LEGS_CTE}
SELECT {POSITION_COLUMNS} FROM positions p
WHERE EXISTS (SELECT 1 FROM curr c WHERE c.unique_key = p.unique_key AND c.callsign = p.callsign
              AND c.icao24 = p.icao24)"""

HISTORY_POSITIONS_SQL = f"""WITH {REPAIRED_LEGS_CTE}
SELECT {POSITION_COLUMNS} FROM positions p
WHERE NOT EXISTS (SELECT 1 FROM curr c WHERE c.unique_key = p.unique_key AND c.callsign = p.callsign
                  AND c.icao24 = p.icao24)"""


def _view_sql(columns: str) -> str:
    return f"""WITH {REPAIRED_LEGS_CTE}
SELECT {columns} FROM positions p
WHERE p.callsign = 'AFR77'
  AND EXISTS (SELECT 1 FROM curr c WHERE c.unique_key = p.unique_key AND c.callsign = p.callsign
              AND c.icao24 = p.icao24)"""


CURRENT_POSITION_VIEW_SQL = _view_sql(
    "indice, request_id, callsign, icao24, longitude, latitude, baro_altitude, geo_altitude, on_ground, velocity, "
    "vertical_rate, unique_key")
CURRENT_WEATHER_VIEW_SQL = _view_sql(
    "indice, request_id, callsign, icao24, longitude, latitude, wind_speed, gust_speed, visibility, "
    "cloud_coverage, rain, global_condition, unique_key")
CURRENT_LIGHT_VIEW_SQL = _view_sql(
    "indice, request_id, callsign, icao24, longitude, latitude, global_condition, unique_key")

CURRENT_ROUTES_SQL = f"""WITH {REPAIRED_LEGS_CTE}
SELECT callsign, airline_name, origin_code, destination_code FROM routes r
WHERE EXISTS (SELECT 1 FROM curr c WHERE c.callsign = r.callsign)"""

CALLSIGN_DIFFERENCE_SQL = """
SELECT callsign, 'positions_only' AS side FROM (SELECT DISTINCT callsign FROM positions
  EXCEPT SELECT DISTINCT callsign FROM routes)
UNION ALL
SELECT callsign, 'routes_only' AS side FROM (SELECT DISTINCT callsign FROM routes
  EXCEPT SELECT DISTINCT callsign FROM positions)"""

DISTINCT_POLLS_SQL = "SELECT count(DISTINCT request_id) AS polls, count(*) AS positions FROM positions"

RESET_LIVE_STATE_SQL = """
SELECT unique_key, callsign, icao24, flight_date, departure_scheduled, departure_actual, arrival_scheduled,
  arrival_actual, CASE WHEN status IN ('departing', 'en route') THEN 'arrived' ELSE status END AS status,
  last_update
FROM legs"""

PURGE_ROUTES_SQL = """
WITH del_routes AS (SELECT callsign FROM routes WHERE NOT COALESCE(commercial_flight, FALSE)),
del_legs AS (SELECT unique_key FROM legs WHERE callsign IN (SELECT callsign FROM del_routes)),
counts AS (
  SELECT 'routes' AS table_name, (SELECT count(*) FROM routes) AS rows_before,
         (SELECT count(*) FROM del_routes) AS rows_deleted
  UNION ALL
  SELECT 'legs', (SELECT count(*) FROM legs), (SELECT count(*) FROM del_legs)
  UNION ALL
  SELECT 'positions', (SELECT count(*) FROM positions),
         (SELECT count(*) FROM positions WHERE unique_key IN (SELECT unique_key FROM del_legs))
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM counts"""

CASCADE_DELETE_SQL = """
WITH del_routes AS (SELECT callsign FROM routes WHERE callsign IN (SELECT callsign FROM route_deletions)),
del_legs AS (SELECT unique_key FROM legs WHERE callsign IN (SELECT callsign FROM del_routes)),
counts AS (
  SELECT 'routes' AS table_name, (SELECT count(*) FROM routes) AS rows_before,
         (SELECT count(*) FROM del_routes) AS rows_deleted
  UNION ALL
  SELECT 'legs', (SELECT count(*) FROM legs), (SELECT count(*) FROM del_legs)
  UNION ALL
  SELECT 'positions', (SELECT count(*) FROM positions),
         (SELECT count(*) FROM positions WHERE unique_key IN (SELECT unique_key FROM del_legs))
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM counts"""

DELAY_REPORT_SQL = f"""WITH {REPAIRED_LEGS_CTE},
codes AS (SELECT airport_code, arg_min(struct_pack(c := country_code), line_no).c AS country_code FROM airports GROUP BY 1),
flights AS (
  SELECT d.arrival_difference AS delay, r.airline_name, r.origin_code, r.destination_code, c.country_code
  FROM done d LEFT JOIN routes r ON r.callsign = d.callsign LEFT JOIN codes c ON c.airport_code = r.destination_code
  WHERE d.arrival_difference BETWEEN -60 AND 300
),
entries AS (
  SELECT 'airline' AS scope, airline_name AS value, delay FROM flights
  UNION ALL SELECT 'origin', origin_code, delay FROM flights
  UNION ALL SELECT 'destination', destination_code, delay FROM flights
  UNION ALL SELECT 'country', country_code, delay FROM flights
  UNION ALL SELECT 'network', 'all', delay FROM flights
)
SELECT scope, value, count(*) AS flights, avg(delay) AS mean_delay, quantile_cont(delay, 0.5) AS median_delay,
  quantile_cont(delay, 0.9) AS p90_delay
FROM entries WHERE value <> '' GROUP BY scope, value"""

LEG_TRACKS_SQL = """
WITH clean AS (
  SELECT * REPLACE (
    CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
    CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
    CASE WHEN NOT isnan(geo_altitude) THEN geo_altitude END AS geo_altitude)
  FROM positions
),
sightings AS (
  SELECT min(indice) AS indice, * EXCLUDE (indice) FROM clean GROUP BY ALL
),
numbered AS (
  SELECT unique_key, observed_at, geo_altitude, longitude AS x, latitude AS y,
    row_number() OVER (PARTITION BY unique_key ORDER BY observed_at, indice) AS nth
  FROM sightings
),
placed AS (
  SELECT unique_key, nth, x, y, lag(x) OVER w AS x0, lag(y) OVER w AS y0
  FROM numbered WHERE x IS NOT NULL AND y IS NOT NULL WINDOW w AS (PARTITION BY unique_key ORDER BY nth)
),
flown AS (
  SELECT unique_key, sum(CASE WHEN x0 IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(y - y0) / 2), 2)
      + cos(radians(y)) * cos(radians(y0)) * pow(sin(radians(x - x0) / 2), 2)))) END) AS km,
    arg_max(x, nth) AS x, arg_max(y, nth) AS y
  FROM placed GROUP BY 1
),
gaps AS (
  SELECT *, (epoch_us(observed_at) - epoch_us(lag(observed_at) OVER (PARTITION BY unique_key ORDER BY nth))) / 60e6 AS gap
  FROM numbered
)
SELECT g.unique_key, count(*) AS sightings, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
  coalesce(max(gap), 0) AS longest_gap_minutes, coalesce(any_value(km), 0) AS distance_km,
  any_value(f.x) AS last_longitude, any_value(f.y) AS last_latitude, max(geo_altitude) AS max_altitude
FROM gaps g LEFT JOIN flown f ON f.unique_key = g.unique_key GROUP BY g.unique_key"""
