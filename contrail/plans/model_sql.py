"""Plain-SQL statements of the deterministic model-side queries, for checking the Spark jobs.

Written for DuckDB over the stored tables registered as views. Training and
prediction themselves have no SQL statement; they are checked by laws.
"""

from __future__ import annotations

from contrail.plans.flights_sql import POSITION_COLUMNS, REPAIRED_LEGS_CTE

TRAINING_SET_SQL = f"""WITH {REPAIRED_LEGS_CTE},
past AS (
  SELECT {POSITION_COLUMNS} FROM positions p
  WHERE NOT EXISTS (SELECT 1 FROM curr c WHERE c.unique_key = p.unique_key AND c.callsign = p.callsign
                    AND c.icao24 = p.icao24)
)
SELECT p.indice, p.callsign, p.icao24, p.longitude, p.latitude, p.geo_altitude, p.velocity, p.global_condition,
  d.departure_difference, d.arrival_difference
FROM past p JOIN done d ON d.unique_key = p.unique_key
WHERE d.departure_difference IS NOT NULL AND d.arrival_difference BETWEEN -60 AND 300"""

SCORING_FEATURES_SQL = f"""WITH {REPAIRED_LEGS_CTE}
SELECT p.indice, coalesce(p.callsign, '0') AS callsign, coalesce(p.icao24, '0') AS icao24,
  coalesce(p.longitude, 0.0) AS longitude, coalesce(p.latitude, 0.0) AS latitude,
  coalesce(p.geo_altitude, 0.0) AS geo_altitude, coalesce(p.velocity, 0.0) AS velocity,
  coalesce(p.global_condition, '0') AS global_condition,
  coalesce(c.departure_difference, 0.0) AS departure_difference
FROM positions p JOIN curr c ON c.unique_key = p.unique_key AND c.callsign = p.callsign AND c.icao24 = p.icao24"""

_SCORED_CTE = f"""{REPAIRED_LEGS_CTE},
scored AS (
  SELECT pr.*, d.arrival_difference AS actual
  FROM predictions pr JOIN positions p ON p.indice = pr.indice JOIN done d ON d.unique_key = p.unique_key
)"""

REGRESSION_METRICS_SQL = f"""WITH {_SCORED_CTE}
SELECT model_alias, model_version, count(*) AS n,
  1.0 - sum((actual - predicted_delay) ^ 2) / nullif(var_pop(actual) * count(*), 0) AS r2,
  avg(abs(actual - predicted_delay)) AS mae, avg((actual - predicted_delay) ^ 2) AS mse,
  sqrt(avg((actual - predicted_delay) ^ 2)) AS rmse, max(abs(actual - predicted_delay)) AS max_error
FROM scored GROUP BY model_alias, model_version"""

RESIDUALS_SQL = f"""WITH {_SCORED_CTE}
SELECT call_id, indice, predicted_delay AS predicted, actual, actual - predicted_delay AS residual FROM scored"""

CHAMPION_CHALLENGER_SQL = """
WITH base AS (
  SELECT *, r2 IS NOT NULL AND latency_ms < 200 AS eligible FROM model_runs
),
champ AS (
  SELECT *, greatest(-1.0, coalesce(max(CASE WHEN eligible THEN r2 END) OVER (PARTITION BY model_name
    ORDER BY run_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1.0)) AS champion_r2
  FROM base
),
dec AS (
  SELECT *, coalesce(eligible AND r2 > champion_r2, FALSE) AS promoted FROM champ
),
ver AS (
  SELECT *,
    sum(CAST(promoted AS INTEGER)) OVER (PARTITION BY model_name ORDER BY run_seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_promoted,
    max(CASE WHEN promoted THEN run_seq END) OVER (PARTITION BY model_name) AS last_promoted
  FROM dec
)
SELECT run_seq, model_name, champion_r2, CASE WHEN champion_r2 = -1 THEN 0.0 ELSE champion_r2 END AS champion_r2_shown,
  promoted, CASE WHEN promoted THEN CAST(n_promoted AS INTEGER) END AS version,
  coalesce(promoted AND run_seq = last_promoted, FALSE) AS is_production
FROM ver"""

RESOLVE_MODEL_SQL = f"""
SELECT c.model_name, 'production' AS alias, c.version, c.run_seq, m.model_path
FROM ({CHAMPION_CHALLENGER_SQL}) c JOIN model_runs m ON m.run_seq = c.run_seq
WHERE c.is_production"""

PREDICTION_COUNTS_SQL = """
SELECT model_alias, model_version, count(DISTINCT call_id) AS calls, count(*) AS scored_rows
FROM predictions GROUP BY model_alias, model_version"""

PREDICTION_HISTOGRAM_SQL = """
WITH bounds AS (
  SELECT * FROM (VALUES ('-15', -15.0), ('0', 0.0), ('15', 15.0), ('30', 30.0), ('60', 60.0), ('120', 120.0),
    ('240', 240.0), ('+Inf', 'Infinity'::DOUBLE)) AS b(le, upper)
),
totals AS (SELECT model_alias, sum(predicted_delay) AS sum, count(*) AS count FROM predictions GROUP BY 1)
SELECT t.model_alias, b.le,
  (SELECT count(*) FROM predictions p WHERE p.model_alias = t.model_alias
     AND (b.le = '+Inf' OR p.predicted_delay <= b.upper)) AS cumulative_count,
  t.sum, t.count
FROM totals t, bounds b"""

WRITE_TRAINING_SET_SQL = f"""
SELECT indice, callsign, icao24, CAST(longitude AS FLOAT) AS longitude, CAST(latitude AS FLOAT) AS latitude,
  CAST(geo_altitude AS FLOAT) AS geo_altitude, CAST(velocity AS FLOAT) AS velocity, global_condition,
  CAST(departure_difference AS FLOAT) AS departure_difference, CAST(arrival_difference AS FLOAT) AS arrival_difference
FROM ({TRAINING_SET_SQL})"""
