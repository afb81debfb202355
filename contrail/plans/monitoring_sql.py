"""Plain-SQL statements of the monitoring queries, for checking the Spark jobs.

Written for DuckDB over ``metric_samples`` registered as a view. They pair
every evaluation instant with every sample in its window, the direct
definition, which is fine for checking but is not how the Spark jobs run.
"""

from __future__ import annotations

HOURLY_GRID = ("SELECT unnest(generate_series(TIMESTAMP '2026-03-28 13:00:00', TIMESTAMP '2026-03-30 12:00:00', "
               "INTERVAL 1 HOUR)) AS t")
TWO_MINUTE_GRID = ("SELECT unnest(generate_series(TIMESTAMP '2026-03-28 12:00:00', TIMESTAMP '2026-03-30 12:00:00', "
                   "INTERVAL 2 MINUTE)) AS t")


def _label(name: str, col: str = "labels") -> str:
    return f"list_filter({col}, lambda x: x.name = '{name}')[1].value"


def _samples(metric_filter: str) -> str:
    return (f"SELECT metric, labels, ts, max(value) AS value FROM metric_samples WHERE {metric_filter} "
            "GROUP BY metric, labels, ts")


def _increase(metric: str, grid: str = HOURLY_GRID, window: str = "INTERVAL 3 HOUR") -> str:
    """(metric, labels, t, increase) for series with at least two samples in (t - window, t]."""
    return f"""
s AS ({_samples(f"metric = '{metric}'")}),
g AS ({grid}),
w AS (SELECT s.*, g.t FROM s JOIN g ON s.ts > g.t - {window} AND s.ts <= g.t),
p AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels, t ORDER BY ts) AS pv FROM w),
inc AS (
  SELECT metric, labels, t,
    sum(CASE WHEN pv IS NULL THEN NULL WHEN value < pv THEN value ELSE value - pv END) AS increase
  FROM p GROUP BY metric, labels, t HAVING count(*) >= 2
)"""


COUNTER_INCREASE_SQL = f"""WITH {_increase('etl_rows_loaded_total')}
SELECT labels, t AS ts, increase FROM inc"""

COUNTER_RATE_SQL = f"""WITH {_increase('http_requests_total')}
SELECT labels, t AS ts, increase / 10800.0 AS rate FROM inc"""

AGGREGATE_BY_LABEL_SQL = f"""WITH {_increase('etl_rows_loaded_total')}
SELECT {_label('table')} AS table_label, t AS ts, sum(increase / 10800.0) AS rate_sum
FROM inc GROUP BY 1, 2"""

SCRAPE_EFFICIENCY_SQL = f"""WITH {_increase('etl_rows_loaded_total')},
per_t AS (
  SELECT t,
    sum(CASE WHEN {_label('table')} = 'routes' THEN increase END) AS r,
    sum(CASE WHEN {_label('table')} = 'legs' THEN increase END) AS l,
    sum(CASE WHEN {_label('table')} = 'positions' THEN increase END) AS p
  FROM inc GROUP BY t
)
SELECT t AS ts, CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE ((r + l) / 2.0) / p END
  AS efficiency
FROM per_t WHERE r IS NOT NULL OR l IS NOT NULL"""

HISTOGRAM_QUANTILE_SQL = f"""WITH {_increase('http_request_seconds_bucket')},
b AS (
  SELECT t, {_label('le')} AS le, sum(increase) AS cnt,
    CASE WHEN {_label('le')} = '+Inf' THEN 'Infinity'::DOUBLE ELSE TRY_CAST({_label('le')} AS DOUBLE) END AS upper
  FROM inc GROUP BY 1, 2
),
b2 AS (
  SELECT *,
    max(CASE WHEN le = '+Inf' THEN cnt END) OVER (PARTITION BY t) AS total,
    max(CASE WHEN le <> '+Inf' THEN upper END) OVER (PARTITION BY t) AS max_finite,
    coalesce(lag(upper) OVER (PARTITION BY t ORDER BY upper), 0.0) AS lower,
    coalesce(lag(cnt) OVER (PARTITION BY t ORDER BY upper), 0.0) AS below
  FROM b
),
pick AS (
  SELECT *, row_number() OVER (PARTITION BY t ORDER BY upper) AS rn
  FROM b2 WHERE total > 0 AND cnt >= 0.95 * total
)
SELECT t AS ts,
  1000.0 * CASE WHEN le = '+Inf' THEN max_finite
           ELSE lower + (upper - lower) * (0.95 * total - below) / nullif(cnt - below, 0) END AS p95_ms
FROM pick WHERE rn = 1"""

INSTANT_RATE_SQL = f"""WITH
s AS ({_samples("metric = 'cpu_seconds_total'")}),
idle AS (SELECT * FROM s WHERE list_contains(labels, {{'name': 'mode', 'value': 'idle'}})),
g AS ({HOURLY_GRID}),
w AS (
  SELECT idle.*, g.t, row_number() OVER (PARTITION BY labels, g.t ORDER BY ts DESC) AS rn
  FROM idle JOIN g ON idle.ts > g.t - INTERVAL 3 HOUR AND idle.ts <= g.t
),
pairs AS (
  SELECT a.labels, a.t,
    (CASE WHEN a.value < b.value THEN a.value ELSE a.value - b.value END) / (epoch(a.ts) - epoch(b.ts)) AS irate
  FROM w a JOIN w b ON a.labels = b.labels AND a.t = b.t AND a.rn = 1 AND b.rn = 2
)
SELECT {_label('instance')} AS instance, t AS ts, 100.0 - 100.0 * avg(irate) AS cpu_busy FROM pairs GROUP BY 1, 2"""

SERIES_RATIO_SQL = f"""WITH
s AS ({_samples("metric = 'memory_bytes'")}),
k AS (SELECT list_filter(labels, lambda x: x.name <> 'kind') AS rest, {_label('kind')} AS kind, ts, value FROM s),
g AS ({HOURLY_GRID}),
w AS (
  SELECT k.*, g.t, row_number() OVER (PARTITION BY rest, kind, g.t ORDER BY ts DESC) AS rn
  FROM k JOIN g ON k.ts > g.t - INTERVAL 3 HOUR AND k.ts <= g.t
),
latest AS (SELECT * FROM w WHERE rn = 1)
SELECT {_label('instance', 'a.rest')} AS instance, a.t AS ts,
  CASE WHEN a.value = 0 THEN NULL ELSE 1.0 - v.value / a.value END AS used_ratio
FROM latest a JOIN latest v ON a.rest = v.rest AND a.t = v.t AND a.kind = 'total' AND v.kind = 'available'"""

FILL_ABSENT_SQL = f"""WITH
s AS ({_samples("metric = 'scheduler_heartbeat'")}),
g AS ({TWO_MINUTE_GRID}),
w AS (
  SELECT s.*, g.t, row_number() OVER (PARTITION BY labels, g.t ORDER BY ts DESC) AS rn
  FROM s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t
),
v AS (SELECT t, max(value) AS value FROM w WHERE rn = 1 GROUP BY t)
SELECT g.t AS ts, coalesce(v.value, 0.0) AS value FROM g LEFT JOIN v ON g.t = v.t"""

SELECT_SERIES_SQL = f"""WITH
s AS ({_samples("metric = 'pool_queued_slots'")}),
m AS (
  SELECT * FROM s
  WHERE list_contains(labels, {{'name': 'pool', 'value': 'scrape_pool'}})
    AND regexp_full_match({_label('instance')}, 'node-0[0-9]-.*')
    AND ts <= TIMESTAMP '2026-03-30 12:00:00'
),
r AS (SELECT *, row_number() OVER (PARTITION BY metric, labels ORDER BY ts DESC) AS rn FROM m)
SELECT metric, labels, ts, value, ts < TIMESTAMP '2026-03-30 12:00:00' - INTERVAL 5 MINUTE AS stale
FROM r WHERE rn = 1"""

THRESHOLD_BANDS_SQL = f"""WITH s AS ({_samples("metric IN ('model_r2', 'scheduler_heartbeat')")})
SELECT metric, labels, ts, value,
  CASE WHEN metric = 'model_r2' THEN
         CASE WHEN value < 0.8 THEN 'red' WHEN value < 0.95 THEN 'yellow' ELSE 'green' END
       ELSE CASE WHEN value < 1 THEN 'Down' ELSE 'Active' END END AS band
FROM s"""

SERIES_SUMMARY_SQL = f"""WITH s AS ({_samples("ts BETWEEN TIMESTAMP '2026-03-29 12:00:00' AND TIMESTAMP '2026-03-30 12:00:00'")})
SELECT metric, labels, count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
  sum(value) AS sum_value, arg_max(value, ts) AS last_value
FROM s GROUP BY metric, labels"""
