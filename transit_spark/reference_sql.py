"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each constant is a complete query over the stored tables registered as views
under their file names (``raw_routes``, ``board_requests``...). The jobs compute
the same relations with plans suited to Spark; the tests compare the two. Typed
tables and what builds on them are tested with rows worked out by hand instead.
"""

from __future__ import annotations

from transit_spark.operators.quality import TYPED_COLUMNS


LATEST_BATCH_SQL = """
WITH loads AS (
  SELECT 'agency' AS table_name, _category, _batch_id, _loaded_at FROM raw_agency UNION ALL
  SELECT 'routes', _category, _batch_id, _loaded_at FROM raw_routes UNION ALL
  SELECT 'stops', _category, _batch_id, _loaded_at FROM raw_stops UNION ALL
  SELECT 'trips', _category, _batch_id, _loaded_at FROM raw_trips UNION ALL
  SELECT 'stop_times', _category, _batch_id, _loaded_at FROM raw_stop_times UNION ALL
  SELECT 'calendar', _category, _batch_id, _loaded_at FROM raw_calendar UNION ALL
  SELECT 'frequencies', _category, _batch_id, _loaded_at FROM raw_frequencies UNION ALL
  SELECT 'shapes', _category, _batch_id, _loaded_at FROM raw_shapes),
counted AS (SELECT table_name, _category, _batch_id, _loaded_at, count(*) AS n_rows FROM loads GROUP BY ALL),
best AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY table_name, _category
  ORDER BY _batch_id DESC, _loaded_at DESC) = 1),
grid AS (SELECT c._category, t.table_name FROM (SELECT DISTINCT _category FROM loads) c,
  (VALUES ('agency'), ('routes'), ('stops'), ('trips'), ('stop_times'), ('calendar'), ('frequencies'), ('shapes')) t(table_name))
SELECT g._category, g.table_name, b._batch_id, b._loaded_at, coalesce(b.n_rows, 0) AS n_rows
FROM grid g LEFT JOIN best b ON b._category = g._category AND b.table_name = g.table_name
"""

LOAD_AUDIT_SQL = LATEST_BATCH_SQL.split("best AS")[0].rstrip().rstrip(",") + """,
grid AS (SELECT c._category, c._batch_id, c._loaded_at, t.table_name
  FROM (SELECT DISTINCT _category, _batch_id, _loaded_at FROM loads) c,
  (VALUES ('agency'), ('routes'), ('stops'), ('trips'), ('stop_times'), ('calendar'), ('frequencies'), ('shapes')) t(table_name))
SELECT g._category, g._batch_id, g._loaded_at, g.table_name, coalesce(n.n_rows, 0) AS n_rows
FROM grid g LEFT JOIN counted n ON n._category = g._category AND n._batch_id = g._batch_id
  AND n._loaded_at = g._loaded_at AND n.table_name = g.table_name
"""

_INT = "regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL"
_DOUBLE = "regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
_BOOL = "lower({c}) IN ('true', 'false', '1', '0')"
_DATE = "regexp_full_match({c}, '[0-9]{{8}}') AND try_strptime({c}, '%Y%m%d') IS NOT NULL"
_CLOCK = ("regexp_full_match({c}, '[+-]?[0-9]+:[+-]?[0-9]+:[+-]?[0-9]+') AND TRY_CAST(split_part({c}, ':', 1) AS INTEGER)"
          " IS NOT NULL AND TRY_CAST(split_part({c}, ':', 2) AS INTEGER) IS NOT NULL"
          " AND TRY_CAST(split_part({c}, ':', 3) AS INTEGER) IS NOT NULL")
_KIND = {"int": _INT, "double": _DOUBLE, "boolean": _BOOL, "date": _DATE, "clock": _CLOCK}

CAST_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT _category, _batch_id, '{t}' AS table_name, '{col}' AS column_name, {col} AS value, count(*) AS n_rows "
    f"FROM raw_{t} WHERE {col} IS NOT NULL AND NOT coalesce({_KIND[kind].format(c=col)}, false) GROUP BY ALL"
    for t, cols in TYPED_COLUMNS.items() for col, kind in cols)

SERVICE_CLOCK_SQL = """
SELECT request_id, requested_at,
  CAST(DATE '1970-01-01' + CAST((epoch_us(requested_at) // 1000000 + 28800) // 86400 AS INTEGER) AS DATE) AS local_date,
  CAST((((epoch_us(requested_at) // 1000000 + 28800) // 86400) + 3) % 7 AS INTEGER) AS weekday,
  CAST((epoch_us(requested_at) // 1000000 + 28800) % 86400 AS INTEGER) AS local_seconds
FROM board_requests"""

STOP_VERSION_HISTORY_SQL = """
WITH latest AS (SELECT _category, max(_batch_id) AS b FROM raw_stops GROUP BY 1)
SELECT s._category, s.stop_id, min(s._batch_id) AS first_batch, max(s._batch_id) AS last_batch,
  count(DISTINCT s._batch_id) AS n_batches, list_sort(list(DISTINCT s.stop_name)) AS names,
  bool_or(s._batch_id = l.b) AS in_latest
FROM raw_stops s JOIN latest l ON l._category = s._category WHERE s.stop_id IS NOT NULL GROUP BY ALL"""

REQUEST_DEDUP_SQL = """SELECT DISTINCT request_id, category, stop_id, requested_at, max_rows, channel FROM board_requests"""

REQUEST_VOLUME_WINDOWS_SQL = """
SELECT category, stop_id, to_timestamp((epoch_us(requested_at) // 900000000) * 900) AS window_start,
  count(DISTINCT request_id) AS n_requests
FROM board_requests GROUP BY ALL"""

APPROX_BUSIEST_STOPS_SQL = """
WITH r AS (SELECT DISTINCT request_id, category, stop_id FROM board_requests WHERE category IS NOT NULL),
c AS (SELECT category, stop_id, count(*) AS n FROM r GROUP BY ALL),
t AS (SELECT category, sum(n) AS total FROM c GROUP BY ALL)
SELECT c.category, c.stop_id, c.n AS n_requests_approx FROM c JOIN t USING (category) WHERE c.n >= 0.01 * t.total"""

ARCHIVE_CATALOG_SQL = """
WITH a AS (SELECT regexp_extract(path, '/([^/]+)/([^/]+)\\.zip$', 1) AS _category,
  regexp_extract(path, '/([^/]+)/([^/]+)\\.zip$', 2) AS _batch_id, path, length AS bytes FROM feed_archives),
k AS (SELECT * FROM a WHERE _batch_id <> '' AND _batch_id <> 'latest')
SELECT _category, _batch_id, path, bytes, _batch_id = max(_batch_id) OVER (PARTITION BY _category) AS is_latest FROM k"""


def reference_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "latest_batch": LATEST_BATCH_SQL,
        "load_audit": LOAD_AUDIT_SQL,
        "cast_violations": CAST_VIOLATIONS_SQL,
        "service_clock": SERVICE_CLOCK_SQL,
        "stop_version_history": STOP_VERSION_HISTORY_SQL,
        "request_dedup": REQUEST_DEDUP_SQL,
        "request_volume_windows": REQUEST_VOLUME_WINDOWS_SQL,
        "approx_busiest_stops": APPROX_BUSIEST_STOPS_SQL,
        "archive_catalog": ARCHIVE_CATALOG_SQL,
    }
