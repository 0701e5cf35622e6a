"""Reference SQL (DuckDB dialect) for the ledger reports and batch keys."""

PERIOD_SLOTS_CTE = """
bounds AS (SELECT min(session_date) AS a,
                  CASE WHEN max(session_date) > min(session_date)
                       THEN CAST(max(session_date) - INTERVAL 1 DAY AS DATE) ELSE max(session_date) END AS b
           FROM load_ledger),
slots AS (
  SELECT CAST(d AS DATE) AS session_date, lpad(CAST(h AS VARCHAR), 2, '0') AS process_hour
  FROM bounds, generate_series(bounds.a, bounds.b, INTERVAL 1 DAY) g(d), range(24) r(h)
)
"""

FIND_LOAD_IDS_SQL = """
WITH f AS (
  SELECT DISTINCT
    CAST(strptime(regexp_extract(regexp_extract(path, '[^/]+$'), '^([A-Za-z0-9]+)([0-9]{8})([0-9]{2})\\.[Dd][Aa][Tt]$', 2), '%Y%m%d') AS DATE) AS session_date,
    regexp_extract(regexp_extract(path, '[^/]+$'), '^([A-Za-z0-9]+)([0-9]{8})([0-9]{2})\\.[Dd][Aa][Tt]$', 1) AS file_code,
    regexp_extract(regexp_extract(path, '[^/]+$'), '^([A-Za-z0-9]+)([0-9]{8})([0-9]{2})\\.[Dd][Aa][Tt]$', 3) AS process_hour
  FROM landed_files
)
SELECT f.session_date, f.file_code, f.process_hour,
  coalesce((SELECT min(l.load_id) FROM load_ledger l WHERE l.session_date = f.session_date
            AND l.file_code = f.file_code AND l.process_hour = f.process_hour), 0) AS load_id
FROM f
"""

SELECT_LOADS_SQL = f"""
WITH {PERIOD_SLOTS_CTE}
SELECT load_id, file_code, session_date, process_hour FROM load_ledger
WHERE status = 'F' AND file_code IN ('MX8998', 'MX9898', 'MX9998', 'MX9799')
  AND (session_date, process_hour) IN (SELECT (session_date, process_hour) FROM slots)
"""

SLOT_HAS_STATUS_SQL = f"""
WITH {PERIOD_SLOTS_CTE}
SELECT s.session_date, s.process_hour,
  CASE WHEN EXISTS (SELECT 1 FROM load_ledger l WHERE l.session_date = s.session_date
                    AND l.process_hour = s.process_hour AND l.status = 'E') THEN 'E' ELSE '0' END AS result
FROM slots s
"""

VERIFY_LOADS_SQL = f"""
WITH {PERIOD_SLOTS_CTE},
c AS (
  SELECT s.session_date, s.process_hour,
    (SELECT count(*) FROM load_ledger l WHERE l.session_date = s.session_date
       AND l.process_hour = s.process_hour) AS n_loads,
    (SELECT count(*) FROM load_ledger l WHERE l.session_date = s.session_date
       AND l.process_hour = s.process_hour AND l.status = 'E') AS n_failed
  FROM slots s
)
SELECT session_date, process_hour, 'missing' AS alert, n_loads, n_failed FROM c WHERE n_loads = 0
UNION ALL
SELECT session_date, process_hour, 'failed', n_loads, n_failed FROM c WHERE n_failed > 0
UNION ALL
SELECT session_date, process_hour, 'incomplete', n_loads, n_failed FROM c WHERE n_loads <> 14
"""

PREVIOUS_SLOT_SQL = """
SELECT load_id, started_at AS check_time,
  CAST(date_trunc('hour', started_at) - INTERVAL 1 HOUR AS DATE) AS slot_date,
  lpad(CAST(hour(date_trunc('hour', started_at) - INTERVAL 1 HOUR) AS VARCHAR), 2, '0') AS slot_hour
FROM load_ledger
"""

ORDER_LOADS_SQL = """
SELECT (SELECT count(*) FROM load_ledger k WHERE k.status = 'F'
          AND k.file_code IN ('MX8998', 'MX9898', 'MX9998', 'MX9799', 'MX0105', 'MX0000',
                              'EX8010', 'EX0105', 'EX9001')
          AND k.load_id <= l.load_id) AS position,
       load_id, file_code, session_date, process_hour
FROM load_ledger l
WHERE status = 'F' AND file_code IN ('MX8998', 'MX9898', 'MX9998', 'MX9799', 'MX0105', 'MX0000',
                                     'EX8010', 'EX0105', 'EX9001')
"""

LOAD_LATENCY_REPORT_SQL = """
SELECT file_code, count(*) AS n_loads,
  count(*) FILTER (WHERE status = 'F') AS n_f,
  count(*) FILTER (WHERE status = 'E') AS n_e,
  count(*) FILTER (WHERE status = 'I') AS n_i,
  avg(epoch(started_at) - epoch(session_date + CAST(process_hour AS INTEGER) * INTERVAL 1 HOUR
      + INTERVAL 1 HOUR)) / 60.0 AS start_delay_min_avg,
  max(epoch(started_at) - epoch(session_date + CAST(process_hour AS INTEGER) * INTERVAL 1 HOUR
      + INTERVAL 1 HOUR)) / 60.0 AS start_delay_min_max,
  avg(epoch(updated_at) - epoch(started_at)) AS duration_s_avg
FROM load_ledger GROUP BY file_code
"""

DISTINCT_BATCH_KEYS_SQL = """
SELECT DISTINCT t.load_id, l.session_date, t.ideest_p42 AS merchant, t.ideter_p41 AS terminal,
  CASE WHEN length(t.datref_p37) >= 5 THEN substr(t.datref_p37, 5, 3) END AS batch_no
FROM clearing_txns t JOIN load_ledger l ON l.load_id = t.load_id
WHERE l.file_code IN ('MX8998', 'MX9898', 'MX9998')
  AND t.idemen_p00 IN (1244, 1442, 1444) AND substr(t.numgui_p48, 5, 1) = '1'
"""

FEED_COVERAGE_SQL = """
WITH feeds AS (
  SELECT * FROM (VALUES ('AX1520'), ('AX1644'), ('COPAE8010'), ('COPAM0105'), ('EMV001'),
    ('EX0105'), ('EX8010'), ('EX9001'), ('MX0000'), ('MX0105'), ('MX8998'), ('MX9799'),
    ('MX9898'), ('MX9998')) v(file_code)
)
SELECT f.file_code,
  (SELECT count(*) FROM load_ledger l WHERE l.file_code = f.file_code) AS n_loads,
  (SELECT count(*) FROM load_ledger l WHERE l.file_code = f.file_code AND status = 'F') AS n_finished,
  (SELECT count(*) FROM load_ledger l WHERE l.file_code = f.file_code AND status = 'E') AS n_failed,
  (SELECT count(*) FROM load_ledger l WHERE l.file_code = f.file_code AND status = 'I') AS n_started,
  (SELECT min(session_date) FROM load_ledger l WHERE l.file_code = f.file_code) AS first_session,
  (SELECT max(session_date) FROM load_ledger l WHERE l.file_code = f.file_code) AS last_session
FROM feeds f
"""
