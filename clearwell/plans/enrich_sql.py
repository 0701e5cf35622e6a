"""Reference SQL (DuckDB dialect) for the decrypt, loyalty and device jobs."""

from clearwell.plans.accounts_sql import CLEAR_CARD_NUMBER_SQL

DECRYPT_CARD_NUMBERS_SQL = f"""
SELECT t.load_id, t.record_no, {CLEAR_CARD_NUMBER_SQL} AS numtar_p02
FROM clearing_txns t LEFT JOIN load_ledger l ON l.load_id = t.load_id
"""

LOYALTY_ROWS_CTE = """
s AS (
  SELECT t.*, trim(CASE WHEN length(numgui_p48) >= 2 THEN substr(numgui_p48, 2, 3) END) AS pct_text
  FROM clearing_txns t
  WHERE indpre_p48 = '04' AND substr(filler_p48, 11, 1) = '2'
    AND ((load_id IN (SELECT load_id FROM load_ledger WHERE status = 'F'
                      AND file_code IN ('MX8998', 'MX9898', 'MX9998', 'MX9799'))
          AND idemen_p00 IN (1244, 1442, 1444))
      OR (load_id IN (SELECT load_id FROM load_ledger WHERE status = 'F'
                      AND file_code IN ('EX8010', 'EX0105'))
          AND idemen_p00 IN (1240, 1442, 1440)))
),
f AS (
  SELECT s.*,
    s.load_id IN (SELECT z.load_id FROM s z WHERE z.pct_text IS NOT NULL AND z.pct_text <> ''
                  AND NOT regexp_full_match(z.pct_text, '[0-9]+')) AS load_failed
  FROM s
)
"""

RESCALE_LOYALTY_AMOUNTS_SQL = f"""
WITH {LOYALTY_ROWS_CTE}
SELECT load_id, record_no,
  CAST(CASE WHEN load_failed THEN imptra_p04
            WHEN pct_text IS NULL OR pct_text = '' THEN imptra_p04 * 0
            ELSE imptra_p04 * CAST(pct_text AS DECIMAL(3, 0)) * 0.01 END AS DECIMAL(30, 10))
    AS imptra_p04,
  load_failed
FROM f
"""

DEVICE_ROWS_CTE = """
s AS (
  SELECT t.* FROM clearing_txns t
  WHERE load_id IN (SELECT load_id FROM load_ledger WHERE status = 'F'
                    AND file_code IN ('MX8998', 'MX9898', 'MX9998', 'MX9799', 'MX0105', 'MX0000'))
),
m AS (
  SELECT s.*,
    (SELECT count(DISTINCT coalesce(hex(c.ffi_p55), '-')) FROM chip_records c
      WHERE c.session_date = s.session_date AND c.idetra_p11 = TRY_CAST(s.idetra_p11 AS BIGINT)
        AND c.timloc_p12 = s.timloc_p12) AS n_ffi,
    (SELECT min(CASE WHEN octet_length(c.ffi_p55) >= 3 THEN substr(hex(c.ffi_p55), 5, 2) END)
       FROM chip_records c
      WHERE c.session_date = s.session_date AND c.idetra_p11 = TRY_CAST(s.idetra_p11 AS BIGINT)
        AND c.timloc_p12 = s.timloc_p12) AS dev
  FROM s
),
d AS (
  SELECT m.*, m.load_id IN (SELECT z.load_id FROM m z WHERE z.n_ffi > 1) AS load_failed FROM m
)
"""

ATTACH_DEVICE_TYPE_SQL = f"""
WITH {DEVICE_ROWS_CTE}
SELECT load_id, record_no, CASE WHEN NOT load_failed AND n_ffi = 1 THEN dev END AS tipdis_p55,
       load_failed
FROM d
"""

DEVICE_TYPE_MIX_SQL = f"""
WITH {DEVICE_ROWS_CTE},
g AS (
  SELECT session_date, file_code, CASE WHEN n_ffi = 1 THEN dev END AS tipdis_p55,
         count(*) AS n_rows, CAST(sum(imptra_p04) AS DECIMAL(22, 0)) AS amount
  FROM d WHERE NOT load_failed
  GROUP BY session_date, file_code, CASE WHEN n_ffi = 1 THEN dev END
)
SELECT g.*, CAST(n_rows AS DOUBLE) / (SELECT sum(h.n_rows) FROM g h
  WHERE h.session_date = g.session_date AND h.file_code = g.file_code) AS share
FROM g
"""
