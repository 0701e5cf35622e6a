"""Reference SQL (DuckDB dialect) for the interchange job and its reports.

Written as per-row correlated subqueries over the stored tables, independent
of the Spark plans, so tests can compare the two.
"""

INTERCHANGE_SCOPE_SQL = """
(load_id IN (SELECT load_id FROM load_ledger WHERE status = 'F' AND file_code IN ('MX9898', 'MX0105'))
 AND inlote_p29 = '316')
OR (load_id IN (SELECT load_id FROM load_ledger WHERE status = 'F' AND file_code = 'EX8010')
    AND inlote_p29 = '516')
"""

SIGNED = "(CASE sigcu{i}_p46 WHEN 'C' THEN coalesce(impcu{i}_p46, 0) WHEN 'D' THEN -coalesce(impcu{i}_p46, 0) ELSE 0 END)"

INTERCHANGE_ROWS_CTE = f"""
s AS (SELECT * FROM clearing_txns WHERE {INTERCHANGE_SCOPE_SQL}),
p AS (
  SELECT s.*,
    CASE WHEN regexp_full_match(coalesce(sesion_p28, ''), '[0-9]{{6}}')
         THEN CAST(TRY_STRPTIME(CASE WHEN TRY_CAST(substr(sesion_p28, 1, 2) AS INTEGER) < 50
                                     THEN '20' ELSE '19' END || sesion_p28, '%Y%m%d') AS DATE)
    END AS record_date,
    CASE WHEN substr(tiptra_p48, 1, 2) = '10' THEN 'MD'
         WHEN codser_p40 = '221' THEN CASE WHEN substr(tiptra_p48, 1, 2) = '20' THEN '73' ELSE '70' END
         ELSE '75' END AS ird,
    CAST(CASE WHEN indpre_p48 = '04' THEN 0.25 ELSE 0 END AS DECIMAL(5, 2)) AS share,
    {SIGNED.format(i=1)} AS s1, {SIGNED.format(i=2)} AS s2,
    {SIGNED.format(i=3)} AS s3, {SIGNED.format(i=4)} AS s4
  FROM s
),
q AS (
  SELECT p.*,
    s1 + s2 AS issuer_fee,
    (CASE WHEN sigcu3_p46 IN ('C', 'D') THEN s3 * (1 - share) ELSE 0 END
     + CASE WHEN sigcu4_p46 = 'D' THEN s4 * (1 - share) ELSE 0 END) AS acquirer_fee,
    (SELECT count(*) FROM fee_rates r WHERE r.txn_type = substr(p.tiptra_p48, 1, 2) AND r.ird = p.ird
       AND p.record_date BETWEEN r.valid_from AND r.valid_to) AS n_matches,
    (SELECT count(*) FROM mcc_rates m WHERE m.mcc = p.codact_p18) AS n_mcc,
    (SELECT count(DISTINCT coalesce(CAST(f.rate AS VARCHAR), 'none')) FROM fx_rates f
       WHERE f.brand = 'MC' AND f.rate_date = p.record_date - 1) AS fx_n
  FROM p
),
r AS (
  SELECT q.*,
    CASE WHEN n_matches = 1 THEN (SELECT coalesce(min(x.percent), 0) FROM fee_rates x
      WHERE x.txn_type = substr(q.tiptra_p48, 1, 2) AND x.ird = q.ird
        AND q.record_date BETWEEN x.valid_from AND x.valid_to) END AS percent,
    CASE WHEN n_matches = 1 THEN (SELECT coalesce(min(x.fixed_fee), 0) FROM fee_rates x
      WHERE x.txn_type = substr(q.tiptra_p48, 1, 2) AND x.ird = q.ird
        AND q.record_date BETWEEN x.valid_from AND x.valid_to) END AS fixed_fee,
    CASE WHEN n_matches = 0 AND n_mcc = 1 THEN
      CASE tipmov_p48
        WHEN 'c' THEN (SELECT min(m.credit_rate) FROM mcc_rates m WHERE m.mcc = q.codact_p18) * 0.008
        WHEN 'd' THEN (SELECT min(m.debit_rate) FROM mcc_rates m WHERE m.mcc = q.codact_p18) * 0.008
      END END AS mcc_pct,
    (n_matches = 0 AND n_mcc <> 1) AS mcc_fails,
    CASE WHEN fx_n = 1 THEN coalesce((SELECT max(f.rate) FROM fx_rates f
      WHERE f.brand = 'MC' AND f.rate_date = q.record_date - 1), 0) END AS fx,
    (fx_n <> 1) AS fx_fails
  FROM q
),
v AS (
  SELECT r.*,
    issuer_fee + acquirer_fee AS total,
    CASE WHEN sigcu1_p46 = 'D'
         THEN abs(round((CASE WHEN n_matches = 1 THEN percent * 0.01 ELSE mcc_pct END) * imptra_p04, 0))
         ELSE round((CASE WHEN n_matches = 1 THEN percent * 0.01 ELSE mcc_pct END) * imptra_p04, 0)
    END AS fee1,
    CASE WHEN sigcu2_p46 = 'D'
         THEN abs((CASE WHEN n_matches = 1 THEN fixed_fee ELSE 0 END) * fx * 100)
         ELSE (CASE WHEN n_matches = 1 THEN fixed_fee ELSE 0 END) * fx * 100
    END AS fee2,
    (n_matches > 1 OR mcc_fails OR fx_fails) AS row_fails
  FROM r
),
w AS (
  SELECT v.*,
    total - (fee1 + fee2) AS rest,
    v.load_id IN (SELECT z.load_id FROM v z WHERE z.row_fails) AS load_failed
  FROM v
),
ic AS (
  SELECT w.*,
    abs(rest) AS fee3,
    CASE WHEN rest < 0 THEN 'D' ELSE 'C' END AS sign3,
    CAST(CASE WHEN load_failed THEN impcu1_p46 ELSE fee1 END AS DECIMAL(30, 10)) AS w1,
    CAST(CASE WHEN load_failed THEN impcu2_p46 ELSE fee2 END AS DECIMAL(30, 10)) AS w2,
    CASE WHEN load_failed THEN sigcu3_p46 ELSE (CASE WHEN rest < 0 THEN 'D' ELSE 'C' END) END AS ws3,
    CAST(CASE WHEN load_failed THEN impcu3_p46 ELSE abs(rest) END AS DECIMAL(30, 10)) AS w3
  FROM w
)
"""

PREPARE_FEE_INPUTS_SQL = f"""
WITH {INTERCHANGE_ROWS_CTE}
SELECT load_id, record_no, record_date,
  lpad(coalesce(codser_p40, '0'), 3, '0') AS service_code,
  lpad(coalesce(tipcu1_p46, '0'), 2, '0') || coalesce(sigcu1_p46, '0')
    || lpad(coalesce(CAST(impcu1_p46 AS VARCHAR), '0'), 10, '0') AS token1,
  lpad(coalesce(tipcu2_p46, '0'), 2, '0') || coalesce(sigcu2_p46, '0')
    || lpad(coalesce(CAST(impcu2_p46 AS VARCHAR), '0'), 10, '0') AS token2,
  lpad(coalesce(tipcu3_p46, '0'), 2, '0') || coalesce(sigcu3_p46, '0')
    || lpad(coalesce(CAST(impcu3_p46 AS VARCHAR), '0'), 10, '0') AS token3,
  lpad(coalesce(tipcu4_p46, '0'), 2, '0') || coalesce(sigcu4_p46, '0')
    || lpad(coalesce(CAST(impcu4_p46 AS VARCHAR), '0'), 10, '0') AS token4,
  CASE substr(ideadq_p32, 3, 4) WHEN '0105' THEN 'BM' WHEN '0108' THEN 'BP' END AS acquirer_code,
  concat_ws('', lpad(vtapla_p48, 2, '0'),
    rpad(CASE WHEN length(filler_p48) >= 3 THEN substr(filler_p48, 3) END, 11, ' '),
    lpad(mcashb_p48, 10, '0'), lpad(indpre_p48, 2, ' '),
    lpad(coalesce(CASE WHEN length(numgui_p48) >= 2 THEN substr(numgui_p48, 2, 3) END, ' '), 3, ' ')
  ) AS loyalty_context
FROM p
"""

ISSUER_FEE_SQL = f"""
WITH {INTERCHANGE_ROWS_CTE}
SELECT load_id, record_no, CAST(issuer_fee AS DECIMAL(30, 10)) AS issuer_fee FROM q
"""

ACQUIRER_FEE_SQL = f"""
WITH {INTERCHANGE_ROWS_CTE}
SELECT load_id, record_no, CAST(acquirer_fee AS DECIMAL(30, 10)) AS acquirer_fee FROM q
"""

ASSIGN_IRD_SQL = f"WITH {INTERCHANGE_ROWS_CTE} SELECT load_id, record_no, ird FROM p"

ATTACH_LOYALTY_SHARE_SQL = f"WITH {INTERCHANGE_ROWS_CTE} SELECT load_id, record_no, share FROM p"

ATTACH_INTERCHANGE_RATE_SQL = f"""
WITH {INTERCHANGE_ROWS_CTE}
SELECT load_id, record_no, n_matches, CAST(percent AS DECIMAL(7, 4)) AS percent,
       CAST(fixed_fee AS DECIMAL(10, 4)) AS fixed_fee
FROM r
"""

FALLBACK_MCC_RATE_SQL = f"""
WITH {INTERCHANGE_ROWS_CTE}
SELECT load_id, record_no, CAST(mcc_pct AS DECIMAL(30, 10)) AS pct,
       CAST(0 AS DECIMAL(10, 4)) AS fixed_fee, mcc_fails AS fails
FROM r WHERE n_matches = 0
"""

DISTINCT_FX_RATES_SQL = """
SELECT brand, rate_date, count(*) AS n_values,
       CASE WHEN count(*) = 1 THEN max(rate) END AS rate
FROM (SELECT DISTINCT brand, rate_date, rate FROM fx_rates) d
GROUP BY brand, rate_date
"""

ATTACH_FX_RATE_SQL = f"""
WITH {INTERCHANGE_ROWS_CTE}
SELECT load_id, record_no, CAST(fx AS DECIMAL(18, 6)) AS fx, fx_fails AS fails FROM r
"""

SPLIT_FEES_SQL = f"""
WITH {INTERCHANGE_ROWS_CTE}
SELECT load_id, record_no, CAST(total AS DECIMAL(30, 10)) AS total,
  CAST(fee1 AS DECIMAL(30, 10)) AS fee1, CAST(fee2 AS DECIMAL(30, 10)) AS fee2,
  sign3, CAST(fee3 AS DECIMAL(30, 10)) AS fee3
FROM ic
"""

RECOMPUTE_INTERCHANGE_SQL = f"""
WITH {INTERCHANGE_ROWS_CTE}
SELECT load_id, record_no, ird, w1 AS impcu1_p46, w2 AS impcu2_p46, ws3 AS sigcu3_p46,
       w3 AS impcu3_p46, load_failed
FROM ic
"""

INTERCHANGE_RECONCILIATION_SQL = f"""
WITH {INTERCHANGE_ROWS_CTE}
SELECT load_id, (SELECT l.file_code FROM load_ledger l WHERE l.load_id = ic.load_id) AS file_code,
  count(*) AS n_rows,
  CAST(sum(total) AS DECIMAL(30, 10)) AS old_total,
  CAST(sum(w1) AS DECIMAL(30, 10)) AS new_fee1,
  CAST(sum(w2) AS DECIMAL(30, 10)) AS new_fee2,
  CAST(sum(CASE WHEN ws3 = 'D' THEN -w3 ELSE w3 END) AS DECIMAL(30, 10)) AS new_fee3_signed,
  count(*) FILTER (WHERE NOT load_failed AND (fee1 IS NULL OR fee2 IS NULL OR fee3 IS NULL
    OR total IS NULL OR fee1 + fee2 + CASE WHEN sign3 = 'D' THEN -fee3 ELSE fee3 END <> total))
    AS n_unbalanced,
  bool_or(load_failed) AS load_failed
FROM ic GROUP BY load_id
"""

DAILY_FEE_SUMMARY_SQL = f"""
WITH {INTERCHANGE_ROWS_CTE}
SELECT session_date, file_code, count(*) AS n_rows,
  count(*) FILTER (WHERE load_failed) AS n_failed_rows,
  CAST(sum(imptra_p04) AS DECIMAL(22, 0)) AS amount,
  CAST(sum(impcu1_p46) AS DECIMAL(30, 10)) AS stored_fee1,
  CAST(sum(w1) AS DECIMAL(30, 10)) AS new_fee1,
  CAST(sum(impcu2_p46) AS DECIMAL(30, 10)) AS stored_fee2,
  CAST(sum(w2) AS DECIMAL(30, 10)) AS new_fee2
FROM ic GROUP BY session_date, file_code
"""
