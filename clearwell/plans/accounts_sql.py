"""Reference SQL (DuckDB dialect) for the accounts job and its reports.

Written independently of the Spark plans, as per-row correlated subqueries,
so that tests can compare the two.  The tables are registered as views
under their own names.
"""

# Card number recovered with the stand-in cipher, for finished loads of the
# MX, EX and dispute feeds.
CLEAR_CARD_NUMBER_SQL = """
CASE WHEN l.status = 'F'
      AND (t.file_code LIKE 'MX%' OR t.file_code LIKE 'EX%' OR t.file_code LIKE 'COPA%'
           OR t.file_code LIKE 'ICOPA%')
      AND t.numtar_p02_raw IS NOT NULL
 THEN rtrim(array_to_string(list_transform(range(19), lambda i: chr(CAST(xor(
        ('0x' || substr(hex(t.numtar_p02_raw), 2 * i + 1, 2))::INTEGER,
        (37 * day(t.session_date) + 11 * month(t.session_date) + 101 * i + 59) % 256)
      AS INTEGER))), ''), ' ')
END
"""

TXN_CLASS_SQL = """
CASE
  WHEN idemen_p00 = 1444 AND substr(punser_p22, 7, 1) = '1' THEN '12'
  WHEN idemen_p00 = 1442 THEN '11'
  WHEN idemen_p00 = 1744 THEN '10'
  WHEN tiptra_p48 = '200' THEN '09'
  WHEN tiptra_p48 IN ('201', '202') THEN '08'
  WHEN indpre_p48 = '04' THEN '07'
  WHEN substr(punser_p22, 7, 1) = '1' AND substr(punser_p22, 1, 1) = '1'
       AND substr(punser_p22, 9, 1) = '3' AND substr(ideadq_p32, 1, 2) = '01' THEN '13'
  WHEN substr(punser_p22, 7, 1) = '1' THEN '04'
  WHEN substr(trim(tiptra_p48), 1, 2) = '10' OR trim(tipmov_p48) = 'd'
       OR trim(tiptra_p48) IN ('01C', '01E', '01D', '011') THEN '02'
  ELSE '01'
END
"""

DECRYPTED_TXNS_CTE = f"""
dec AS (
  SELECT t.*, {CLEAR_CARD_NUMBER_SQL} AS pan
  FROM clearing_txns t LEFT JOIN load_ledger l ON l.load_id = t.load_id
),
classed AS (
  SELECT d.*, {TXN_CLASS_SQL} AS cls,
    CASE WHEN regexp_full_match(coalesce(substr(pan, 1, 8), ''), '[0-9]+')
          AND (SELECT count(*) FROM card_bins b WHERE b.product IS NOT NULL
               AND TRY_CAST(b.bin AS BIGINT) = TRY_CAST(substr(d.pan, 1, 8) AS BIGINT)) = 1
         THEN (SELECT min(b.product) FROM card_bins b WHERE b.product IS NOT NULL
               AND TRY_CAST(b.bin AS BIGINT) = TRY_CAST(substr(d.pan, 1, 8) AS BIGINT))
         ELSE '  ' END AS product
  FROM dec d
),
subtyped AS (
  SELECT c.*,
    CASE WHEN length(sub0) = 1 THEN sub0 || ' ' ELSE sub0 END AS subtype
  FROM (
    SELECT c.*,
      CASE WHEN cls = '08' THEN fp
           WHEN cls IN ('11', '12', '13') THEN
             CASE tipmov_p48 WHEN 'c' THEN '01' WHEN 'd' THEN '02' WHEN 'a' THEN fp END
      END AS sub0
    FROM (
      SELECT c.*,
        CASE WHEN filler_p48 IS NULL OR length(filler_p48) < 9 THEN NULL
             WHEN trim(substr(filler_p48, 9, 2)) = '' THEN product
             ELSE substr(filler_p48, 9, 2) END AS fp
      FROM classed c
    ) c
  ) c
)
"""

ACCOUNT_SCOPE_SQL = """
load_id IN (SELECT load_id FROM load_ledger WHERE status = 'F'
            AND file_code IN ('MX8998', 'MX9898', 'MX9998', 'MX9799'))
AND idemen_p00 IN (1244, 1442, 1444)
"""

RATE_TEXT = """
CASE WHEN {r} IS NULL THEN NULL
     WHEN {r} = trunc({r}) THEN CAST(CAST({r} AS BIGINT) AS VARCHAR)
     WHEN trunc({r}) = 0 THEN '.' || rtrim(split_part(CAST({r} AS VARCHAR), '.', 2), '0')
     ELSE CAST(CAST(trunc({r}) AS BIGINT) AS VARCHAR) || '.'
          || rtrim(split_part(CAST({r} AS VARCHAR), '.', 2), '0')
END
"""

# Over all combinations of a row of the record's merchant with a rate for each of its two codes.
MERCHANT_TAXES = """
(SELECT {value} FROM merchants m, tax_rates a, tax_rates b
  WHERE rtrim(m.merchant) = rtrim(s.ideest_p42) AND a.tax = 'ISLR' AND b.tax = 'IVA'
    AND a.code = CASE WHEN s.tipmov_p48 = 'c' THEN m.islr_credit ELSE m.islr_debit END
    AND b.code = CASE WHEN s.tipmov_p48 = 'c' THEN m.iva_credit ELSE m.iva_debit END)
"""

ACCOUNT_ROWS_CTE = DECRYPTED_TXNS_CTE + f"""
, links AS (
  SELECT account_id, acquirer, rtrim(merchant) AS merchant, account_type, account_no, bank_code
  FROM merchant_accounts WHERE state = 1 AND account_no IS NOT NULL
),
scoped AS (
  SELECT s.*,
    CASE substr(ideadq_p32, 3, 4) WHEN '0105' THEN 'BM' WHEN '0108' THEN 'BP' END AS acq,
    coalesce(subtype, cls) AS t1
  FROM subtyped s WHERE {ACCOUNT_SCOPE_SQL}
),
counted AS (
  SELECT s.*,
    (SELECT count(*) FROM links k WHERE k.acquirer = s.acq AND k.merchant = rtrim(s.ideest_p42)
        AND k.account_type = s.t1) AS n1,
    (SELECT count(*) FROM links k WHERE k.acquirer = s.acq AND k.merchant = rtrim(s.ideest_p42)
        AND k.account_type = '01') AS n2,
    (SELECT count(*) FROM links k WHERE k.acquirer = s.acq AND k.merchant = rtrim(s.ideest_p42)
        AND k.account_type = '02') AS n3,
    (SELECT count(*) FROM card_bins b WHERE b.bin = substr(s.pan, 1, 8)) AS n_issuer,
    {MERCHANT_TAXES.format(value="count(*)")} AS n_taxes,
    {MERCHANT_TAXES.format(value="min(a.rate)")} AS some_islr,
    {MERCHANT_TAXES.format(value="min(b.rate)")} AS some_iva
  FROM scoped s
),
tiered AS (
  SELECT c.*,
    CASE WHEN n1 > 0 THEN 1 WHEN n2 > 0 THEN 2 WHEN n3 > 0 THEN 3 ELSE 0 END AS tier0,
    CASE WHEN n1 > 0 THEN n1 WHEN n2 > 0 THEN n2 WHEN n3 > 0 THEN n3 ELSE 0 END AS n_tier,
    CASE WHEN n1 > 0 THEN t1 WHEN n2 > 0 THEN '01' WHEN n3 > 0 THEN '02' END AS hit_type
  FROM counted c
),
looked AS (
  SELECT x.*,
    CASE WHEN n_tier = 1 THEN (SELECT min(k.account_id) FROM links k WHERE k.acquirer = x.acq
          AND k.merchant = rtrim(x.ideest_p42) AND k.account_type = x.hit_type) END AS acct_id,
    CASE WHEN n_tier = 1 THEN (SELECT min(k.account_no) FROM links k WHERE k.acquirer = x.acq
          AND k.merchant = rtrim(x.ideest_p42) AND k.account_type = x.hit_type) END AS acct_no,
    CASE WHEN n_tier = 1 THEN (SELECT min(k.bank_code) FROM links k WHERE k.acquirer = x.acq
          AND k.merchant = rtrim(x.ideest_p42) AND k.account_type = x.hit_type) END AS acct_bank,
    CASE WHEN n_issuer = 1 THEN lpad((SELECT min(b.issuer_bank) FROM card_bins b
          WHERE b.bin = substr(x.pan, 1, 8)), 4, '0') ELSE '0099' END AS issuer,
    n_taxes > 1 AS tax_failed,
    acq IS NULL OR n_tier > 1 OR n_taxes > 1 AS row_failed
  FROM tiered x
),
taxed AS (
  SELECT y.*,
    n_taxes = 0 AS tax_miss,
    CASE WHEN n_taxes = 1 THEN some_islr END AS islr,
    CASE WHEN n_taxes = 1 THEN some_iva END AS iva,
    y.load_id IN (SELECT z.load_id FROM looked z WHERE z.row_failed) AS load_failed
  FROM looked y
),
account_rows AS (
  SELECT a.*,
    concat_ws('',
      CASE WHEN tier0 = 0 THEN '000000000000'
           ELSE concat_ws('', lpad(cls, 2, '0'), lpad(CAST(acct_id AS VARCHAR), 6, '0'),
                          lpad(acct_bank, 4, '0')) END,
      lpad(issuer, 4, '0'),
      CASE WHEN tax_miss THEN '00000' ELSE lpad({RATE_TEXT.format(r="islr")}, 5, '0') END,
      CASE WHEN tax_miss THEN '00000' ELSE lpad({RATE_TEXT.format(r="iva")}, 5, '0') END
    ) AS tag,
    CASE WHEN cls = '08' OR (cls = '11' AND tipmov_p48 = 'a') THEN
      concat_ws('', coalesce(substr(filler_p48, 1, 8), ''), coalesce(subtype, '  '),
                coalesce(substr(filler_p48, 11, 3), ''))
    ELSE filler_p48 END AS patched_filler
  FROM taxed a
)
"""

CLASSIFY_TRANSACTIONS_SQL = f"""
SELECT load_id, record_no, {TXN_CLASS_SQL} AS txn_class FROM clearing_txns
"""

ATTACH_PRODUCT_SQL = f"WITH {DECRYPTED_TXNS_CTE} SELECT load_id, record_no, product FROM classed"

DERIVE_SUBTYPE_SQL = (
    f"WITH {DECRYPTED_TXNS_CTE} SELECT load_id, record_no, cls AS txn_class, subtype FROM subtyped"
)

PATCH_PRODUCT_CODE_SQL = f"""
WITH {DECRYPTED_TXNS_CTE}
SELECT load_id, record_no,
  CASE WHEN cls = '08' OR (cls = '11' AND tipmov_p48 = 'a') THEN
    concat_ws('', coalesce(substr(filler_p48, 1, 8), ''), coalesce(subtype, '  '),
              coalesce(substr(filler_p48, 11, 3), ''))
  ELSE filler_p48 END AS filler_p48
FROM subtyped WHERE {ACCOUNT_SCOPE_SQL}
"""

ATTACH_ACQUIRER_SQL = """
SELECT load_id, record_no,
  CASE substr(ideadq_p32, 3, 4) WHEN '0105' THEN 'BM' WHEN '0108' THEN 'BP' END AS acquirer,
  CASE WHEN substr(ideadq_p32, 3, 4) IN ('0105', '0108') THEN false ELSE true END AS unknown
FROM clearing_txns
"""

ACTIVE_ACCOUNTS_SQL = """
SELECT account_id, acquirer, rtrim(merchant) AS merchant, account_type, account_no, bank_code
FROM merchant_accounts WHERE state = 1 AND account_no IS NOT NULL
"""

RESOLVE_ACCOUNT_SQL = f"""
WITH {ACCOUNT_ROWS_CTE}
SELECT load_id, record_no, tier0 AS tier, acct_id AS account_id, acct_no AS account_no,
       acct_bank AS bank_code, n_tier > 1 AS failed
FROM account_rows
"""

ATTACH_ISSUER_SQL = f"""
WITH {DECRYPTED_TXNS_CTE}
SELECT load_id, record_no,
  CASE WHEN (SELECT count(*) FROM card_bins b WHERE b.bin = substr(d.pan, 1, 8)) = 1
       THEN lpad((SELECT min(b.issuer_bank) FROM card_bins b WHERE b.bin = substr(d.pan, 1, 8)), 4, '0')
       ELSE '0099' END AS issuer_bank
FROM dec d
"""

ATTACH_TAX_RATES_SQL = f"""
WITH {ACCOUNT_ROWS_CTE}
SELECT load_id, record_no, islr AS islr_rate, iva AS iva_rate, tax_miss, tax_failed AS failed
FROM account_rows
"""

FIND_UNASSIGNED_SQL = f"""
WITH {ACCOUNT_ROWS_CTE}
SELECT load_id, idemen_p00, codpro_p03, punser_p22, ideadq_p32, ideest_p42, tiptra_p48,
       '02' AS attempted_type, cls AS txn_class, CAST(NULL AS BIGINT) AS account_id
FROM account_rows WHERE tier0 = 0 AND NOT load_failed
"""

PACK_SETTLEMENT_TAG_SQL = f"""
WITH {ACCOUNT_ROWS_CTE}
SELECT load_id, record_no, CASE WHEN load_failed THEN NULL ELSE tag END AS filler_p62
FROM account_rows
"""

OVERRIDE_DEPOSIT_ACCOUNT_SQL = f"""
WITH {ACCOUNT_ROWS_CTE}
SELECT load_id, record_no,
  CASE WHEN load_failed THEN ctaabo_p48 ELSE coalesce(acct_no, ctaabo_p48) END AS ctaabo_p48
FROM account_rows
"""

ASSIGN_ACCOUNTS_SQL = f"""
WITH {ACCOUNT_ROWS_CTE}
SELECT load_id, record_no, cls AS txn_class, subtype,
  CASE WHEN load_failed THEN NULL ELSE tier0 END AS tier,
  CASE WHEN load_failed THEN NULL ELSE acct_id END AS account_id,
  CASE WHEN load_failed THEN ctaabo_p48 ELSE coalesce(acct_no, ctaabo_p48) END AS ctaabo_p48,
  CASE WHEN load_failed THEN filler_p62 ELSE tag END AS filler_p62,
  CASE WHEN load_failed THEN filler_p48 ELSE patched_filler END AS filler_p48,
  load_failed
FROM account_rows
"""

SETTLEMENT_BY_ACCOUNT_SQL = f"""
WITH {ACCOUNT_ROWS_CTE}
SELECT session_date, cls AS txn_class, acct_id AS account_id, acct_bank AS bank_code,
       count(*) AS n_txns, CAST(sum(imptra_p04) AS DECIMAL(22, 0)) AS amount
FROM account_rows WHERE NOT load_failed
GROUP BY session_date, cls, acct_id, acct_bank
"""

UNASSIGNED_BY_MERCHANT_SQL = f"""
WITH {ACCOUNT_ROWS_CTE},
g AS (
  SELECT rtrim(ideest_p42) AS merchant, cls AS txn_class, count(*) AS n_rows,
         CAST(sum(imptra_p04) AS DECIMAL(22, 0)) AS amount,
         min(session_date) AS first_session, max(session_date) AS last_session
  FROM account_rows WHERE tier0 = 0 AND NOT load_failed
  GROUP BY rtrim(ideest_p42), cls
)
SELECT g.*, CAST(row_number() OVER (ORDER BY n_rows DESC, merchant ASC NULLS LAST,
                                     txn_class ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

LOOKUP_CARDINALITY_SQL = """
WITH links AS (
  SELECT account_id, acquirer, rtrim(merchant) AS merchant, account_type, account_no, bank_code
  FROM merchant_accounts WHERE state = 1 AND account_no IS NOT NULL
),
keyed AS (
  SELECT 'links' AS dimension,
    coalesce(acquirer, '') || '|' || coalesce(rtrim(merchant), '') || '|' || coalesce(account_type, '') AS k,
    md5(CAST(row(account_id, acquirer, merchant, account_type, account_no, bank_code) AS VARCHAR)) AS r
  FROM links
  UNION ALL SELECT 'issuer', coalesce(bin, ''), md5(CAST(row(bin, issuer_bank, product) AS VARCHAR)) FROM card_bins
  UNION ALL SELECT 'product', coalesce(bin, ''), md5(CAST(row(bin, issuer_bank, product) AS VARCHAR))
    FROM card_bins WHERE product IS NOT NULL
  UNION ALL SELECT 'merchant', coalesce(rtrim(merchant), ''), md5(CAST(row(merchant, acquirer, name, town,
    islr_credit, iva_credit, islr_debit, iva_debit) AS VARCHAR)) FROM merchants
  UNION ALL SELECT 'tax', coalesce(tax, '') || '|' || coalesce(CAST(code AS VARCHAR), ''),
    md5(CAST(row(tax, code, rate) AS VARCHAR)) FROM tax_rates
  UNION ALL SELECT 'mcc', coalesce(mcc, ''), md5(CAST(row(mcc, credit_rate, debit_rate) AS VARCHAR)) FROM mcc_rates
  UNION ALL SELECT 'fx', coalesce(brand, '') || '|' || coalesce(strftime(rate_date, '%Y-%m-%d'), ''),
    md5(CAST(row(brand, rate_date, rate) AS VARCHAR)) FROM fx_rates
)
SELECT dimension, k AS lookup_key, count(*) AS n_rows, count(DISTINCT r) AS n_values,
       count(*) > 1 AS ambiguous
FROM keyed GROUP BY dimension, k
"""

FILTER_JOB_ROWS_SQL = """
WITH j AS (
  SELECT t.*, l.file_code AS feed, l.status AS load_status FROM clearing_txns t
  JOIN load_ledger l ON l.load_id = t.load_id
)
SELECT 'accounts' AS job, load_id, record_no, file_code FROM j
WHERE load_status = 'F' AND feed IN ('MX8998', 'MX9898', 'MX9998', 'MX9799')
  AND idemen_p00 IN (1244, 1442, 1444)
UNION ALL
SELECT 'interchange', load_id, record_no, file_code FROM j
WHERE load_status = 'F' AND ((feed IN ('MX9898', 'MX0105') AND inlote_p29 = '316')
                             OR (feed = 'EX8010' AND inlote_p29 = '516'))
UNION ALL
SELECT 'loyalty', load_id, record_no, file_code FROM j
WHERE load_status = 'F' AND indpre_p48 = '04' AND substr(filler_p48, 11, 1) = '2'
  AND ((feed IN ('MX8998', 'MX9898', 'MX9998', 'MX9799') AND idemen_p00 IN (1244, 1442, 1444))
       OR (feed IN ('EX8010', 'EX0105') AND idemen_p00 IN (1240, 1442, 1440)))
UNION ALL
SELECT 'device', load_id, record_no, file_code FROM j
WHERE load_status = 'F' AND feed IN ('MX8998', 'MX9898', 'MX9998', 'MX9799', 'MX0105', 'MX0000')
UNION ALL
SELECT 'open_batches', load_id, record_no, file_code FROM j
WHERE feed IN ('MX8998', 'MX9898', 'MX9998') AND idemen_p00 IN (1244, 1442, 1444)
  AND substr(numgui_p48, 5, 1) = '1'
UNION ALL
SELECT 'decrypt', load_id, record_no, file_code FROM j
WHERE load_status = 'F' AND (feed LIKE 'MX%' OR feed LIKE 'EX%' OR feed LIKE 'COPA%')
"""
