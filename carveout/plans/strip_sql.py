"""Expected results, as DuckDB SQL, for the extract-wide jobs and the strip report."""

from carveout.operators.subset_sql import KEPT_CTES

_KEPT = KEPT_CTES + """
, kc AS (SELECT upper(claim_id) AS c FROM claims WHERE upper(person_id) IN (SELECT k FROM kk))
, kt AS (SELECT upper(trans_id) AS t FROM transactions WHERE upper(person_id) IN (SELECT k FROM kk))
, ke AS (SELECT upper(enc_id) AS e FROM k_enc)
"""

STRIP_DATABASE_SQL = _KEPT + """
SELECT 'practice' AS table_name, 'unfiltered' AS action, (SELECT count(*) FROM practice) AS rows_in,
       (SELECT count(*) FROM practice) AS rows_out, 4 AS columns_out
UNION ALL SELECT 'person', 'subset', (SELECT count(*) FROM person), (SELECT count(*) FROM k_person), 18
UNION ALL SELECT 'patient_encounter', 'subset', (SELECT count(*) FROM patient_encounter),
       (SELECT count(*) FROM k_enc), 11
UNION ALL SELECT 'appointments', 'subset', (SELECT count(*) FROM appointments),
       (SELECT count(*) FROM appointments WHERE upper(person_id) IN (SELECT k FROM kk)), 15
UNION ALL SELECT 'claims', 'subset', (SELECT count(*) FROM claims), (SELECT count(*) FROM kc), 15
UNION ALL SELECT 'transactions', 'subset', (SELECT count(*) FROM transactions), (SELECT count(*) FROM kt), 8
UNION ALL SELECT 'trans_detail', 'subset', (SELECT count(*) FROM trans_detail),
       (SELECT count(*) FROM trans_detail
         WHERE upper(claim_id) IN (SELECT c FROM kc) AND upper(trans_id) IN (SELECT t FROM kt)), 6
UNION ALL SELECT 'chart_notes', 'subset', (SELECT count(*) FROM chart_notes),
       (SELECT count(*) FROM chart_notes
         WHERE upper(pt_id) IN (SELECT k FROM kk) AND upper(encid) IN (SELECT e FROM ke)), 7
UNION ALL SELECT 'sig_events', 'emptied', (SELECT count(*) FROM sig_events), 0, 8
UNION ALL SELECT 'configuration_options', 'purged', (SELECT count(*) FROM configuration_options),
       (SELECT count(*) FROM configuration_options
         WHERE app_name IS NULL OR NOT contains(lower(app_name), 'eprescribing')), 6
UNION ALL SELECT 'index_registry', 'unfiltered', (SELECT count(*) FROM index_registry),
       (SELECT count(*) FROM index_registry), 4
"""

_TARGET_TABLES = """
, t_person AS (SELECT * FROM k_person)
, t_enc AS (SELECT * FROM k_enc)
, t_appt AS (SELECT * FROM appointments WHERE upper(person_id) IN (SELECT k FROM kk))
, t_claims AS (SELECT * FROM claims WHERE upper(person_id) IN (SELECT k FROM kk))
, t_trans AS (SELECT * FROM transactions WHERE upper(person_id) IN (SELECT k FROM kk))
, t_notes AS (SELECT * FROM chart_notes WHERE upper(pt_id) IN (SELECT k FROM kk) AND upper(encid) IN (SELECT e FROM ke))
, t_detail AS (SELECT * FROM trans_detail
    WHERE upper(claim_id) IN (SELECT c FROM kc) AND upper(trans_id) IN (SELECT t FROM kt))
"""

_TARGET_ORPHAN_ROW = """
SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table,
  count(*) FILTER (WHERE {col} IS NULL) AS null_rows,
  count(*) FILTER (WHERE {col} IS NOT NULL AND upper({col}) NOT IN
    (SELECT upper({pk}) FROM {tp} WHERE {pk} IS NOT NULL)) AS orphan_rows
FROM {tc}
"""

STRIP_TARGET_ORPHANS_SQL = _KEPT + _TARGET_TABLES + "\nUNION ALL\n".join(
    _TARGET_ORPHAN_ROW.format(c=c, tc=tc, col=col, p=p, tp=tp, pk=pk)
    for c, tc, col, p, tp, pk in [
        ("patient_encounter", "t_enc", "person_id", "person", "t_person", "person_id"),
        ("appointments", "t_appt", "person_id", "person", "t_person", "person_id"),
        ("claims", "t_claims", "person_id", "person", "t_person", "person_id"),
        ("transactions", "t_trans", "person_id", "person", "t_person", "person_id"),
        ("chart_notes", "t_notes", "pt_id", "person", "t_person", "person_id"),
        ("appointments", "t_appt", "enc_id", "patient_encounter", "t_enc", "enc_id"),
        ("claims", "t_claims", "enc_id", "patient_encounter", "t_enc", "enc_id"),
        ("transactions", "t_trans", "enc_id", "patient_encounter", "t_enc", "enc_id"),
        ("chart_notes", "t_notes", "encid", "patient_encounter", "t_enc", "enc_id"),
        ("trans_detail", "t_detail", "claim_id", "claims", "t_claims", "claim_id"),
        ("trans_detail", "t_detail", "trans_id", "transactions", "t_trans", "trans_id"),
    ]
)

KEPT_ROWS_BY_PRACTICE_SQL = _KEPT + _TARGET_TABLES + """
SELECT 'person' AS table_name, rtrim(practice_id) AS practice_id, count(*) AS rows_out FROM t_person GROUP BY 2
UNION ALL SELECT 'patient_encounter', rtrim(practice_id), count(*) FROM t_enc GROUP BY 2
UNION ALL SELECT 'appointments', rtrim(practice_id), count(*) FROM t_appt GROUP BY 2
UNION ALL SELECT 'claims', rtrim(practice_id), count(*) FROM t_claims GROUP BY 2
"""

_SIZE_ROW = "SELECT '{t}' AS table_name, count(*) AS row_count, {n} AS column_count FROM {t}"

EXTRACT_COLUMNS = {
    "practice": 4,
    "person": 18,
    "patient_encounter": 11,
    "appointments": 15,
    "claims": 15,
    "transactions": 8,
    "trans_detail": 8,
    "chart_notes": 7,
    "sig_events": 8,
    "configuration_options": 6,
    "catalog_columns": 11,
    "index_registry": 4,
}

SCAN_DATABASE_SQL = "\nUNION ALL\n".join(_SIZE_ROW.format(t=t, n=n) for t, n in EXTRACT_COLUMNS.items())

COMPACT_TABLE_SQL = "SELECT * FROM patient_encounter"
