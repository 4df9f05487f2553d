"""Expected results, as DuckDB SQL, for the subsetting queries.

The clinic relationships form a tree rooted at the keep set (persons, then
claims, encounters and transactions), so one pass in parent-first order is
already the fixed point; these statements write that result directly.
"""

from carveout.operators.selection_sql import SELECTION_CTES

KEPT_CTES = SELECTION_CTES + """
, kk AS (SELECT DISTINCT upper(person_id) AS k FROM keep)
, k_person AS (SELECT * FROM person WHERE upper(person_id) IN (SELECT k FROM kk))
, k_enc AS (SELECT * FROM patient_encounter WHERE upper(person_id) IN (SELECT k FROM kk))
"""

SUBSET_ENCOUNTERS_SQL = KEPT_CTES + "SELECT * FROM k_enc"

SUBSET_APPOINTMENTS_SQL = KEPT_CTES + "SELECT * FROM appointments WHERE upper(person_id) IN (SELECT k FROM kk)"

SUBSET_CLAIMS_SQL = KEPT_CTES + "SELECT * FROM claims WHERE upper(person_id) IN (SELECT k FROM kk)"

SUBSET_TRANSACTIONS_SQL = KEPT_CTES + "SELECT * FROM transactions WHERE upper(person_id) IN (SELECT k FROM kk)"

_KEPT_PARENTS = """
, kc AS (SELECT upper(claim_id) AS c FROM claims WHERE upper(person_id) IN (SELECT k FROM kk))
, kt AS (SELECT upper(trans_id) AS t FROM transactions WHERE upper(person_id) IN (SELECT k FROM kk))
, ke AS (SELECT upper(enc_id) AS e FROM k_enc)
"""

CASCADE_CLAIMS_SQL = KEPT_CTES + _KEPT_PARENTS + "SELECT * FROM trans_detail WHERE upper(claim_id) IN (SELECT c FROM kc)"

CASCADE_TRANSACTIONS_SQL = (
    KEPT_CTES + _KEPT_PARENTS + "SELECT * FROM trans_detail WHERE upper(trans_id) IN (SELECT t FROM kt)"
)

CASCADE_ENCOUNTERS_SQL = KEPT_CTES + _KEPT_PARENTS + "SELECT * FROM chart_notes WHERE upper(encid) IN (SELECT e FROM ke)"

SUBSET_CHART_NOTES_SQL = KEPT_CTES + _KEPT_PARENTS + """
SELECT * FROM chart_notes WHERE upper(pt_id) IN (SELECT k FROM kk) AND upper(encid) IN (SELECT e FROM ke)
"""

SUBSET_TRANS_DETAIL_SQL = KEPT_CTES + _KEPT_PARENTS + """
SELECT * FROM trans_detail
WHERE upper(claim_id) IN (SELECT c FROM kc) AND upper(trans_id) IN (SELECT t FROM kt)
"""

SUBSET_BY_PERSON_SQL = KEPT_CTES + """
SELECT 'person' AS table_name, 'person_id' AS key_column, (SELECT count(*) FROM person) AS rows_in,
       (SELECT count(*) FROM k_person) AS rows_out
UNION ALL SELECT 'patient_encounter', 'person_id', (SELECT count(*) FROM patient_encounter),
       (SELECT count(*) FROM k_enc)
UNION ALL SELECT 'appointments', 'person_id', (SELECT count(*) FROM appointments),
       (SELECT count(*) FROM appointments WHERE upper(person_id) IN (SELECT k FROM kk))
UNION ALL SELECT 'claims', 'person_id', (SELECT count(*) FROM claims),
       (SELECT count(*) FROM claims WHERE upper(person_id) IN (SELECT k FROM kk))
UNION ALL SELECT 'transactions', 'person_id', (SELECT count(*) FROM transactions),
       (SELECT count(*) FROM transactions WHERE upper(person_id) IN (SELECT k FROM kk))
UNION ALL SELECT 'sig_events', 'person_id', (SELECT count(*) FROM sig_events),
       (SELECT count(*) FROM sig_events WHERE upper(person_id) IN (SELECT k FROM kk))
UNION ALL SELECT 'chart_notes', 'pt_id', (SELECT count(*) FROM chart_notes),
       (SELECT count(*) FROM chart_notes WHERE upper(pt_id) IN (SELECT k FROM kk))
"""

CASCADE_TO_FIXED_POINT_SQL = KEPT_CTES + _KEPT_PARENTS + """
SELECT 'person' AS table_name, (SELECT count(*) FROM k_person) AS rows_out
UNION ALL SELECT 'patient_encounter', (SELECT count(*) FROM k_enc)
UNION ALL SELECT 'appointments', (SELECT count(*) FROM appointments WHERE upper(person_id) IN (SELECT k FROM kk))
UNION ALL SELECT 'claims', (SELECT count(*) FROM kc)
UNION ALL SELECT 'transactions', (SELECT count(*) FROM kt)
UNION ALL SELECT 'sig_events', (SELECT count(*) FROM sig_events WHERE upper(person_id) IN (SELECT k FROM kk))
UNION ALL SELECT 'chart_notes', (SELECT count(*) FROM chart_notes
    WHERE upper(pt_id) IN (SELECT k FROM kk) AND upper(encid) IN (SELECT e FROM ke))
UNION ALL SELECT 'trans_detail', (SELECT count(*) FROM trans_detail
    WHERE upper(claim_id) IN (SELECT c FROM kc) AND upper(trans_id) IN (SELECT t FROM kt))
"""

_ORPHAN_ROW = """
SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table,
  count(*) FILTER (WHERE {col} IS NULL) AS null_rows,
  count(*) FILTER (WHERE {col} IS NOT NULL AND upper({col}) NOT IN
    (SELECT upper({pk}) FROM {p} WHERE {pk} IS NOT NULL)) AS orphan_rows
FROM {c}
"""

REFERENTIAL_ORPHANS_SQL = "\nUNION ALL\n".join(
    _ORPHAN_ROW.format(c=c, col=col, p=p, pk=pk)
    for c, col, p, pk in [
        ("patient_encounter", "person_id", "person", "person_id"),
        ("appointments", "person_id", "person", "person_id"),
        ("claims", "person_id", "person", "person_id"),
        ("transactions", "person_id", "person", "person_id"),
        ("chart_notes", "pt_id", "person", "person_id"),
        ("appointments", "enc_id", "patient_encounter", "enc_id"),
        ("claims", "enc_id", "patient_encounter", "enc_id"),
        ("transactions", "enc_id", "patient_encounter", "enc_id"),
        ("chart_notes", "encid", "patient_encounter", "enc_id"),
        ("trans_detail", "claim_id", "claims", "claim_id"),
        ("trans_detail", "trans_id", "transactions", "trans_id"),
    ]
)
