"""Expected results, as DuckDB SQL, for the catalog, clean-up and quality queries."""

from carveout.plans.clinic import CLINIC_EMPTIED_TABLES

BACKUP_TABLES_SQL = """
WITH t AS (
  SELECT table_schema, table_name, lower(rtrim(table_name)) AS n, create_date, upper(rtrim(object_kind)) AS kind
  FROM catalog_columns
)
SELECT DISTINCT table_schema, table_name FROM t
WHERE kind = 'U'
  AND (create_date IS NULL OR create_date < TIMESTAMP '2024-01-01 10:00:00')
  AND (n LIKE '%bak%' OR n LIKE '%bkp%' OR n LIKE '%backup%' OR n LIKE '%bkup%'
       OR suffix(n, '_old') OR regexp_full_match(right(n, 4), '[0-9]{4}'))
  AND NOT starts_with(n, 'ndc_reuse_statistics')
  AND n NOT IN (SELECT lower(rtrim(table_name)) FROM index_registry WHERE table_name IS NOT NULL)
"""

_KEY_COLUMNS = """
WITH c AS (
  SELECT object_id, table_name, column_name, max_length, lower(rtrim(table_name)) AS t,
         lower(rtrim(column_name)) AS col, upper(rtrim(object_kind)) AS kind
  FROM catalog_columns
),
has_pid AS (SELECT DISTINCT object_id FROM c WHERE col = 'person_id'),
k AS (
  SELECT 1 AS pass, *,
    CASE WHEN t = 'persons_to_keep' THEN 'parent'
         WHEN kind <> 'U' THEN 'view'
         WHEN t IN ('nxmd_xml_data_enterp_cnfg', 'intrf_queue', 'ngweb_enrollments', 'nxmd_practices',
                    'user_person_filter', 'intrf_optical_scan') THEN 'exempt'
         WHEN max_length < 16 THEN 'width' END AS reason
  FROM c WHERE col IN ('person_id', 'pt_id')
  UNION ALL
  SELECT 2, *,
    CASE WHEN t = 'claims' THEN 'parent' WHEN kind <> 'U' THEN 'view' END
  FROM c WHERE col = 'claim_id'
  UNION ALL
  SELECT 3, *,
    CASE WHEN t = 'patient_encounter' THEN 'parent'
         WHEN kind <> 'U' THEN 'view'
         WHEN t IN ('proctrig_xref', 'proctrig_xref_kuu') THEN 'exempt'
         WHEN object_id IN (SELECT object_id FROM has_pid) THEN 'has_person_id' END
  FROM c WHERE col IN ('encid', 'enc_id', 'enct_id')
  UNION ALL
  SELECT 4, *,
    CASE WHEN t = 'transactions' THEN 'parent' WHEN kind <> 'U' THEN 'view'
         WHEN max_length <> 16 THEN 'width' END
  FROM c WHERE col = 'trans_id'
)
"""

KEYED_TABLES_SQL = _KEY_COLUMNS + "SELECT DISTINCT pass, table_name, column_name FROM k WHERE reason IS NULL"

UNFILTERED_KEYED_TABLES_SQL = (
    _KEY_COLUMNS + "SELECT DISTINCT pass, table_name, column_name, reason FROM k WHERE reason IS NOT NULL"
)

PURGE_ROWS_SQL = """
SELECT * FROM configuration_options
WHERE app_name IS NULL OR NOT contains(lower(app_name), 'eprescribing')
"""

BIRTH_DATE_REJECTS_SQL = """
SELECT person_id, practice_id, date_of_birth FROM person
WHERE date_of_birth IS NULL OR NOT regexp_full_match(date_of_birth, '[0-9]{8}')
   OR try_strptime(date_of_birth, '%Y%m%d') IS NULL
"""

_GUID = "'[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}'"

_GUID_ROW = """
SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null,
  count(*) FILTER (WHERE NOT regexp_full_match({c}, {g}) AND regexp_full_match(upper({c}), {g})) AS lower_case,
  count(*) FILTER (WHERE NOT regexp_full_match(upper({c}), {g})) AS malformed
FROM {t}
"""

GUID_CASE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _GUID_ROW.format(t=t, c=c, g=_GUID)
    for t, cols in [
        ("person", ["person_id", "image_id"]),
        ("patient_encounter", ["enc_id", "person_id"]),
        ("appointments", ["appt_id", "person_id", "enc_id"]),
        ("claims", ["claim_id", "person_id", "enc_id"]),
        ("transactions", ["trans_id", "person_id", "enc_id"]),
        ("trans_detail", ["trans_id", "claim_id"]),
        ("chart_notes", ["note_id", "pt_id", "encid"]),
        ("sig_events", ["person_id"]),
    ]
    for c in cols
)

STORED_COLUMNS_SQL = """
WITH cols AS (
  SELECT table_name, column_name FROM (
    {unions}
  )
),
computed AS (
  SELECT DISTINCT lower(rtrim(table_name)) AS t, lower(rtrim(column_name)) AS c
  FROM catalog_columns WHERE is_computed
)
SELECT cols.table_name, cols.column_name,
  NOT (lower(cols.column_name) = 'row_timestamp' OR computed.t IS NOT NULL) AS kept
FROM cols LEFT JOIN computed
  ON lower(cols.table_name) = computed.t AND lower(cols.column_name) = computed.c
"""

_EXTRACT = (
    "practice",
    "person",
    "patient_encounter",
    "appointments",
    "claims",
    "transactions",
    "trans_detail",
    "chart_notes",
    "sig_events",
    "configuration_options",
    "catalog_columns",
    "index_registry",
)

PROJECT_STORED_COLUMNS_SQL = STORED_COLUMNS_SQL.format(
    unions=" UNION ALL ".join(
        f"SELECT '{t}' AS table_name, column_name FROM (DESCRIBE {t})" for t in _EXTRACT
    )
)

EMPTY_TABLES_SQL = """
WITH listed(t) AS (VALUES {values}),
named AS (
  SELECT lower(rtrim(table_name)) AS t, min(table_name) AS table_name FROM catalog_columns
  WHERE lower(rtrim(table_name)) IN (SELECT t FROM listed) GROUP BY 1
)
SELECT table_name,
  CASE WHEN t = 'sig_events' THEN 'emptied' ELSE 'skipped' END AS status,
  CASE WHEN t = 'sig_events' THEN (SELECT count(*) FROM (DESCRIBE sig_events)) END::INTEGER AS column_count,
  CASE WHEN t = 'sig_events' THEN 0 END::BIGINT AS rows_out
FROM named
""".format(values=", ".join(f"('{t}')" for t in CLINIC_EMPTIED_TABLES))
