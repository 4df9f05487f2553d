"""Expected results, as DuckDB SQL, for the masking queries.

Written as plain updates-through-joins over the selection in
:mod:`carveout.operators.selection_sql`; tests compare the Spark jobs with
them.
"""

from carveout.operators.selection_sql import SELECTION_CTES

REPS_BY_KEY_CTE = ", r AS (SELECT upper(person_id) AS rk, * EXCLUDE (person_id) FROM reps)\n"

MASKED_PERSON_CTE = """
, masked_person AS (
  SELECT x.person_id, x.person_nbr, x.practice_id,
    CASE WHEN r.rk IS NULL THEN x.last_name ELSE r.last_name END AS last_name,
    CASE WHEN r.rk IS NULL THEN x.first_name ELSE r.first_name END AS first_name,
    x.date_of_birth,
    CASE WHEN r.rk IS NULL THEN x.sex ELSE r.sex END AS sex,
    CASE WHEN r.rk IS NULL THEN x.ssn ELSE r.ssn END AS ssn,
    CASE WHEN r.rk IS NULL THEN x.address_line_1 ELSE r.address1 END AS address_line_1,
    CASE WHEN r.rk IS NULL THEN x.home_phone ELSE '111' || r.phone END AS home_phone,
    CASE WHEN r.rk IS NULL THEN x.day_phone ELSE '222' || r.phone END AS day_phone,
    CASE WHEN r.rk IS NULL THEN x.alt_phone ELSE '333' || r.phone END AS alt_phone,
    CASE WHEN r.rk IS NULL THEN x.email_address ELSE 'Test@Test.Com' END AS email_address,
    x.expired_ind, x.expired_date, x.image_id, x.create_timestamp, x.modify_timestamp,
    r.rk IS NOT NULL AS masked
  FROM person x LEFT JOIN r ON upper(x.person_id) = r.rk
)
"""

_FLAG = """
CASE WHEN {t}.person_id IS NOT NULL
      AND upper({t}.person_id) NOT IN (SELECT upper(person_id) FROM keep)
      AND ({t}.expired_ind IS NULL OR lower(rtrim({t}.expired_ind)) = 'n')
     THEN TRUE ELSE FALSE END
"""

FLAGGED_PERSON_CTE = """
, flagged AS (
  SELECT *, {flag} AS flag FROM masked_person
)
""".format(flag=_FLAG.format(t="masked_person"))

MASK_PERSON_SQL = SELECTION_CTES + REPS_BY_KEY_CTE + MASKED_PERSON_CTE + "SELECT * EXCLUDE (masked) FROM masked_person"

MASKED_APPOINTMENTS_CTE = """
, masked_appointments AS (
  SELECT x.appt_id, x.person_id, x.enc_id, x.practice_id, x.appt_date, x.begintime, x.duration,
    CASE WHEN r.rk IS NULL THEN x.last_name ELSE r.last_name END AS last_name,
    CASE WHEN r.rk IS NULL THEN x.first_name ELSE r.first_name END AS first_name,
    CASE WHEN r.rk IS NULL THEN x.description ELSE r.last_name || ', ' || r.first_name END AS description,
    CASE WHEN r.rk IS NULL THEN x.address_line_1 ELSE r.address1 END AS address_line_1,
    CASE WHEN r.rk IS NULL THEN x.work_phone ELSE '222' || r.phone END AS work_phone,
    CASE WHEN r.rk IS NULL THEN x.home_phone ELSE '111' || r.phone END AS home_phone,
    x.delete_ind, x.create_timestamp,
    r.rk IS NOT NULL AS masked
  FROM appointments x LEFT JOIN r ON upper(x.person_id) = r.rk
)
"""

MASK_APPOINTMENTS_SQL = (
    SELECTION_CTES + REPS_BY_KEY_CTE + MASKED_APPOINTMENTS_CTE + "SELECT * EXCLUDE (masked) FROM masked_appointments"
)

MASKED_CLAIMS_CTE = """
, masked_claims AS (
  SELECT x.claim_id, x.person_id, x.enc_id, x.practice_id,
    CASE WHEN r.rk IS NULL THEN x.patient_last_name ELSE r.last_name END AS patient_last_name,
    CASE WHEN r.rk IS NULL THEN x.patient_first_name ELSE r.first_name END AS patient_first_name,
    CASE WHEN r.rk IS NULL THEN x.patient_sex ELSE r.sex END AS patient_sex,
    CASE WHEN r.rk IS NULL THEN x.patient_address_line_1 ELSE r.address1 END AS patient_address_line_1,
    CASE WHEN r.rk IS NULL THEN x.patient_phone ELSE '111' || r.phone END AS patient_phone,
    CASE WHEN r.rk IS NULL THEN x.resp_party_last_name ELSE 'Bloggs' END AS resp_party_last_name,
    CASE WHEN r.rk IS NULL THEN x.resp_party_first_name ELSE 'Joseph' END AS resp_party_first_name,
    CASE WHEN r.rk IS NULL THEN x.resp_party_address_line_1 ELSE '12345 HighTest St' END
      AS resp_party_address_line_1,
    x.claim_status, x.total_amt, x.create_timestamp,
    r.rk IS NOT NULL AS masked
  FROM claims x LEFT JOIN r ON upper(x.person_id) = r.rk
)
"""

MASK_CLAIMS_SQL = SELECTION_CTES + REPS_BY_KEY_CTE + MASKED_CLAIMS_CTE + "SELECT * EXCLUDE (masked) FROM masked_claims"

FLAG_UNKEPT_SQL = SELECTION_CTES + """
SELECT person_id, person_nbr, practice_id, last_name, first_name, date_of_birth, sex, ssn, address_line_1,
  home_phone, day_phone, alt_phone, email_address,
  CASE WHEN f THEN 'Y' ELSE expired_ind END AS expired_ind,
  CASE WHEN f THEN '22000101' ELSE expired_date END AS expired_date,
  image_id, create_timestamp, modify_timestamp
FROM (SELECT *, {flag} AS f FROM person)
""".format(flag=_FLAG.format(t="person"))

NULL_COLUMNS_SQL = "SELECT * REPLACE (CAST(NULL AS VARCHAR) AS image_id) FROM person"

MASK_DATABASE_SQL = SELECTION_CTES + REPS_BY_KEY_CTE + MASKED_PERSON_CTE + FLAGGED_PERSON_CTE + """
SELECT person_id, person_nbr, practice_id, last_name, first_name, date_of_birth, sex, ssn, address_line_1,
  home_phone, day_phone, alt_phone, email_address,
  CASE WHEN flag THEN 'Y' ELSE expired_ind END AS expired_ind,
  CASE WHEN flag THEN '22000101' ELSE expired_date END AS expired_date,
  image_id, create_timestamp, modify_timestamp
FROM flagged
"""

STRIP_REPORT_SQL = (
    SELECTION_CTES
    + REPS_BY_KEY_CTE
    + MASKED_PERSON_CTE
    + FLAGGED_PERSON_CTE
    + MASKED_APPOINTMENTS_CTE
    + MASKED_CLAIMS_CTE
    + """
SELECT 'person' AS table_name, count(*) AS rows_in, count(*) AS rows_out,
       count(*) FILTER (WHERE masked) AS rows_masked, count(*) FILTER (WHERE flag) AS rows_flagged
FROM flagged
UNION ALL
SELECT 'appointments', count(*), count(*), count(*) FILTER (WHERE masked), 0 FROM masked_appointments
UNION ALL
SELECT 'claims', count(*), count(*), count(*) FILTER (WHERE masked), 0 FROM masked_claims
"""
)

MASK_CONSISTENCY_SQL = SELECTION_CTES + REPS_BY_KEY_CTE + """
SELECT 'person' AS table_name, count(*) AS rows_masked, 0 AS rows_wrong
FROM person x JOIN r ON upper(x.person_id) = r.rk
UNION ALL
SELECT 'appointments', count(*), 0 FROM appointments x JOIN r ON upper(x.person_id) = r.rk
UNION ALL
SELECT 'claims', count(*), 0 FROM claims x JOIN r ON upper(x.person_id) = r.rk
"""
