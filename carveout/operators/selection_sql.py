"""Expected results, as DuckDB SQL, for the selection queries.

Each constant states in plain SQL what the matching job returns over the
extract's tables registered as views under their own names. Tests run both
and compare; the Spark plans in :mod:`carveout.operators.selection` are
written for scale, these for readability.
"""

# Slots, listed persons, fitting rows, activity counts and ranked candidates.
SELECTION_CTES = """
WITH slot_def AS (
  SELECT * FROM (VALUES
    (1,  'M', DATE '2008-08-22', NULL,              'TesttA', 'NewbornMale'),
    (2,  'F', DATE '2008-08-22', NULL,              'TesttB', 'NewbornFemale'),
    (3,  'M', DATE '2006-11-01', DATE '2008-08-31', 'TesttC', 'InfantMale'),
    (4,  'F', DATE '2006-11-01', DATE '2008-08-31', 'TesttD', 'InfantFemale'),
    (5,  'M', DATE '1993-11-01', DATE '2003-08-15', 'TesttE', 'ChildMale'),
    (6,  'F', DATE '1993-11-01', DATE '2003-08-15', 'TesttF', 'ChildFemale'),
    (7,  'M', DATE '1991-11-01', DATE '1993-08-15', 'TesttG', 'HighSchMale'),
    (8,  'F', DATE '1991-11-01', DATE '1993-08-15', 'TesttH', 'HighSchFemale'),
    (9,  'M', DATE '1944-11-01', DATE '1990-08-15', 'TesttX', 'AdultMale'),
    (10, 'F', DATE '1944-11-01', DATE '1990-08-15', 'TesttX', 'AdultFemale'),
    (11, 'M', DATE '1908-11-01', DATE '1943-11-01', 'TesttY', 'ElderlyMale'),
    (12, 'F', DATE '1908-11-01', DATE '1943-11-01', 'TesttZ', 'ElderlyFemale')
  ) t(slot, sex, lo, hi, last_name, first_name)
),
listed AS (
  SELECT DISTINCT rtrim(practice_id) AS pk FROM practice WHERE practice_id IS NOT NULL
),
p AS (
  SELECT person_id, practice_id, rtrim(practice_id) AS pk, upper(person_id) AS k,
         CASE WHEN regexp_full_match(date_of_birth, '[0-9]{8}')
              THEN CAST(try_strptime(date_of_birth, '%Y%m%d') AS DATE) END AS dob,
         upper(rtrim(sex)) AS sx
  FROM person
  WHERE rtrim(practice_id) IN (SELECT pk FROM listed)
),
fit AS (
  SELECT p.*, s.slot
  FROM p JOIN slot_def s
    ON p.sx = s.sex AND p.dob >= s.lo AND (s.hi IS NULL OR p.dob <= s.hi)
),
cnt AS (
  SELECT upper(person_id) AS k, count(*) AS encounters
  FROM patient_encounter WHERE person_id IS NOT NULL GROUP BY 1
),
scored AS (
  SELECT f.pk AS practice_id, f.slot, f.person_id, f.k, c.encounters
  FROM fit f JOIN cnt c ON f.k = c.k
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY practice_id, slot
                               ORDER BY encounters DESC, k, person_id) AS rn
  FROM scored
),
top AS (SELECT practice_id, slot, person_id, k, encounters FROM ranked WHERE rn = 1),
uniq AS (
  SELECT practice_id, slot, person_id, k, encounters FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY practice_id, slot) AS rn2 FROM top
  ) WHERE rn2 = 1
),
reps AS (
  SELECT u.practice_id, u.slot, u.person_id, s.last_name, s.first_name,
         CAST(111220000 + u.slot AS VARCHAR) AS ssn,
         repeat(CAST(u.slot AS VARCHAR), 3) || ' Test Street' AS address1,
         CAST(2220000 + u.slot AS VARCHAR) AS phone,
         s.sex, u.encounters
  FROM uniq u JOIN slot_def s ON u.slot = s.slot
),
pinned AS (
  SELECT person_id, last_name, first_name FROM person
  WHERE lower(last_name) LIKE 'testt%'
),
keep AS (
  SELECT person_id, last_name, first_name, ssn, address1, phone, sex, encounters FROM reps
  UNION ALL
  SELECT person_id, last_name, first_name, '', '', '', '', 0 FROM pinned
  WHERE person_id IS NOT NULL AND upper(person_id) NOT IN (SELECT upper(person_id) FROM reps)
)
"""

FILTER_COHORT_SQL = SELECTION_CTES + """
SELECT person_id, practice_id, date_of_birth, sex FROM person
WHERE person_id IN (SELECT person_id FROM fit WHERE pk = '0001' AND slot = 9)
"""

ASSIGN_COHORTS_SQL = SELECTION_CTES + "SELECT person_id, practice_id, slot FROM fit"

COUNT_ACTIVITY_SQL = SELECTION_CTES + """
SELECT f.person_id, c.encounters FROM (SELECT DISTINCT person_id, k FROM fit) f JOIN cnt c ON f.k = c.k
"""

TOP_PER_COHORT_SQL = SELECTION_CTES + "SELECT practice_id, slot, person_id, encounters FROM top"

ENFORCE_UNIQUE_KEY_SQL = SELECTION_CTES + "SELECT practice_id, slot, person_id, encounters FROM uniq"

REPRESENTATIVES_SQL = SELECTION_CTES + "SELECT * FROM reps"

TEST_RECORDS_SQL = SELECTION_CTES + "SELECT * FROM pinned"

KEEP_SET_SQL = SELECTION_CTES + "SELECT * FROM keep"

COHORT_COVERAGE_SQL = SELECTION_CTES + """
, grid AS (
  SELECT practice_id, rtrim(practice_id) AS pk, s.slot FROM practice, (SELECT slot FROM slot_def) s
),
agg AS (
  SELECT f.pk, f.slot, count(*) AS fitting, count(c.encounters) AS active,
         coalesce(sum(c.encounters), 0) AS encounters
  FROM fit f LEFT JOIN cnt c ON f.k = c.k GROUP BY 1, 2
)
SELECT g.practice_id, g.slot, coalesce(a.fitting, 0) AS fitting, coalesce(a.active, 0) AS active,
       coalesce(a.encounters, 0) AS encounters
FROM grid g LEFT JOIN agg a ON g.pk = a.pk AND g.slot = a.slot
"""

UNFILLED_SLOTS_SQL = SELECTION_CTES + """
, grid AS (
  SELECT practice_id, rtrim(practice_id) AS pk, s.slot FROM practice, (SELECT slot FROM slot_def) s
)
SELECT g.practice_id, g.slot,
  CASE WHEN EXISTS (SELECT 1 FROM top t WHERE t.practice_id = g.pk AND t.slot = g.slot) THEN 'taken'
       WHEN EXISTS (SELECT 1 FROM fit f WHERE f.pk = g.pk AND f.slot = g.slot) THEN 'no_activity'
       ELSE 'no_candidate' END AS reason
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM reps r WHERE r.practice_id = g.pk AND r.slot = g.slot)
"""

SLOT_TIE_AUDIT_SQL = SELECTION_CTES + """
, best AS (SELECT practice_id, slot, max(encounters) AS encounters FROM scored GROUP BY 1, 2)
SELECT b.practice_id, b.slot, b.encounters, count(*) AS tied, t.person_id
FROM best b
JOIN scored s ON s.practice_id = b.practice_id AND s.slot = b.slot AND s.encounters = b.encounters
JOIN top t ON t.practice_id = b.practice_id AND t.slot = b.slot
GROUP BY b.practice_id, b.slot, b.encounters, t.person_id
HAVING count(*) >= 2
"""

TOP_K_PER_COHORT_SQL = SELECTION_CTES + """
SELECT practice_id, slot, rn AS rank, person_id, encounters FROM ranked WHERE rn <= 5
"""
