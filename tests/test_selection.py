"""Selection jobs against expected-result SQL, on regular and irregular tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from carveout.operators import selection_sql as S
from carveout.plans import select_jobs as J

CASES = [
    (J.filter_cohort, S.FILTER_COHORT_SQL),
    (J.assign_cohorts, S.ASSIGN_COHORTS_SQL),
    (J.count_activity, S.COUNT_ACTIVITY_SQL),
    (J.top_per_cohort, S.TOP_PER_COHORT_SQL),
    (J.enforce_unique_key, S.ENFORCE_UNIQUE_KEY_SQL),
    (J.assign_pseudonyms, S.REPRESENTATIVES_SQL),
    (J.select_representatives, S.REPRESENTATIVES_SQL),
    (J.match_test_records, S.TEST_RECORDS_SQL),
    (J.build_keep_set, S.KEEP_SET_SQL),
    (J.cohort_coverage, S.COHORT_COVERAGE_SQL),
    (J.unfilled_slots, S.UNFILLED_SLOTS_SQL),
    (J.slot_tie_audit, S.SLOT_TIE_AUDIT_SQL),
    (J.top_k_per_cohort, S.TOP_K_PER_COHORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_selection_matches_sql(spark, request, where, job, sql):
    location = request.getfixturevalue(where)
    assert_same_rows(job(spark, location), sql, location)


def test_representatives_unique_by_person(spark, sf001):
    reps = J.select_representatives(spark, sf001)
    assert reps.count() == reps.select("person_id").distinct().count()
    assert reps.count() == reps.select("practice_id", "slot").distinct().count()
