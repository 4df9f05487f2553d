"""Masking jobs against expected-result SQL, plus schema and row-count properties."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from carveout.operators import masking_sql as S
from carveout.plans import mask_jobs as J

CASES = [
    (J.mask_person, S.MASK_PERSON_SQL),
    (J.mask_appointments, S.MASK_APPOINTMENTS_SQL),
    (J.mask_claims, S.MASK_CLAIMS_SQL),
    (J.flag_unkept, S.FLAG_UNKEPT_SQL),
    (J.null_columns, S.NULL_COLUMNS_SQL),
    (J.mask_database, S.MASK_DATABASE_SQL),
    (J.strip_report, S.STRIP_REPORT_SQL),
    (J.mask_consistency_check, S.MASK_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_masking_matches_sql(spark, request, where, job, sql):
    location = request.getfixturevalue(where)
    assert_same_rows(job(spark, location), sql, location)


@pytest.mark.parametrize("job,table", [(J.mask_person, "person"), (J.mask_claims, "claims")])
def test_mask_keeps_schema_and_rows(spark, odd, job, table):
    src = spark.read.parquet(f"{odd}/{table}.parquet")
    out = job(spark, odd)
    assert out.schema == src.schema
    assert out.count() == src.count()
