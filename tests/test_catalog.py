"""Catalog, clean-up and quality jobs against expected-result SQL and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows

from carveout.operators import catalog_sql as S
from carveout.operators import cleanup as cl
from carveout.plans import catalog_jobs as J
from carveout.plans.clinic import CLINIC_BACKUP_RULE, clinic_policy

CASES = [
    (J.find_backup_tables, S.BACKUP_TABLES_SQL),
    (J.find_keyed_tables, S.KEYED_TABLES_SQL),
    (J.unfiltered_keyed_tables, S.UNFILTERED_KEYED_TABLES_SQL),
    (J.purge_rows, S.PURGE_ROWS_SQL),
    (J.birth_date_rejects, S.BIRTH_DATE_REJECTS_SQL),
    (J.guid_case_violations, S.GUID_CASE_VIOLATIONS_SQL),
    (J.project_stored_columns, S.PROJECT_STORED_COLUMNS_SQL),
    (J.empty_tables, S.EMPTY_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_catalog_matches_sql(spark, request, where, job, sql):
    location = request.getfixturevalue(where)
    assert_same_rows(job(spark, location), sql, location)


def test_backup_rule_cases(spark):
    names = [
        ("person_bak", True), ("claims_BKP", True), ("x_backup", True), ("x_bkup", True),
        ("person_old", True), ("person_20170117", True), ("bakery_orders", True), ("form_1500", True),
        ("household", False), ("icd10", False), ("person_2019_gold", False), ("rx_1e10", False),
        ("ndc_reuse_statistics_2016", False), ("form_1450", False), ("late_bak", False), ("Templates_OLD ", True),
    ]
    catalog = spark.createDataFrame(
        [
            ("dbo", n, "U", dt.datetime(2024, 3, 1) if n == "late_bak" else dt.datetime(2010, 1, 1))
            for n, _ in names
        ],
        "table_schema string, table_name string, object_kind string, create_date timestamp_ntz",
    )
    registry = spark.createDataFrame([("Form_1450",), (None,)], "table_name string")
    found = {r.table_name for r in cl.find_backup_tables(catalog, registry, CLINIC_BACKUP_RULE, dt.datetime(2024, 1, 1, 10)).collect()}
    assert found == {n for n, hit in names if hit}


def test_purge_keeps_null_and_near_misses(spark):
    df = spark.createDataFrame(
        [(1, "ePrescribing"), (2, "Legacy EPRESCRIBING hub"), (3, "eprescribing-gateway"), (4, "ePrescribing "),
         (5, "e-Prescribing"), (6, None), (7, "Billing")],
        "option_id int, app_name string",
    )
    rule = clinic_policy().purges[0]
    assert sorted(r.option_id for r in cl.purge_rows(df, rule).collect()) == [5, 6, 7]


def test_purge_by_predicate_keeps_null_tests(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 5), (2, None), (3, 50)], "id int, amount int")
    assert sorted(r.id for r in cl.purge_rows(df, F.col("amount") > 10).collect()) == [1, 2]


def test_empty_tables_keeps_schemas_and_reports_skipped(spark):
    from carveout.sources.database import Database

    db = Database(spark, {"Images": spark.range(3), "person": spark.range(2)})
    out, skipped = cl.empty_tables(db, ["images", "sig_events"])
    assert out["images"].count() == 0 and out["images"].schema == db["images"].schema
    assert out["person"].count() == 2
    assert skipped == ["sig_events"]


def test_seed_row_resolves_run_time(spark):
    df = spark.createDataFrame([], "config_id string, config_value string, created_by int, modified_by int, "
                                   "create_timestamp timestamp_ntz, modify_timestamp timestamp_ntz")
    seed = clinic_policy().seeds[0]
    row = cl.seed_rows(df, seed, dt.datetime(2024, 1, 1, 10)).collect()[0]
    assert row.config_id == "PDR_LAST_FILE_DATE_TIME"
    assert row.config_value == "2026-09-26 10:00:00"
    assert (row.created_by, row.modified_by) == (0, 0)
    assert row.create_timestamp == dt.datetime(2024, 1, 1, 10)


def test_validate_strip_inputs(spark, sf001):
    got = {(r.table_name, r.role): (r.present, r.outcome) for r in J.validate_strip_inputs(spark, sf001).collect()}
    assert len(got) == 16
    assert got[("person", "parent")] == (True, "ok")
    assert got[("patient", "mask")] == (False, "error")
    assert got[("surescripts_config", "seed")] == (True, "ok")
    assert got[("configuration_options", "purge")] == (True, "ok")


def test_key_tests_fall_back_to_schema(spark):
    # Tables and columns here are made up for the test; none is in the inventory.
    from carveout.plans.strip_run import key_tests
    from carveout.sources.database import Database

    frames = {
        "visits": spark.createDataFrame([], "person_id string, enc_id string"),
        "vitals": spark.createDataFrame([], "pt_id string, encid string"),
        "staff": spark.createDataFrame([], "person_id int, enc_id string"),
        "ledger": spark.createDataFrame([], "trans_id bigint, claim_id string"),
        "intrf_queue": spark.createDataFrame([], "person_id string"),
        "meds": spark.createDataFrame([], "person_id string, pt_id string"),
        "catalog_columns": spark.createDataFrame(
            [(1, "dbo", "other", "U", None, 1, "x", "int", 4, False, False)],
            "object_id bigint, table_schema string, table_name string, object_kind string, create_date timestamp_ntz, "
            "column_id int, column_name string, type_name string, max_length int, is_identity boolean, is_computed boolean",
        ),
    }
    db = Database(spark, frames)
    got = {n: [(r.pass_no, c) for r, c in t] for n, t in key_tests(db, [n for n in frames if n != "catalog_columns"], clinic_policy()).items()}
    assert got["visits"] == [(1, "person_id")]
    assert got["vitals"] == [(1, "pt_id"), (3, "encid")]
    assert got["staff"] == []
    assert got["ledger"] == [(2, "claim_id")]
    assert got["intrf_queue"] == []
    assert sorted(got["meds"]) == [(1, "person_id"), (1, "pt_id")]


def test_run_time_literals_ignore_session_time_zone(spark):
    # Wall-clock values must not shift when the session time zone changes.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        test_seed_row_resolves_run_time(spark)
        test_backup_rule_cases(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
