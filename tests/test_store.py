"""Scans, sinks and the full strip run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from carveout.operators import selection_sql
from carveout.operators import subset_sql
from carveout.plans import mask_jobs
from carveout.plans import store_jobs as J
from carveout.plans import strip_sql as S
from carveout.plans.clinic import clinic_policy
from carveout.plans.extract import open_extract
from carveout.plans.mask_run import mask_database
from carveout.plans.strip_run import REPORT, execute_strip, plan_strip, strip_database, validate_inputs
from carveout.sources import database as dbs
from carveout.sources.schemas import CLINIC_TABLES
from carveout.sources.scratch import Scratch

AS_OF = dt.datetime(2024, 1, 1, 10, 0, 0)
PRESET = clinic_policy().restricted_to(set(CLINIC_TABLES))


@pytest.mark.parametrize(
    "job,sql",
    [
        (J.scan_database, S.SCAN_DATABASE_SQL),
        (J.write_database, S.SCAN_DATABASE_SQL),
        (J.compact_table, S.COMPACT_TABLE_SQL),
        (J.strip_database, S.STRIP_DATABASE_SQL),
        (J.snapshot_table, selection_sql.KEEP_SET_SQL),
        (J.strip_target_orphans, S.STRIP_TARGET_ORPHANS_SQL),
        (J.kept_rows_by_practice, S.KEPT_ROWS_BY_PRACTICE_SQL),
    ],
    ids=[
        "scan_database",
        "write_database",
        "compact_table",
        "strip_database",
        "snapshot_table",
        "strip_target_orphans",
        "kept_rows_by_practice",
    ],
)
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_store_matches_sql(spark, request, where, job, sql):
    location = request.getfixturevalue(where)
    assert_same_rows(job(spark, location), sql, location)


def _checksum(df):
    return df.select(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h"), F.count(F.lit(1)).alias("n")).collect()[0]


def test_strip_writes_masked_cut_tables(spark, sf001):
    db = open_extract(spark, sf001, CLINIC_TABLES)
    target = Scratch(spark).table_path("strip_check")
    report = strip_database(db, PRESET, target, AS_OF)
    assert report.count() == 11
    con = duck(sf001)
    person = spark.read.parquet(f"{target}/person")
    assert person.where(F.col("image_id").isNotNull()).count() == 0
    keep = {r[0] for r in con.sql(selection_sql.KEEP_SET_SQL).fetchall()}
    assert {r.person_id for r in person.collect()} == keep
    reps = {r[2]: r for r in con.sql(selection_sql.REPRESENTATIVES_SQL).fetchall()}
    for row in person.collect():
        if row.person_id in reps:
            assert row.last_name == reps[row.person_id][3]
            assert row.email_address == "Test@Test.Com"
    td = spark.read.parquet(f"{target}/trans_detail")
    assert td.columns == ["uniq_id", "trans_id", "claim_id", "paid_amt", "adj_amt", "post_date"]
    exp = con.sql(subset_sql.SUBSET_TRANS_DETAIL_SQL).df()
    assert sorted(exp["uniq_id"].tolist()) == sorted(r.uniq_id for r in td.select("uniq_id").collect())
    assert spark.read.parquet(f"{target}/sig_events").count() == 0
    assert spark.read.parquet(f"{target}/sig_events").columns == db["sig_events"].columns


def test_strip_refuses_overlapping_target(spark, sf001):
    db = open_extract(spark, sf001, CLINIC_TABLES)
    with pytest.raises(ValueError):
        strip_database(db, PRESET, sf001 + "/inner", AS_OF)
    with pytest.raises(ValueError):
        strip_database(db, PRESET, os.path.dirname(sf001), AS_OF)


def test_resume_after_partial_run_equals_full_run(spark, sf001):
    db = open_extract(spark, sf001, CLINIC_TABLES)
    policy = PRESET
    full_target = Scratch(spark).table_path("full")
    full = {tuple(r) for r in strip_database(db, policy, full_target, AS_OF).collect()}
    part_target = Scratch(spark).table_path("partial")
    plan = plan_strip(db, policy, AS_OF, Scratch(spark))
    first = list(plan.tables)[:4]
    assert execute_strip(plan, part_target, only=first) is None
    assert not os.path.exists(f"{part_target}/{REPORT}")
    # A staging folder left by a run that died mid-write; it must be ignored.
    os.makedirs(f"{part_target}/_staging/deadbeef/claims")
    open(f"{part_target}/_staging/deadbeef/claims/part-0.parquet", "wb").close()
    resumed = {tuple(r) for r in strip_database(db, policy, part_target, AS_OF).collect()}
    assert resumed == full
    for name in plan.tables:
        a = _checksum(spark.read.parquet(f"{full_target}/{name}"))
        b = _checksum(spark.read.parquet(f"{part_target}/{name}"))
        assert a == b, name


def test_resume_refuses_other_inputs(spark, sf001):
    db = open_extract(spark, sf001, CLINIC_TABLES)
    policy = PRESET
    target = Scratch(spark).table_path("other_inputs")
    plan = plan_strip(db, policy, AS_OF, Scratch(spark))
    execute_strip(plan, target, only=list(plan.tables)[:2])
    with pytest.raises(ValueError, match="different inputs"):
        strip_database(db, policy, target, dt.datetime(2025, 1, 1))


def test_snapshot_refuses_existing_location(spark, sf001):
    df = spark.range(3)
    path = tempfile.mkdtemp(prefix="snap-")
    with pytest.raises(FileExistsError):
        dbs.snapshot_table(spark, df, path)


def test_scan_rejects_drifted_schema(spark, tmp_path):
    spark.range(3).withColumnRenamed("id", "practice_id").write.parquet(str(tmp_path / "practice.parquet"))
    with pytest.raises(dbs.SchemaMismatch, match="practice"):
        open_extract(spark, str(tmp_path), ("practice",))


def test_scan_finds_drift_in_a_later_file(spark, sf001, tmp_path):
    practice = spark.read.parquet(f"{sf001}/practice.parquet")
    for name, drifted in (("extra", practice.withColumn("note", F.lit("x"))), ("retyped", practice.withColumn("delete_ind", F.lit(1)))):
        path = str(tmp_path / name / "practice.parquet")
        practice.write.parquet(path)
        drifted.write.mode("append").parquet(path)
        with pytest.raises(dbs.SchemaMismatch, match="practice"):
            open_extract(spark, str(tmp_path / name), every_file=True)


@pytest.mark.parametrize("rows", [0, 5])
def test_scan_finds_a_file_that_lacks_a_column(spark, sf001, tmp_path, rows):
    practice = spark.read.parquet(f"{sf001}/practice.parquet")
    path = str(tmp_path / "practice.parquet")
    practice.write.parquet(path)
    practice.withColumn("practice_name", F.lit(None).cast("string")).write.mode("append").parquet(path)
    assert "practice" in open_extract(spark, str(tmp_path), every_file=True)  # null is not absent
    practice.drop("create_timestamp").limit(rows).write.mode("append").parquet(path)
    with pytest.raises(dbs.SchemaMismatch, match="lacks the declared columns create_timestamp"):
        open_extract(spark, str(tmp_path), every_file=True)


def test_empty_folder_is_no_table(spark, tmp_path):
    (tmp_path / "patient").mkdir()
    found = {r.table_name: r.present for r in validate_inputs(spark, str(tmp_path), clinic_policy()).collect()}
    assert found["patient"] is False


def test_compact_writes_similar_files(spark, sf001):
    db = open_extract(spark, sf001, ("patient_encounter",))
    path = Scratch(spark).table_path("compact_small")
    out = dbs.compact_table(spark, db["patient_encounter"], path, target_file_bytes=64 * 1024)
    sizes = [os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(sizes) > 1
    assert max(sizes) < 2 * min(sizes)
    assert out.count() == db["patient_encounter"].count()


def test_estimate_is_close_to_exact(spark, sf001):
    est = {r.table_name: r.est_rows_out for r in J.estimate_kept_rows(spark, sf001).collect()}
    exact = {r.table_name: r.rows_out for r in J.strip_database(spark, sf001).collect() if r.action == "subset"}
    assert set(est) == set(exact)
    assert est["person"] == exact["person"]
    for name, n in exact.items():
        bound = 0.1 * n if n >= 10_000 else 1000
        assert abs(est[name] - n) <= bound, (name, est[name], n)


def _listing(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            st = os.stat(os.path.join(root, f))
            out[os.path.join(root, f)] = (st.st_size, st.st_mtime_ns)
    return out


def test_source_is_unchanged_by_a_run(spark, sf001):
    before = _listing(sf001)
    J.strip_database(spark, sf001).collect()
    mask_jobs.mask_database(spark, sf001).collect()
    assert _listing(sf001) == before


def test_command_line_strip(spark, sf001, tmp_path):
    from carveout.__main__ import main

    main(["strip", "--source", sf001, "--target", str(tmp_path / "out"), "--as-of", "2024-01-01T10:00:00", "--tables", ",".join(CLINIC_TABLES)])
    report = spark.read.parquet(str(tmp_path / "out" / REPORT))
    assert report.count() == 11
    assert not os.path.exists(tmp_path / "out" / "_staging")


def test_cut_tables_are_written_as_few_files(spark, sf001, tmp_path):
    # A source split into many small files, as a large extract would be.
    src = tmp_path / "split"
    for t in ("practice", "person", "patient_encounter", "claims", "transactions", "trans_detail", "catalog_columns"):
        spark.read.parquet(f"{sf001}/{t}.parquet").repartition(16).write.parquet(str(src / f"{t}.parquet"))
    db = open_extract(spark, str(src))
    target = tmp_path / "out"
    report = {r.table_name: r for r in strip_database(db, PRESET.restricted_to(set(db)), str(target), AS_OF).collect()}
    for name in ("person", "patient_encounter", "claims", "trans_detail"):
        assert report[name].action == "subset"
        files = [f for f in os.listdir(target / name) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 2, (name, len(files))


def test_strip_empties_seeds_and_leaves_copies_out(spark, sf001, tmp_path):
    db = open_extract(spark, sf001, (*CLINIC_TABLES, "surescripts_config", "person_bak"))
    report = {r.table_name: r for r in strip_database(db, PRESET, str(tmp_path / "out"), AS_OF).collect()}
    assert report["surescripts_config"].rows_out == 1
    rows = spark.read.parquet(str(tmp_path / "out" / "surescripts_config")).collect()
    assert [(r.config_id, r.config_value, r.created_by, r.create_timestamp) for r in rows] == [("PDR_LAST_FILE_DATE_TIME", "2026-09-26 10:00:00", 0, AS_OF)]
    assert "person" in report and "person_bak" not in report
    assert not os.path.exists(tmp_path / "out" / "person_bak")


def test_missing_mask_target_stops_before_any_write(spark, sf001, tmp_path):
    db = open_extract(spark, sf001, CLINIC_TABLES)
    for run in (lambda: strip_database(db, clinic_policy(), str(tmp_path / "out"), AS_OF), lambda: mask_database(db, clinic_policy(), str(tmp_path / "out"))):
        with pytest.raises(KeyError, match="lab_results_p"):
            run()
    assert not os.path.exists(tmp_path / "out")


def test_mask_only_run_copies_unchanged_tables(spark, sf001, tmp_path):
    db = open_extract(spark, sf001, CLINIC_TABLES)
    mask_database(db, PRESET, str(tmp_path / "out"))
    for name in CLINIC_TABLES:
        written = spark.read.parquet(str(tmp_path / "out" / name))
        assert written.count() == db[name].count()
        if name not in ("person", "appointments", "claims"):
            assert _checksum(written) == _checksum(db[name])


def test_resume_rewrites_damaged_tables_and_refuses_other_policies(spark, sf001, tmp_path):
    db, target = open_extract(spark, sf001, CLINIC_TABLES), str(tmp_path / "out")
    plan = plan_strip(db, PRESET, AS_OF, Scratch(spark))
    execute_strip(plan, target, only=["claims", "practice"])
    whole = _checksum(spark.read.parquet(f"{target}/claims"))
    for name in os.listdir(f"{target}/claims"):
        if name.endswith(".parquet"):
            os.replace(f"{target}/claims/{name}", tmp_path / name)
    other = replace(PRESET, emptied_tables=())
    with pytest.raises(ValueError, match="different inputs"):
        strip_database(db, other, target, AS_OF)
    report = strip_database(db, PRESET, target, AS_OF)
    assert report.count() == 11 and _checksum(spark.read.parquet(f"{target}/claims")) == whole
    with pytest.raises(ValueError, match="different inputs"):
        strip_database(db, other, target, AS_OF)
