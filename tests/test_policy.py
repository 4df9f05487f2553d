"""The policy's JSON form and a run driven by a policy file."""

from __future__ import annotations

import dataclasses
import os

from carveout.__main__ import main
from carveout.plans.clinic import clinic_policy
from carveout.plans.strip_run import REPORT
from carveout.policy import policy_from_json, policy_to_json
from carveout.sources.schemas import CLINIC_TABLES

TABLES = ",".join(CLINIC_TABLES)


def test_policy_json_round_trip():
    policy = clinic_policy()
    assert policy_from_json(policy_to_json(policy)) == policy


def test_policy_file_drives_a_run(spark, sf001, tmp_path):
    # A policy that also keeps every sig_events row: nothing is emptied.
    policy = dataclasses.replace(clinic_policy(), emptied_tables=())
    path = tmp_path / "policy.json"
    path.write_text(policy_to_json(policy))
    out = tmp_path / "out"
    main(["strip", "--source", sf001, "--target", str(out), "--as-of", "2024-01-01T10:00:00", "--policy", str(path), "--tables", TABLES])
    report = {r.table_name: r for r in spark.read.parquet(str(out / REPORT)).collect()}
    assert report["sig_events"].action == "subset"
    assert report["sig_events"].rows_out > 0
    assert os.path.isdir(out / "sig_events")


def test_command_line_mask_and_validate(spark, sf001, tmp_path):
    out = tmp_path / "masked"
    main(["mask", "--source", sf001, "--target", str(out), "--tables", TABLES])
    report = {r.table_name: r for r in spark.read.parquet(str(out / "_mask_report")).collect()}
    assert set(report) == {"person", "appointments", "claims"}
    assert all(r.rows_in == r.rows_out for r in report.values())
    assert spark.read.parquet(str(out / "_keep_set")).count() > 0
    main(["validate", "--source", sf001, "--target", str(tmp_path / "elsewhere")])
