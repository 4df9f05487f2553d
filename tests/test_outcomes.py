"""A strip run that reports every table's outcome, and its second call."""

from __future__ import annotations

import datetime as dt

from carveout.plans.clinic import clinic_policy
from carveout.plans.extract import open_extract
from carveout.plans.strip_run import strip_with_outcomes
from carveout.sources.scratch import Scratch


def test_finished_run_returns_its_report(spark, sf0001):
    db = open_extract(spark, sf0001, ("practice", "person", "patient_encounter", "claims", "sig_events", "person_bak", "catalog_columns", "index_registry"))
    policy, target, as_of = clinic_policy().restricted_to(set(db)), Scratch(spark).table_path("out"), dt.datetime(2024, 1, 1)
    first, second = (
        {r.table_name: (r.action, r.rows_in, r.rows_out, r.rows_masked) for r in strip_with_outcomes(db, policy, target, as_of, Scratch(spark)).collect()} for _ in range(2)
    )
    assert first == second
    assert first["person_bak"] == ("omitted", db["person_bak"].count(), 0, 0)
    assert first["sig_events"][0] == "emptied" and first["sig_events"][2] == 0
    assert first["person"][0] == "subset" and 0 < first["person"][3] <= first["person"][2] < first["person"][1]
