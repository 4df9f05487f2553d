"""Free-text masking against a plain left-to-right scan, and on a stripped copy."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carveout.operators import masking as mk
from carveout.operators.free_text import known_values, mask_text
from carveout.operators.residual import FIELDS, residual_identity
from carveout.plans import mask_jobs
from carveout.plans.clinic import clinic_policy
from carveout.plans.extract import open_extract, run_selection
from carveout.plans.strip_run import strip_database
from carveout.policy import TextRule
from carveout.sources.scratch import Scratch


def scan(text, values):
    """Replace the longest value that starts at each place and touches no letter or digit."""
    if text is None:
        return None
    out, at = [], 0
    while at < len(text):
        fits = [
            (-len(v), i, new)
            for i, (v, new) in enumerate(values)
            if text[at : at + len(v)].lower() == v.lower() and not text[at - 1 : at].isalnum() and not text[at + len(v) : at + len(v) + 1].isalnum()
        ]
        size, _, new = min(fits, default=(-1, 0, text[at]))
        out.append(new)
        at -= size
    return "".join(out)


def new_values(rep):
    phone = rep["phone"]
    return dict(zip(FIELDS, (rep["last_name"], rep["first_name"], rep["ssn"], rep["address1"], "111" + phone, "222" + phone, "333" + phone, "Test@Test.Com")))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_job_equals_a_plain_scan(spark, request, where):
    location = request.getfixturevalue(where)
    policy = clinic_policy()
    db = open_extract(spark, location, ("practice", "person", "patient_encounter", "chart_notes", "sig_events", "intrf_queue"))
    reps = {r["person_id"].upper(): r for r in run_selection(db, policy, Scratch(spark)).reps.collect()}
    known = {}
    for p in db["person"].collect():
        if p["person_id"].upper() in reps:
            new = new_values(reps[p["person_id"].upper()])
            known[p["person_id"].upper()] = [(p[f].strip(" "), new[f]) for f in FIELDS if p[f] and p[f].strip(" ")]
    want = []
    for table, row_key, owner, column in (("chart_notes", "note_id", "pt_id", "note_text"), ("sig_events", "event_id", "person_id", "description"), ("intrf_queue", "queue_id", "person_id", "payload")):
        for r in db[table].select(row_key, owner, column).collect():
            values = known.get((r[1] or "").upper())
            want.append((table, str(r[0]), scan(r[2], values) if values else r[2]))
    got = [tuple(r) for r in mask_jobs.mask_free_text(spark, location).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert where == "odd" or sum(text is not None and "Test Street" in text for _, _, text in got) > 0


def test_overlapping_odd_values(spark):
    rng = random.Random(4)  # A person and texts made up for the test.
    person = spark.createDataFrame(
        [("a1", " Ann ", "Ann Lee", r"1.2\E+", "Lee", "É-7", "", None, "lee@x.org"), ("b2", *["Bob"] * 8)], "person_id string, " + ", ".join(f"{f} string" for f in FIELDS)
    )
    reps = spark.createDataFrame([("A1", "L$1", "F\\", "S", "Ad", "5", "M")], "person_id string, last_name string, first_name string, ssn string, address1 string, phone string, sex string")
    rule = next(m for m in clinic_policy().masks if m.table == "person")
    known = known_values(person, mk.identities(reps), rule)
    words = ["ann", "LEE", "Ann Lee", r"1.2\E+", "1x2", "é-7", "e-7", "lee@x.org", "Leeds", "Bob", " ", " ", ",", "\n", "ö"]
    texts = ["".join(rng.choice(words) for _ in range(rng.randrange(9))) for _ in range(400)]
    rows = [(rng.choice(["a1", "A1"]), t, "p") for t in texts] + [("A1", None, "p"), (None, "Ann", "p"), ("b2", "Ann", "p")]
    table = spark.createDataFrame(rows, "pt_id string, body string, last_name string")
    got = mask_text(table, known, TextRule("notes", "body", "pt_id")).collect()
    values = [("Ann", "L$1"), ("Ann Lee", "F\\"), (r"1.2\E+", "S"), ("Lee", "Ad"), ("É-7", "1115"), ("lee@x.org", "Test@Test.Com")]
    assert sorted((str(r.pt_id), str(r.body), r.last_name) for r in got) == sorted((str(i), str(scan(t, values) if i in ("a1", "A1") else t), p) for i, t, p in rows)


def test_stripped_copy_names_no_representative(spark, sf001):
    db = open_extract(spark, sf001, ("practice", "person", "patient_encounter", "chart_notes", "sig_events", "intrf_queue"))
    shown = {}
    for free_text in (False, True):
        policy, scratch = clinic_policy(free_text).restricted_to(set(db)), Scratch(spark)
        strip_database(db, policy, scratch.table_path("out"), dt.datetime(2024, 1, 1), scratch).collect()
        written = {n: spark.read.parquet(scratch.table_path(f"out/{n}")) for n in ("chart_notes", "intrf_queue")}
        reps = run_selection(db, policy, Scratch(spark)).reps
        people = db["person"].join(reps.select("person_id"), "person_id", "left_semi")
        shown[free_text] = sum(r.row_hits for r in residual_identity(written, people, policy).collect())
    assert shown[False] > 0 == shown[True]
