"""Invented identities: unique, in format, the same everywhere, reversible by key only."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from carveout.operators import pseudonyms as ps
from carveout.plans.extract import open_extract
from carveout.plans.mask_everyone import mask_all_patients, mask_everyone
from carveout.sources.scratch import Scratch

digits = lambda v: re.sub("[^0-9]", "", v or "")
NUMBERS = ("ssn", *ps.PHONES)
HIDDEN = ("last_name", "first_name", "address_line_1", "email_address", *NUMBERS)


@pytest.mark.parametrize("size", [1, 2, 3, 4])
def test_permutation_of_all_numbers(spark, size):
    keys = ps.round_keys("k", "ssn")
    n = F.lit(size)
    df = spark.range(10**size).select("id", ps.permuted(F.col("id"), n, keys).alias("to"))
    rows = df.select("id", "to", ps.restored(F.col("to"), n, keys).alias("back")).collect()
    assert sorted(r.to for r in rows) == list(range(10**size)) and all(r.back == r.id for r in rows)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_whole_person_table(spark, request, where):
    location = request.getfixturevalue(where)
    given = {r.person_id: r for r in open_extract(spark, location, ("person",))["person"].collect()}
    got = mask_all_patients(spark, location).collect()
    assert len(got) == len(given) == len({(r.last_name, r.first_name) for r in got})
    owners = {"ssn": {}, "phone": {}}
    for r in got:
        old = given[r.person_id]
        assert r.last_name.startswith("Testt") and r.address_line_1.endswith(" Test Street") and r.email_address == "Test@Test.Com"
        assert r.first_name.lower() != (old.first_name or "").strip().lower()
        assert all(r[c] == old[c] for c in old.asDict() if c not in HIDDEN)
        for c in NUMBERS:
            assert re.sub("[0-9]", "#", r[c] or "-") == re.sub("[0-9]", "#", old[c] or "-") and (r[c] is None) == (old[c] is None)
            if len(digits(r[c])) >= 9:
                assert digits(r[c]) != digits(old[c])
                assert owners["ssn" if c == "ssn" else "phone"].setdefault(digits(r[c]), r.person_id) == r.person_id


def test_repeated_numbers_and_odd_formats(spark):
    columns = "person_id string, first_name string, " + ", ".join(f"{c} string" for c in NUMBERS)
    rows = [(f"p{i}", "Kit", "123-45-6789", "5550001111", "(555) 000-1111", ["", None, "x", "7", "12 345", "1" * 25][i % 6]) for i in range(200)]
    person = spark.createDataFrame(rows, columns)

    def identities(df, secret):
        places = ps.number_persons(df, "person_id", Scratch(spark))
        return {r["_mk"]: r for r in ps.invented_identities(df, places, "person_id", secret).collect()}, places

    one, places = identities(person, "one")
    assert len({r["_id_ssn"] for r in one.values()}) == 200
    assert len({digits(r[f"_id_{c}"]) for r in one.values() for c in ("home_phone", "day_phone")}) == 400
    for p, *_, alt in rows:
        new = one[p.upper()]["_id_alt_phone"]
        assert new == alt if not digits(alt) else re.sub("[0-9]", "#", new) == re.sub("[0-9]", "#", alt)
    assert identities(person.orderBy(F.desc("person_id")).repartition(7), "one")[0] == one
    other = identities(person, "other")[0]
    assert all(other[p]["_id_ssn"] != one[p]["_id_ssn"] for p in one)
    masked = spark.createDataFrame([(p, r["_id_ssn"]) for p, r in one.items()] + [("none", None), ("short", "12")], "own string, ssn string")
    back = {r.own: r.person_key for r in ps.find_persons(masked, places, "one").collect()}
    assert back == {p: p for p in one} | {"none": None, "short": None}
    assert all(r.own != r.person_key for r in ps.find_persons(masked, places, "other").collect())


def test_a_number_never_stays(spark):
    """A person whose real number is the one they would get."""
    keys, place, total = ps.round_keys("s", "ssn"), F.lit(3), F.lit(10)
    first = spark.range(1).select(ps.new_number(F.lit("000000000"), place, total, keys).alias("v")).first().v
    (row,) = spark.range(1).select(ps.new_number(F.lit(first), place, total, keys).alias("v"), ps.new_number(F.lit("1" * 9), place + total, total, keys).alias("spare")).collect()
    assert row.v == row.spare != first


def test_other_tables_follow_and_hold_no_real_name(spark, sf001):
    db = open_extract(spark, sf001, ("person", "appointments", "claims"))
    secret = "only for this test"
    target = Scratch(spark).table_path("everyone")
    out = mask_everyone(db, target, secret)
    person = {r.person_id: r for r in out["person"].collect()}
    for table, name, phone in (("appointments", "last_name", "home_phone"), ("claims", "patient_last_name", "patient_phone")):
        rows = out[table].collect()
        assert len(rows) == db[table].count()
        for r in rows:
            known = person.get(r.person_id)
            assert (r[name], r[phone]) == ((known.last_name, known.home_phone) if known else (None, None))
    assert not any(secret in str(r) for t in out for r in out[t].collect())
