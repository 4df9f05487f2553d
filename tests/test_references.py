"""Searches by value: key columns in every table, and real identities left in a copy.

All names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from carveout.operators import selection as sel
from carveout.operators import subset as sb
from carveout.operators.residual import residual_identity
from carveout.plans.clinic import clinic_policy

PERSON = (
    "person_id string, last_name string, first_name string, ssn string, address_line_1 string, home_phone string, "
    "day_phone string, alt_phone string, email_address string"
)


def test_key_columns_are_found_by_value(spark):
    catalog = spark.createDataFrame(
        [(1, "dbo", "Visits", "U", dt.datetime(2020, 1, 1), 1, "person_id", "uniqueidentifier", 16, False, False)],
        "object_id bigint, table_schema string, table_name string, object_kind string, create_date timestamp_ntz, column_id int, "
        "column_name string, type_name string, max_length int, is_identity boolean, is_computed boolean",
    )
    tables = {
        "person": spark.createDataFrame([("A", "x"), ("a ", "b"), ("B", None)], "person_id string, friend string"),
        "visits": spark.createDataFrame([("a", "B", 1), ("A", None, 2), ("Z", "q", 3)], "person_id string, note string, n int"),
    }
    got = sb.discover_key_columns(tables, catalog, {1: ("person", "person_id")}, clinic_policy()).collect()
    assert sorted(tuple(r) for r in got) == [
        ("person", "friend", "person", 2, 1, 1, False),
        ("visits", "note", "person", 2, 1, 1, False),
        ("visits", "person_id", "person", 3, 2, 1, True),
    ]


def test_residual_identity_matches_whole_values_only(spark):
    person = spark.createDataFrame(
        [("A", " Smith ", "Ann", "123", "", None, None, None, "a.b@x.org"), ("B", "Testt", "Bob", "9", None, None, None, None, None), ("C", "D\\E+", "Al", None, None, None, None, None, None)],
        PERSON,
    )
    written = {
        "notes": spark.createDataFrame(
            [("a", "Mrs SMITH came"), ("A", "Smithson, Annette 1234"), ("a", "ann smith"), ("B", "Bob Testt"), (None, "Smith"), ("c", "x d\\e+ y"), ("C", None)],
            "pt_id string, text string",
        ),
        "others": spark.createDataFrame([("Smith",)], "text string"),
    }
    got = sorted(tuple(r) for r in residual_identity(written, person, clinic_policy()).collect())
    assert got == [("notes", "text", "first_name", 1, 1), ("notes", "text", "last_name", 3, 2)]


def test_residual_identity_splits_original_values_among_tasks(spark):
    person = spark.createDataFrame([("A", "Smith", "Ann", "123", None, None, None, None, None)], PERSON)
    notes = spark.createDataFrame([("a", "Ann Smith")], "pt_id string, text string")
    plan = residual_identity({"notes": notes}, person, clinic_policy())._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
    # Hits are dealt anew after the join, so one person's rows may be split.
    assert plan[: plan.index("ShuffledHashJoin")].count("Exchange") == 2


def test_candidates_come_from_the_practice_they_visit(spark):
    person = spark.createDataFrame([("A", "19700101", "M"), ("B", "19700101", "M")], "person_id string, date_of_birth string, sex string")
    practice = spark.createDataFrame([("1",), ("2",), ("3",)], "practice_id string")
    visits = [("a", "1"), ("A", "1"), ("B", "1"), ("B", "2 "), ("B", "9"), ("A", "2"), ("A", "2"), (None, "3")]
    activity = spark.createDataFrame(visits, "person_id string, practice_id string")
    got = sel.select_representatives(person, practice, activity, clinic_policy()).collect()
    assert [(r.practice_id, r.person_id, r.encounters) for r in got] == [("1", "A", 2)]
