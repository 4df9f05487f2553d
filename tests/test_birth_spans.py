"""Birth spans: what must hold for every group, checked person by person."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from carveout.operators.birth_spans import coarsen_births
from carveout.plans import mask_jobs


def valid(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if text and len(text) == 8 and text.isdigit() else None
    except ValueError:
        return None


def check(persons, spans, least):
    """``persons``: key to (practice, sex, date text); ``spans``: key to (from, to, size)."""
    assert persons.keys() == spans.keys()
    alike = defaultdict(list)
    for key, (practice, sex, text) in persons.items():
        plain = tuple(v if v is None else v.rstrip(" ").lower() for v in (practice, sex))
        if valid(text):
            alike[plain].append((valid(text), spans[key]))
        else:
            assert spans[key] == (None, None, None)
    for members in alike.values():
        if len(members) < least:
            assert {span for _, span in members} == {(None, None, None)}
            continue
        groups = defaultdict(list)
        for birth, span in members:
            groups[span].append(birth)
        last = None
        for (first, end, size), births in sorted(groups.items()):
            assert size == len(births) >= least and (first, end) == (min(births), max(births))
            assert last is None or first > last
            last, before = end, 0
            for _, n in sorted(Counter(births).items()):
                before += n
                assert before < least or size - before < least
    return len(alike)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_spans_of_the_clinic(spark, request, where):
    location = request.getfixturevalue(where)
    rows = spark.read.parquet(f"{location}/person.parquet").select("person_id", "practice_id", "sex", "date_of_birth").collect()
    got = {r.person_id: tuple(r)[1:] for r in mask_jobs.coarsen_birth_dates(spark, location).collect()}
    assert check({r.person_id: tuple(r)[1:] for r in rows}, got, mask_jobs.LEAST_ALIKE)


def test_small_groups_and_column_order(spark):
    dates = ["20000101"] * 3 + ["20000102", "20000103", "20000104", "20000105", None, "20000230"]
    rows = [(i, d, "F " if i % 2 else "f", None) for i, d in enumerate(dates)] + [(20, "19990101", "M", "0001")]
    person = spark.createDataFrame(rows, "id int, born string, sex string, practice string")
    out = coarsen_births(person, 3, "practice", "sex", "born")
    assert out.columns == ["id", "birth_from", "birth_to", "group_size", "sex", "practice"]
    check({r[0]: (r[3], r[2], r[1]) for r in rows}, {r.id: (r.birth_from, r.birth_to, r.group_size) for r in out.collect()}, 3)
