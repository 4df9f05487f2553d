"""Selection and cascades against brute-force Python on generated data.

Persons, practices, keys and dates here are generated for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carveout.operators import selection as sel
from carveout.operators import subset as sb
from carveout.plans.clinic import clinic_policy

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Birth dates at and around every band edge, plus unusable text.
EDGES = [
    "20080821", "20080822", "20080831", "20080901", "20061031", "20061101", "20030815", "20030816",
    "19931031", "19931101", "19930815", "19930816", "19911031", "19911101", "19900815", "19900816",
    "19441031", "19441101", "19431101", "19431102", "19081031", "19081101", "20200101", "19700101",
    "19650230", "UNKNOWN", "", None,
]
PERSON = st.tuples(
    st.sampled_from(EDGES),
    st.sampled_from(["M", "F", "f ", "m", "U", None]),
    st.sampled_from(["0001", "0002", "0002 ", "0009", None]),
    st.integers(0, 4),
)


def _brute_reps(people, policy):
    listed = {"0001", "0002"}
    cands = defaultdict(list)
    for pid, dob, sex, prac, n in people:
        if prac is None or prac.rstrip() not in listed or n == 0 or sex is None or dob is None:
            continue
        try:
            d = dt.datetime.strptime(dob, "%Y%m%d").date() if len(dob) == 8 and dob.isdigit() else None
        except ValueError:
            d = None
        if d is None:
            continue
        for c in policy.cohorts:
            ok = sex.rstrip().upper() == c.sex
            ok &= c.born_after is None or d > c.born_after
            ok &= c.born_from is None or d >= c.born_from
            ok &= c.born_to is None or d <= c.born_to
            if ok:
                cands[(prac.rstrip(), c.slot)].append((-n, pid.upper(), pid))
    winners = {k: min(v) for k, v in cands.items()}
    by_person = {}
    for (prac, slot), (negn, key, pid) in sorted(winners.items()):
        by_person.setdefault(key, (prac, slot, pid, -negn))
    return {(prac, slot): (pid, n) for prac, slot, pid, n in by_person.values()}


@SETTINGS
@given(people=st.lists(PERSON, min_size=1, max_size=30))
def test_representatives_match_brute_force(spark, people):
    policy = clinic_policy()
    rows = [(f"P{i:03d}", dob, sex, prac, n) for i, (dob, sex, prac, n) in enumerate(people)]
    person = spark.createDataFrame(
        [(p, prac, sex, dob) for p, dob, sex, prac, _ in rows],
        "person_id string, practice_id string, sex string, date_of_birth string",
    )
    practice = spark.createDataFrame([("0001",), ("0002",)], "practice_id string")
    enc = spark.createDataFrame(
        [(p if j % 2 else p.lower(),) for p, *_, n in rows for j in range(n)] or [(None,)], "person_id string"
    )
    reps = sel.select_representatives(person, practice, enc, policy)
    got = {(r.practice_id, r.slot): (r.person_id, r.encounters) for r in reps.collect()}
    assert got == _brute_reps(rows, policy)


EDGE_KEYS = st.sampled_from(["a", "b", "c", "d", None])


@SETTINGS
@given(
    keep=st.lists(st.sampled_from(["a", "b", "c"]), max_size=3),
    enc=st.lists(st.tuples(st.sampled_from(["e1", "e2", "e3", "e4"]), EDGE_KEYS), max_size=8),
    notes=st.lists(st.tuples(EDGE_KEYS, st.sampled_from(["e1", "E2", "e3", "e9", None])), max_size=10),
)
def test_fixed_point_matches_brute_force(spark, tmp_path_factory, keep, enc, notes):
    k = spark.createDataFrame([(x,) for x in keep], "person_id string")
    e = spark.createDataFrame(enc, "enc_id string, person_id string")
    n = spark.createDataFrame(notes, "pt_id string, encid string")
    edges = [
        sb.Edge("enc", "person_id", "keep", "person_id"),
        sb.Edge("notes", "pt_id", "keep", "person_id"),
        sb.Edge("notes", "encid", "enc", "enc_id"),
    ]
    folder = tmp_path_factory.mktemp("fp")
    counter = iter(range(10_000))

    def materialize(df, name):
        path = str(folder / f"{name}_{next(counter)}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    final, counts, _ = sb.cut_to_fixed_point({"notes": n, "enc": e}, edges, {"keep": k}, materialize)
    kept_people = {x.upper() for x in keep}
    kept_enc = [r for r in enc if r[1] is not None and r[1].upper() in kept_people]
    enc_keys = {r[0].upper() for r in kept_enc}
    kept_notes = [
        r for r in notes if r[0] is not None and r[0].upper() in kept_people and r[1] is not None and r[1].upper() in enc_keys
    ]
    assert Counter(tuple(r) for r in final["enc"].collect()) == Counter(kept_enc)
    assert Counter(tuple(r) for r in final["notes"].collect()) == Counter(kept_notes)


PIECES = st.sampled_from(["person", "_bak", "BKP", "backup", "_bkup", "_old", "_gold", "2017", "1e10", "house", "hold",
                          "ndc_reuse_statistics", "form_", "1500", "x", "_OLD "])


@SETTINGS
@given(
    tables=st.lists(
        st.tuples(st.lists(PIECES, min_size=1, max_size=3), st.sampled_from(["U", "V", "u "]), st.booleans(), st.booleans()),
        min_size=1,
        max_size=12,
    )
)
def test_backup_rule_matches_brute_force(spark, tables):
    from carveout.operators.cleanup import find_backup_tables
    from carveout.plans.clinic import CLINIC_BACKUP_RULE

    as_of = dt.datetime(2024, 1, 1, 10)
    rows, registry, expected = [], [], set()
    for i, (pieces, kind, old, registered) in enumerate(tables):
        name = "".join(pieces) + ("" if i % 2 else "  ")
        created = dt.datetime(2010, 1, 1) if old else dt.datetime(2024, 6, 1)
        rows.append(("dbo", name, kind, created))
        if registered:
            registry.append((name.upper(),))
        n = name.rstrip().lower()
        hit = any(w in n for w in ("bak", "bkp", "backup", "bkup")) or n.endswith("_old") or (
            len(n) >= 4 and n[-4:].isdigit() and n[-4:].isascii()
        )
        if hit and not n.startswith("ndc_reuse_statistics") and kind.rstrip().upper() == "U" and old and not registered:
            expected.add(("dbo", name))
    registered_names = {r[0].rstrip().lower() for r in registry}
    expected = {e for e in expected if e[1].rstrip().lower() not in registered_names}
    catalog = spark.createDataFrame(rows, "table_schema string, table_name string, object_kind string, create_date timestamp_ntz")
    reg = spark.createDataFrame(registry or [(None,)], "table_name string")
    got = {(r.table_schema, r.table_name) for r in find_backup_tables(catalog, reg, CLINIC_BACKUP_RULE, as_of).collect()}
    assert got == expected


GUIDS = st.sampled_from([
    "0A1B2C3D-4E5F-6A7B-8C9D-0E1F2A3B4C5D", "0a1b2c3d-4e5f-6a7b-8c9d-0e1f2a3b4c5d", "0A1b2C3d-4E5F-6A7B-8C9D-0E1F2A3B4C5D",
    "0A1B2C3D4E5F6A7B8C9D0E1F2A3B4C5D", "0A1B2C3D-4E5F-6A7B-8C9D-0E1F2A3B4C5", " 0A1B2C3D-4E5F-6A7B-8C9D-0E1F2A3B4C5D",
    "G0000000-0000-0000-0000-000000000000", "", None,
])


@SETTINGS
@given(values=st.lists(GUIDS, min_size=1, max_size=20))
def test_guid_counts_match_brute_force(spark, values):
    import re

    from carveout.operators.quality import guid_case_violations

    pattern = re.compile(r"^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$")
    df = spark.createDataFrame([(v,) for v in values], "person_id string")
    row = guid_case_violations({"t": df}, {"t": ["person_id"]}).collect()[0]
    present = [v for v in values if v is not None]
    lower = sum(1 for v in present if not pattern.match(v) and pattern.match(v.upper()))
    malformed = sum(1 for v in present if not pattern.match(v.upper()))
    assert (row.non_null, row.lower_case, row.malformed) == (len(present), lower, malformed)
