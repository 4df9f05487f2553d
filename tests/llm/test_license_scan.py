"""Licence notices: whole, edited and absent ones in small texts."""

import random

from carveout.llm.license_scan import scan_licenses
from carveout.llm.license_texts import TEMPLATES


def test_whole_and_edited_notices(spark):
    rng = random.Random(8)
    filler = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    rows, want = [], {}
    for i, (name, text) in enumerate(TEMPLATES):
        rows.append((i, f"{filler(30)}\n{text.upper()}\n{filler(30)}", "x"))
        want[i] = name
        words = text.split()
        if len(words) > 60:  # one changed word breaks five shingles
            words[len(words) // 2] = "changed"
            rows.append((100 + i, f"{filler(5)} {' '.join(words)}", "x"))
            want[100 + i] = name
            rows.append((200 + i, f"{filler(5)} {' '.join(words[: len(words) // 2])} {filler(50)}", "x"))
    rows += [(300, None, None), (301, "", "x"), (302, filler(60_000) + " All rights reserved. " + filler(10), "x"), (303, "rights reserved for all", "x")]
    want[302] = "all-rights-reserved"
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string")
    got = {r.doc_id: r.notices for r in scan_licenses(docs).collect()}
    assert len(got) == len(rows)
    for i, notices in got.items():
        names = {n.license for n in notices}
        assert want[i] in names if i in want else not (names - {"Apache-2.0"}), (i, notices)
    assert [(n.start, n.stop) for n in got[302]] == [(60_000, 60_003)]
    assert [n.start for n in got[100 + 3]] == [5]


def test_notices_at_text_ends_do_not_join(spark):
    docs = spark.createDataFrame([(1, "x All rights"), (2, "reserved. y"), (3, "All rights reserved")], "doc_id int, text string").coalesce(1)
    assert {r.doc_id: len(r.notices) for r in scan_licenses(docs).collect()} == {1: 0, 2: 0, 3: 1}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_one_place_has_one_license(spark):
    docs = spark.createDataFrame([(i, f"start {text} end") for i, (_, text) in enumerate(TEMPLATES)], "doc_id int, text string")
    got = {r.doc_id: {n.license for n in r.notices} for r in scan_licenses(docs).collect()}
    assert got == {i: {name} for i, (name, _) in enumerate(TEMPLATES)}
    assert {"GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"} <= {name for name, _ in TEMPLATES}
