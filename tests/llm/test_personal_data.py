"""Personal data: base spans against Python patterns, and the spans that the trees add.

All names, numbers and addresses are made up for the tests.
"""

import random
import re

from carveout.llm.personal_data import find_personal_data
from carveout.sources.scratch import Scratch

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def brute(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), rank, kind, m.end()))
    return [(kind, a, b) for a, _, kind, b in sorted(out)]


def card(rng):
    digits = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def corpus():
    rng = random.Random(6)
    pieces = ["x@y.z", "a.b@c-d.e.f@g.h", "@", "a@b", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "000255.0.0.1", "+1", "+", "é", "😀", " ", "-", "12", "555-1234", "+49 (30) 1234-5678", "--", ".", "word", "\n"]
    rows = []
    for i in range(300):
        parts = [rng.choice([*pieces, card(rng), " ".join(re.findall("....", card(rng)))]) for _ in range(rng.randrange(12))]
        rows.append((i, rng.choice(["", " "]).join(parts)))
    rows += [(900, None), (901, ""), (902, "a" * 200_000 + "@"), (903, "1 " * 60_000), (904, "x " * 40_000 + "q@r.s"), (905, "9" * 100_000)]
    return rows


def test_base_spans_equal_python_patterns(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(docs, Scratch(spark)).collect()}
    for i, text in rows:
        base = [(s.kind, s.start, s.stop) for s in got[i].base]
        assert base == brute(text), (i, text[:200])
        assert set(base) <= {(s.kind, s.start, s.stop) for s in got[i].spans}


def test_trees_add_numbers_that_stand_together(spark):
    rng = random.Random(7)
    phone = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [(i, f"call {phone()} or pay with {card(rng)}, thanks") for i in range(60)]
    one, other = phone(), card(rng)
    wrong = other[:-1] + str((int(other[-1]) + 1) % 10)
    rows += [(100, f"see {one} {other} here"), (101, f"see {one} {wrong} here"), (102, "no data, just 1234 5678")]
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id int, text string"), Scratch(spark)).collect()}
    after = 4 + len(one)
    assert got[100] == [("phone", 4, after), ("card", after + 1, after + 17)]
    assert got[101] == [("phone", 4, after)] and got[102] == []


def test_trees_learn_from_candidates_in_every_document(spark):
    rng = random.Random(8)
    texts = {i * 25_000: f"call +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} or pay with {card(rng)}, thanks" for i in range(7)}
    texts[199_999] = f"see +1 (212) 555-0123 {card(rng)} here"
    rare = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs = spark.range(200_000).withColumnRenamed("id", "doc_id").join(rare, "doc_id", "left")
    got = find_personal_data(docs, Scratch(spark)).where("doc_id = 199999").first()
    assert not got.base and [s.kind for s in got.spans] == ["phone", "card"]


def test_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string"), Scratch(spark)).count() == 0
