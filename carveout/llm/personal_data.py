"""Personal data in texts: exact base rules, and candidates judged by boosted trees.

Base rules find e-mail addresses, IPv4 addresses, payment card numbers and
international phone numbers by pattern and check (octets, the Luhn sum, digit
counts). They take the longest run of characters that fits, so a phone number
followed by a card number is one run that fails both checks. Generators with
high recall therefore propose further spans, which may overlap. Boosted trees
score them from their format and context, and a threshold for each kind,
calibrated on candidates known to be wrong, selects those to add.

The trees and thresholds are learnt from all of the corpus's own candidates that
pass the checks, and a damaged twin of each (a changed check digit, lost digits,
a lost host). They are applied as SQL expressions, so a document never
leaves its task and no Python runs on the executors.

All patterns are linear in the text: what a repeated class matches is never
given back, and a match starts at the beginning of a run or where the previous
match ended.

Defined results: a null or empty text has no spans; a corpus with too few
candidates to learn from gets the base spans only; repeated rows get the same
spans. Extra columns are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carveout.sources.scratch import Scratch

KINDS = ("email", "ip", "card", "phone")
"""Kinds of spans, in the order in which they are listed at one position."""

_LOCAL, _HOST = "A-Za-z0-9._%+-", "A-Za-z0-9-"
BASE = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[{_HOST}]++(?:\.[{_HOST}]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

GENERATORS = (
    ("email", rf"(?<![{_LOCAL}])[{_LOCAL}]++ ?(?:\(at\)|\[at\]|(?<= )at(?= )) ?[{_HOST}]++(?: ?(?:\(dot\)|\[dot\]|(?<= )dot(?= )) ?[{_HOST}]++)++"),
    ("card", r"(?<![0-9])[0-9]{14,19}(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}(?![0-9])"),
    ("phone", r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"),
    ("phone", r"(?<![0-9+(])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
)
"""Kind and pattern of each proposal of further spans."""

CUES = r"(?i)\b(?:phone|tel|fax|call|mobile|card|visa|pay|mail|contact|reach|write)\b"

FEWEST_CANDIDATES = 20
FEATURES = ("is_card", "is_phone", "is_email", "n_digits", "luhn", "n_separators", "has_plus", "n_hosts", "glued", "cued")
CONTEXT = 24
"""Characters on either side that are looked at."""


def _located(text: Column, pattern: str, possible: Column) -> Column:
    """Every match of ``pattern`` with its place and surroundings, in code points.

    The parts between matches give the places, so the text is split only where
    there is a match.
    """
    matches = F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        stop = begin + F.length(pair["value"])
        found = F.struct(begin.alias("start"), stop.alias("stop"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT)).alias("before"), F.left(pair["next"], F.lit(CONTEXT)).alias("after"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(found)).alias("spans"))

    pairs = F.arrays_zip(matches.alias("value"), F.slice(between, 1, F.size(between) - 1).alias("gap"), F.slice(between, 2, F.size(between)).alias("next"))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, step, lambda s: s["spans"])).otherwise(F.expr(f"cast(array() as array<{_SPAN}>)"))


_SPAN = "struct<start:int,stop:int,value:string,before:string,after:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0))
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(digits, lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    """The check that a base match has to pass."""
    size = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3) & (F.right(part, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return size.between(14, 19) & _luhn(value)
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def _passing(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: _passes(kind, s["value"]))


def _features(kind: str, span: Column) -> dict[str, Column]:
    value = span["value"]
    glued = F.right(span["before"], F.lit(1)).rlike("[A-Za-z0-9]") | F.left(span["after"], F.lit(1)).rlike("[A-Za-z0-9]")
    flags = {"is_card": F.lit(kind == "card"), "is_phone": F.lit(kind == "phone"), "is_email": F.lit(kind == "email"), "luhn": _luhn(value), "has_plus": value.startswith("+"), "glued": glued, "cued": F.concat(span["before"], F.lit(" "), span["after"]).rlike(CUES)}
    counts = {"n_digits": F.length(_digits(value)), "n_separators": F.length(F.regexp_replace(value, "[0-9A-Za-z+]", "")), "n_hosts": F.size(F.regexp_extract_all(value, F.lit("dot"), F.lit(0)))}
    return {name: (flags | counts)[name].cast("double") for name in FEATURES}


def _candidates(texts: DataFrame) -> DataFrame:
    """``texts`` with the spans of every generator, ``proposed_0`` and so on."""
    has_digit = F.col("text").rlike("[0-9]")
    possible = {"email": F.contains("text", F.lit("dot")) & F.contains("text", F.lit("at")), "card": has_digit, "phone": has_digit}
    return texts.select("*", *[_located(F.col("text"), pattern, possible[kind]).alias(f"proposed_{i}") for i, (kind, pattern) in enumerate(GENERATORS)])


def _training_rows(texts: DataFrame) -> DataFrame:
    """Features and labels of all candidates that pass their check, and of a damaged twin of each, with their number.

    Features take few values, so equal examples are counted before they move.
    """
    damage = {
        "card": lambda v: F.concat(F.left(v, F.length(v) - 1), ((F.right(v, F.lit(1)).cast("int") + 1) % 10).cast("string")),
        "phone": lambda v: F.left(v, F.length(v) - 5),
        "email": lambda v: F.regexp_replace(v, "dot.*", ""),
    }

    def examples(kind: str, spans: Column) -> Column:
        example = lambda label, s: F.struct(F.lit(kind).alias("kind"), F.lit(label).alias("label"), *[c.alias(n) for n, c in _features(kind, s).items()])
        both = lambda s: F.array(example(1.0, s), example(0.0, s.withField("value", damage[kind](s["value"]))))
        return F.flatten(F.transform(_passing(kind, spans), both))

    every = F.concat(*[examples(kind, F.col(f"proposed_{i}")) for i, (kind, _) in enumerate(GENERATORS)])
    rows = _candidates(texts).select(F.explode(every).alias("row")).select("row.*")
    return rows.groupBy("kind", "label", *FEATURES).agg(F.count(F.lit(1)).alias("examples"))


def _tree(node) -> tuple | float:
    """A fitted tree as (feature, threshold, left, right) or a leaf's value."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return FEATURES[split.featureIndex()], float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def _value(tree: tuple | float, features: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    name, threshold, left, right = tree
    return F.when(features[name] <= threshold, _value(left, features)).otherwise(_value(right, features))


def _margin(trees: list[tuple[float, tuple | float]], features: Column) -> Column:
    """The boosted sum, positive for likely personal data."""
    return reduce(Column.__add__, [F.lit(weight) * _value(tree, features) for weight, tree in trees])


def train(texts: DataFrame, scratch: Scratch) -> tuple[list, dict[str, float]] | None:
    """Weighted trees and each kind's threshold, or None without enough candidates."""
    rows = scratch.materialize(_training_rows(texts), "candidates").coalesce(4)
    if (rows.agg(F.sum("examples")).first()[0] or 0) < FEWEST_CANDIDATES:
        return None
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=5, maxDepth=3, stepSize=0.5, seed=1, weightCol="examples").fit(assembled)
    trees = [(float(w), _tree(tree._call_java("rootNode"))) for w, tree in zip(model.treeWeights, model.trees)]
    wrong = rows.where("label = 0").select("kind", "examples", _margin(trees, F.struct(*FEATURES)).alias("margin"))
    of_kind = Window.partitionBy("kind")
    ranked = wrong.select("kind", "margin", F.sum("examples").over(of_kind.orderBy("margin")).alias("up_to"), F.sum("examples").over(of_kind).alias("total"))
    limits = ranked.where(F.col("up_to") >= 0.995 * F.col("total")).groupBy("kind").agg(F.min("margin").alias("limit")).collect()
    return trees, {r.kind: max(0.0, r.limit) for r in limits}


def find_personal_data(docs: DataFrame, scratch: Scratch, key: str = "doc_id") -> DataFrame:
    """``key``, ``base`` and ``spans`` for every row: arrays of kind, start and stop in code points.

    ``base`` has the spans of the base rules; ``spans`` has those and the added ones.
    """
    texts = docs.select(docs[key].alias("id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    model = train(texts, scratch)
    has_digit = F.col("text").rlike("[0-9]")
    possible = {"email": F.contains("text", F.lit("@")), "ip": has_digit, "card": has_digit, "phone": F.contains("text", F.lit("+"))}
    found = _candidates(texts) if model else texts
    found = found.select("*", *[_located(F.col("text"), BASE[kind], possible[kind]).alias(f"base_{kind}") for kind in KINDS])
    base = [_named(kind, _passing(kind, F.col(f"base_{kind}"))) for kind in KINDS]
    found = found.withColumn("base", _ordered(F.concat(*base)))
    if not model:
        return found.select(F.col("id").alias(key), "base", F.col("base").alias("spans"))
    trees, limits = model
    added = [_accepted(kind, F.col(f"proposed_{i}"), trees, limits.get(kind, 0.0)) for i, (kind, _) in enumerate(GENERATORS)]
    found = found.select("id", "base", F.concat(*added).alias("added"))
    apart = lambda s: ~F.exists("base", lambda b: (b["kind"] == s["kind"]) & (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    inside = lambda s, o: (o["kind"] == s["kind"]) & (o["start"] <= s["start"]) & (s["stop"] <= o["stop"]) & (o["stop"] - o["start"] > s["stop"] - s["start"])
    widest = F.filter("added", lambda s: apart(s) & ~F.exists("added", lambda o: inside(s, o)))
    return found.select(F.col("id").alias(key), "base", _ordered(F.concat("base", widest)).alias("spans"))


def _named(kind: str, spans: Column) -> Column:
    """Spans as their start, the kind's rank and name, and their stop, which is also their order."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), s["stop"].alias("stop")))


def _ordered(spans: Column) -> Column:
    return F.array_sort(F.array_distinct(spans))


def _accepted(kind: str, spans: Column, trees: list, limit: float) -> Column:
    """The candidates whose margin exceeds their kind's threshold."""
    judged = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), *[c.alias(n) for n, c in _features(kind, s).items()]))
    return _named(kind, F.filter(judged, lambda f: _margin(trees, f) > limit))


def personal_data_report(spark: SparkSession, location: str) -> DataFrame:
    """Counts and places of personal data in every document under ``location``."""
    found = find_personal_data(spark.read.parquet(f"{location}/documents.parquet"), Scratch(spark))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
