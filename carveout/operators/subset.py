"""Cutting tables down to the rows whose keys reference kept parents.

A pass keeps a child row only when its key is non-NULL and equals (ignoring
letter case) a key of the parent as the parent stood when the pass began.
Orphans and NULL keys go even in a kept person's rows, and repeated rows
survive as often as they occur: this is a left semi join, never an inner
join, so a parent key that repeats cannot duplicate a child row.

At scale the parent key sets have no size bound (a kept test patient may own
a large share of all claims), so joins are left to the planner: a written
parent's file statistics let it broadcast a small key set, and adaptive
execution splits skewed child partitions when it must shuffle.

Which tables a pass cuts is decided from the source's column inventory
(:func:`find_keyed_tables`), as the key name, its declared width, the object
kind and the exemptions say.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from carveout.functions.columns import key_norm, name_norm
from carveout.functions.frames import literal_frame
from carveout.policy import KeyRule, Policy
from carveout.sources.database import run_concurrently

PKEY = "_pkey"


def parent_keys(parent: DataFrame, key: str) -> DataFrame:
    """Normalized non-NULL keys of a parent table (repeats allowed)."""
    return parent.where(F.col(key).isNotNull()).select(key_norm(key).alias(PKEY))


def semi_join(child: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Child rows whose ``column`` matches a parent key; schema unchanged."""
    return child.join(keys, key_norm(child[column]) == keys[PKEY], "left_semi")


def cut(child: DataFrame, tests: list[tuple[str, DataFrame]]) -> DataFrame:
    """Apply several key tests to one table; a row must pass all of them."""
    for column, keys in tests:
        child = semi_join(child, column, keys)
    return child


# Column inventory rules.


def _width_ok(rule: KeyRule) -> F.Column:
    if rule.width is None:
        return F.lit(True)
    op, n = rule.width
    w = F.col("max_length")
    return w >= n if op == ">=" else w == n


def _catalog_norm(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "object_id",
        "table_schema",
        "table_name",
        "object_kind",
        "column_name",
        "max_length",
        F.coalesce(F.col("is_computed"), F.lit(False)).alias("is_computed"),
        name_norm("table_name").alias("_t"),
        name_norm("column_name").alias("_c"),
        F.upper(F.rtrim("object_kind")).alias("_kind"),
    )


def classify_key_columns(catalog: DataFrame, policy: Policy) -> DataFrame:
    """Every key-named catalog column with its pass and the outcome.

    ``reason`` is NULL when the pass cuts the column, else the first that
    applies of ``parent``, ``view``, ``exempt``, ``width`` and
    ``has_person_id``.
    """
    cat = _catalog_norm(catalog)
    parts = []
    for rule in policy.key_rules:
        cols = [c.lower() for c in rule.child_columns]
        rows = cat.where(F.col("_c").isin(cols))
        if rule.blocked_by:
            # Semi and anti joins never repeat a row, so no distinct is needed.
            blockers = cat.where(F.col("_c") == rule.blocked_by.lower()).select(F.col("object_id").alias("_bo"))
            on = rows["object_id"] == blockers["_bo"]
            rows = rows.join(blockers, on, "left_semi").withColumn("_blocked", F.lit(True)).unionByName(
                rows.join(blockers, on, "left_anti").withColumn("_blocked", F.lit(False))
            )
            blocked = F.col("_blocked")
        else:
            blocked = F.lit(False)
        exempt = [t.lower() for t in rule.exempt if t.lower() != rule.parent_table.lower()]
        reason = (
            F.when(F.col("_t") == rule.parent_table.lower(), F.lit("parent"))
            .when(~F.col("_kind").isin([k.upper() for k in rule.kinds]), F.lit("view"))
            .when(F.col("_t").isin(exempt) if exempt else F.lit(False), F.lit("exempt"))
            .when(~_width_ok(rule), F.lit("width"))
            .when(blocked, F.lit("has_person_id"))
        )
        parts.append(
            rows.select(
                F.lit(rule.pass_no).cast("int").alias("pass"),
                "table_schema",
                "table_name",
                "column_name",
                reason.alias("reason"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def find_keyed_tables(catalog: DataFrame, policy: Policy) -> DataFrame:
    """(pass, table, column) pairs that the subsetting passes cut."""
    return (
        classify_key_columns(catalog, policy)
        .where(F.col("reason").isNull())
        .select("pass", "table_name", "column_name")
        .distinct()
    )


def unfiltered_keyed_tables(catalog: DataFrame, policy: Policy) -> DataFrame:
    """Key-named columns that no pass cuts, with the reason."""
    return (
        classify_key_columns(catalog, policy)
        .where(F.col("reason").isNotNull())
        .select("pass", "table_name", "column_name", "reason")
        .distinct()
    )


def schema_key_plan(name: str, df: DataFrame, policy: Policy) -> list[tuple[KeyRule, str]]:
    """Key tests for a table the inventory does not describe.

    Declared widths are unknown, so passes with a width rule accept text and
    binary keys and skip numeric ones; exemptions and blockers still apply.
    """
    types = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for rule in policy.key_rules:
        if name.lower() == rule.parent_table.lower() or name.lower() in {t.lower() for t in rule.exempt}:
            continue
        if rule.blocked_by and rule.blocked_by.lower() in types:
            continue
        for c in rule.child_columns:
            f = types.get(c.lower())
            if f is None:
                continue
            if rule.width is not None and not isinstance(f.dataType, (StringType, BinaryType)):
                continue
            out.append((rule, f.name))
    return out


def project_stored_columns(tables: Mapping[str, DataFrame], catalog: DataFrame, policy: Policy) -> DataFrame:
    """Which columns of each table are written back.

    Row versions (by name) and computed columns (flagged in the inventory for
    that table) are dropped; identity columns and columns the inventory does
    not know are kept. Only the tables' schemas are read.
    """
    spark = catalog.sparkSession
    schema = StructType(
        [
            StructField("table_name", StringType(), False),
            StructField("column_name", StringType(), False),
            StructField("ordinal", IntegerType(), False),
        ]
    )
    listed = literal_frame(spark, [(t, c, i) for t, df in tables.items() for i, c in enumerate(df.columns)], schema)
    computed = (
        _catalog_norm(catalog)
        .where(F.col("is_computed"))
        .select("_t", "_c")
        .distinct()
        .withColumn("_computed", F.lit(True))
    )
    generated = [g.lower() for g in policy.generated_columns]
    joined = listed.join(
        computed,
        (name_norm(listed["table_name"]) == computed["_t"]) & (name_norm(listed["column_name"]) == computed["_c"]),
        "left",
    )
    kept = ~(name_norm("column_name").isin(generated) | F.col("_computed").isNotNull())
    return joined.select("table_name", "column_name", kept.alias("kept"), "ordinal")


def stored_columns(df: DataFrame, dropped: list[str]) -> DataFrame:
    """``df`` without the columns that are not written back."""
    drop = {d.lower() for d in dropped}
    return df.select(*[c for c in df.columns if c.lower() not in drop])


# Relationship reports and the fixed point.


@dataclass(frozen=True)
class Edge:
    """child.column must reference parent.parent_key."""

    child: str
    column: str
    parent: str
    parent_key: str


def referential_orphans(tables: Mapping[str, DataFrame], edges: list[Edge]) -> DataFrame:
    """Per relationship: child rows with a NULL key and with an unmatched key.

    Each relationship is one pass over the child: its rows are counted by key,
    which collapses hot keys before the shuffle, and the counts are joined to
    the distinct parent keys. The NULL group gives the rows without a key.
    """
    parts = []
    for e in edges:
        parents = parent_keys(tables[e.parent], e.parent_key).distinct().withColumn("_found", F.lit(True))
        counts = tables[e.child].groupBy(key_norm(e.column).alias("_key")).agg(F.count(F.lit(1)).alias("n"))
        joined = counts.join(parents, counts["_key"] == parents[PKEY], "left")
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
        parts.append(
            joined.agg(
                total(F.col("_key").isNull()).alias("null_rows"),
                total(F.col("_key").isNotNull() & F.col("_found").isNull()).alias("orphan_rows"),
            ).select(F.lit(e.child).alias("child_table"), F.lit(e.column).alias("child_column"), F.lit(e.parent).alias("parent_table"), "null_rows", "orphan_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def cut_round(
    tables: Mapping[str, DataFrame],
    edges: list[Edge],
    roots: Mapping[str, DataFrame],
    materialize: Callable[[DataFrame, str], DataFrame] | None = None,
    tag: str = "",
) -> dict[str, DataFrame]:
    """One round of passes: every table cut by all its edges.

    A parent cut earlier in the same round is used as cut (frozen when the
    child's pass starts), so a round over a tree of relationships reaches the
    fixed point; ``roots`` are fixed parents (such as the keep set). With
    ``materialize``, tables are written level by level: all tables whose
    parents are done are written concurrently, then their children.
    """
    out: dict[str, DataFrame] = {}
    pending = list(tables)
    while pending:
        ready = [
            n
            for n in pending
            if all(e.parent in roots or e.parent not in pending or e.parent == n for e in edges if e.child == n)
        ] or pending[:1]
        plans = {}
        for name in ready:
            tests = []
            for e in edges:
                if e.child != name:
                    continue
                parent = roots[e.parent] if e.parent in roots else out.get(e.parent, tables[e.parent])
                tests.append((e.column, parent_keys(parent, e.parent_key)))
            plans[name] = cut(tables[name], tests)
        if materialize is None:
            out.update(plans)
        else:
            out.update(run_concurrently({n: (lambda n=n: materialize(plans[n], f"{tag}{n}")) for n in ready}))
        pending = [n for n in pending if n not in ready]
    return {n: out[n] for n in tables}


def cut_to_fixed_point(
    tables: Mapping[str, DataFrame],
    edges: list[Edge],
    roots: Mapping[str, DataFrame],
    materialize: Callable[[DataFrame, str], DataFrame],
) -> tuple[dict[str, DataFrame], dict[str, int], int]:
    """Repeat :func:`cut_round` until a round removes nothing.

    Every cut table is written (``materialize``) so lineage stays short and
    counts come from the written files; only counts reach the driver. The
    result is the largest sub-multiset of every table in which each tested
    key is non-NULL and has a surviving parent, whatever the pass order.
    """
    current = dict(tables)
    counts = _counts(current)
    for round_no in itertools.count(1):  # counts only fall, so this ends
        current = cut_round(current, edges, roots, materialize, f"round{round_no}_")
        new_counts = _counts(current)
        if new_counts == counts:
            return current, new_counts, round_no
        counts = new_counts


def _counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("t"), "n") for n, df in tables.items()]
    return {r["t"]: int(r["n"]) for r in reduce(DataFrame.unionByName, parts).collect()}


def counts_frame(spark: SparkSession, counts: Mapping[str, int], column: str = "rows_out") -> DataFrame:
    """Per-table counts known on the driver as a small frame."""
    return literal_frame(spark, list(counts.items()), StructType.fromDDL(f"table_name string, {column} bigint"))


def discover_key_columns(
    tables: Mapping[str, DataFrame], catalog: DataFrame, parents: Mapping[int, tuple[str, str]], policy: Policy
) -> DataFrame:
    """Text columns that hold parent keys, with how many rows and keys match.

    ``parents`` gives each pass's parent table and key. Every table is read
    once: its text columns become rows of column and value, which are counted
    before the shuffle, so a value that fills a third of a table moves once
    per task. The counted values are then joined to the distinct parent keys.
    """
    keys = reduce(
        DataFrame.unionByName,
        [tables[t].select(F.upper(F.rtrim(F.col(k))).alias("v"), F.lit(t).alias("parent_table")).where("v is not null").distinct() for t, k in parents.values()],
    )
    counted = []
    for name, df in tables.items():
        texts = [c for c, kind in df.dtypes if kind == "string"]
        if texts:
            cells = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.upper(F.rtrim(F.col(c))).alias("v")) for c in texts])).alias("cell")
            counted.append(df.select(cells).select(F.lit(name).alias("table_name"), F.col("cell.c").alias("column_name"), F.col("cell.v").alias("v")).where("v is not null"))
    values = reduce(DataFrame.unionByName, counted).groupBy("table_name", "column_name", "v").agg(F.count("*").alias("n"))
    filled = values.groupBy("table_name", "column_name").agg(F.sum("n").alias("filled_rows"))
    matched = values.join(keys, "v").groupBy("table_name", "column_name", "parent_table").agg(F.sum("n").alias("matched_rows"), F.count("*").alias("distinct_keys"))
    own = reduce(Column.__or__, [(F.col("table_name") == t) & (F.col("column_name") == k) & (F.col("parent_table") == t) for t, k in parents.values()])
    passes = F.create_map(*[F.lit(x) for no, (t, _) in parents.items() for x in (no, t)])
    listed = classify_key_columns(catalog, policy).where(F.col("reason").isNull())
    cut = listed.select(name_norm("table_name").alias("t"), name_norm("column_name").alias("c"), passes[F.col("pass")].alias("p")).distinct().withColumn("cut", F.lit(True))
    found = matched.where(~own).join(filled, ["table_name", "column_name"])
    on = (name_norm("table_name") == F.col("t")) & (name_norm("column_name") == F.col("c")) & (F.col("parent_table") == F.col("p"))
    return found.join(cut, on, "left").select(
        "table_name", "column_name", "parent_table", "filled_rows", "matched_rows", "distinct_keys", F.coalesce("cut", F.lit(False)).alias("is_cut")
    )
