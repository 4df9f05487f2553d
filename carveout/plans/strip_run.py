"""The full strip run: mask, clean and cut an extract into a separate target.

Planning is lazy and cheap. Only three things are written before the tables
themselves: the representatives and the keep set (read by every mask, flag
and person pass), and each later pass's parent key set, frozen when that pass
starts. Every table is then read once, in the job that writes it.

Writing goes through a staging folder per run. A table appears under
``target/<table>`` by a rename once its write job has committed. A marker beside
the tables, written after the rename, names its files and rows; where a store
copies instead of renaming, a table without a valid marker may be partial, so a
resumed run sets it aside and writes it again. The report is written last, so a
target with a report is complete. Nothing that an earlier run left is deleted.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from carveout.functions.columns import name_norm
from carveout.functions.frames import literal_frame
from carveout.operators import cleanup as cl
from carveout.operators import masking as mk
from carveout.operators import subset as sb
from carveout.plans.extract import run_selection
from carveout.plans.mask_run import mask_tables, require_mask_targets
from carveout.policy import KeyRule, Policy, policy_to_json
from carveout.sources import fs
from carveout.sources.database import Database, list_tables, refuse_overlap, run_concurrently, table_sizes
from carveout.sources.scratch import Scratch

REPORT = "_strip_report"
RUN_MARKER = "_strip_run"
COMMITTED = "_committed"

REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("action", StringType(), False),
        StructField("rows_in", LongType(), False),
        StructField("rows_out", LongType(), False),
        StructField("columns_out", IntegerType(), False),
    ]
)


@dataclass
class TablePlan:
    """One output table: its action, its frame and the key tests it gets."""

    name: str
    action: str
    df: DataFrame
    tests: list[tuple[int, str]] = field(default_factory=list)


@dataclass
class StripPlan:
    """Every output table of a strip run, planned but not yet written."""

    db: Database
    as_of: dt.datetime
    tables: dict[str, TablePlan]
    omitted: list[str]
    keep: DataFrame
    reps: DataFrame
    policy: Policy


@dataclass
class Inventory:
    """What the column inventory says, read in one Spark job.

    Names are normalized (lower case, no trailing blanks).
    """

    described: set[str]
    tests: dict[str, list[tuple[KeyRule, str]]]
    computed: dict[str, set[str]]
    backups: set[str]


def read_inventory(db: Database, policy: Policy, as_of: dt.datetime | None = None) -> Inventory | None:
    """Described tables, key tests, computed columns and backup copies.

    The four facts are one union of small aggregations over the inventory,
    collected once; only inventory metadata reaches the driver.
    """
    if policy.catalog_table not in db:
        return None
    catalog = db[policy.catalog_table]
    none_s, none_i = F.lit(None).cast("string"), F.lit(None).cast("int")

    def fact(df: DataFrame, kind: str, column=none_s, pass_no=none_i) -> DataFrame:
        return df.select(
            F.lit(kind).alias("fact"), name_norm("table_name").alias("t"), column.alias("c"), pass_no.alias("p")
        )

    keyed = sb.classify_key_columns(catalog, policy).where(F.col("reason").isNull())
    computed = catalog.where(F.coalesce(F.col("is_computed"), F.lit(False)))
    parts = [
        fact(catalog.select("table_name").dropDuplicates(), "table"),
        fact(keyed, "key", F.col("column_name"), F.col("pass")),
        fact(computed, "computed", name_norm("column_name")),
    ]
    rule = policy.backup_rule
    if rule is not None and as_of is not None and rule.registry_table in db:
        parts.append(fact(cl.find_backup_tables(catalog, db[rule.registry_table], rule, as_of), "backup"))
    rows = reduce(DataFrame.unionByName, parts).collect()
    rules = {r.pass_no: r for r in policy.key_rules}
    inv = Inventory(set(), {}, {}, set())
    for r in rows:
        if r["fact"] == "table":
            inv.described.add(r["t"])
        elif r["fact"] == "key":
            listed = inv.tests.setdefault(r["t"], [])
            if (rules[r["p"]], r["c"]) not in listed:
                listed.append((rules[r["p"]], r["c"]))
        elif r["fact"] == "computed":
            inv.computed.setdefault(r["t"], set()).add(r["c"])
        else:
            inv.backups.add(r["t"])
    return inv


def key_tests(
    db: Database, names: list[str], policy: Policy, inventory: Inventory | None = None
) -> dict[str, list[tuple[KeyRule, str]]]:
    """The (pass, column) tests each table gets.

    Tables the inventory describes follow it; others follow their schema
    (:func:`subset.schema_key_plan`). Column names resolve to the table's own
    spelling; a column the table lacks is not tested.
    """
    inv = inventory if inventory is not None else read_inventory(db, policy)
    out = {}
    for name in names:
        df = db[name]
        cols = {c.lower(): c for c in df.columns}
        norm = name.lower().rstrip()
        if inv is not None and norm in inv.described:
            listed = inv.tests.get(norm, [])
            tests = [(rule, cols[c.lower().rstrip()]) for rule, c in listed if c.lower().rstrip() in cols]
        else:
            tests = sb.schema_key_plan(name, df, policy)
        out[name] = sorted(tests, key=lambda t: t[0].pass_no)
    return out


def subset_table_tests(
    db: Database, policy: Policy, inventory: Inventory | None = None
) -> dict[str, list[tuple[KeyRule, str]]]:
    """Key tests of the tables a strip run cuts (not emptied, purged or inventory)."""
    skip = {t.lower() for t in policy.emptied_tables} | {p.table.lower() for p in policy.purges}
    names = [n for n in db if n.lower() != policy.catalog_table.lower() and n.lower() not in skip]
    return {n: t for n, t in key_tests(db, names, policy, inventory).items() if t}


def plan_strip(db: Database, policy: Policy, as_of: dt.datetime, scratch: Scratch) -> StripPlan:
    """Build every output table's plan; writes only the selection and key sets."""
    require_mask_targets(db, policy)
    inv = read_inventory(db, policy, as_of)
    omitted = [n for n in db if inv is not None and n.lower().rstrip() in inv.backups]
    names = [n for n in db if n.lower() != policy.catalog_table.lower() and n not in omitted]

    selection = run_selection(db, policy, scratch)
    masked = mask_tables(db, policy, selection, scratch)
    state = {n: masked.table(n) if n in masked.tables else db[n] for n in names}

    emptied = {t.lower() for t in policy.emptied_tables}
    actions: dict[str, str] = {}
    for n in names:
        if n.lower() in emptied:
            state[n] = cl.empty_table(state[n])
            for seed in policy.seeds:
                if seed.table.lower() == n.lower():
                    state[n] = cl.seed_rows(state[n], seed, as_of)
            actions[n] = "emptied"
    for purge in policy.purges:
        for n in names:
            if n.lower() == purge.table.lower() and n not in actions:
                state[n] = cl.purge_rows(state[n], purge)
                actions[n] = "purged"

    tests = key_tests(db, names, policy, inv)
    cut_tables = [n for n in names if tests[n] and n not in actions]
    keep_keys = sb.parent_keys(selection.keep, "person_id")
    # Parent key sets in pass order, each over its parent as cut by the
    # earlier passes; then all are written at once and the cuts re-applied
    # against the written sets.
    lazy = _apply_passes(
        dict(state), cut_tables, tests, policy, names, lambda rule, st: _parent_keys(rule, st, keep_keys, policy)
    )
    frozen = run_concurrently(
        {
            str(no): (lambda df=df, no=no: scratch.materialize(df, f"keys_pass{no}", rebalance=True))
            for no, df in lazy["keys"].items()
            if no not in lazy["from_keep"]
        }
    )
    sets = {no: (keep_keys if no in lazy["from_keep"] else frozen[str(no)]) for no in lazy["keys"]}
    state = _apply_passes(state, cut_tables, tests, policy, names, lambda rule, st: sets[rule.pass_no])["state"]
    for n in cut_tables:
        actions[n] = "subset"

    generated = {g.lower() for g in policy.generated_columns}
    tables = {}
    for n in names:
        computed = inv.computed.get(n.lower().rstrip(), set()) if inv is not None else set()
        dropped = [c for c in state[n].columns if c.lower() in generated or c.lower().rstrip() in computed]
        out = sb.stored_columns(state[n], dropped)
        if actions.get(n) == "subset":
            # A cut keeps few rows of every input split; rebalancing lets
            # adaptive execution write them as a few well-sized files.
            out = out.hint("rebalance")
        tables[n] = TablePlan(
            n,
            actions.get(n, "unfiltered"),
            out,
            [(r.pass_no, c) for r, c in tests[n]] if n in cut_tables else [],
        )
    return StripPlan(db, as_of, tables, omitted, selection.keep, selection.reps, policy)


def _apply_passes(state: dict, cut_tables: list[str], tests: dict, policy: Policy, names: list[str], keys_for) -> dict:
    """Run the passes in order over ``state``; ``keys_for(rule, state)`` gives
    each pass's parent key set as the parent stands when the pass starts."""
    used, from_keep = {}, set()
    for rule in policy.key_rules:
        children = [(n, col) for n in cut_tables for r, col in tests[n] if r.pass_no == rule.pass_no]
        if children:
            keys = keys_for(rule, state)
            used[rule.pass_no] = keys
            if rule.parent_table.lower() == policy.keep_set_table.lower():
                from_keep.add(rule.pass_no)
            for n, col in children:
                state[n] = sb.semi_join(state[n], col, keys)
        if rule.pass_no == policy.key_rules[0].pass_no:
            for table, column in policy.cleared_columns:
                for n in names:
                    if n.lower() == table.lower():
                        state[n] = mk.null_columns(state[n], [column])
    return {"state": state, "keys": used, "from_keep": from_keep}


def _parent_keys(rule: KeyRule, state: dict, keep_keys: DataFrame, policy: Policy) -> DataFrame:
    """Parent keys as they stand when the pass starts (a lazy plan)."""
    if rule.parent_table.lower() == policy.keep_set_table.lower():
        return keep_keys
    parent = next((n for n in state if n.lower() == rule.parent_table.lower()), None)
    if parent is None:
        raise KeyError(f"parent table {rule.parent_table!r} of the {rule.name} pass is missing")
    return sb.parent_keys(state[parent], rule.parent_key)


# Execution.


def finished_tables(spark: SparkSession, target: str) -> dict[str, int]:
    """Tables already committed in ``target`` with their row counts."""
    out = {}
    for name, is_dir, _ in fs.children(spark, target):
        marker = f"{target}/{COMMITTED}/{name}"
        if is_dir and not name.startswith(("_", ".")) and fs.exists(spark, marker):
            rows, _, files = fs.read_text(spark, marker).strip().partition("\n")
            if files == _files(spark, f"{target}/{name}"):
                out[name] = int(rows)
    return out


def _files(spark: SparkSession, path: str) -> str:
    """Names and sizes of a written table's files."""
    return "\n".join(f"{name} {size}" for name, is_dir, size in sorted(fs.children(spark, path)) if not is_dir and not name.startswith("."))


def source_fingerprint(db: Database) -> str:
    """Sizes and modification times of the source tables' files."""
    if db.location is None:
        return ""
    paths = list_tables(db.spark, db.location)
    return ";".join(f"{n}={fs.fingerprint(db.spark, paths[n])}" for n in sorted(db) if n in paths)


def _check_marker(db: Database, target: str, as_of: dt.datetime, policy: Policy) -> None:
    """Record the run's time, source and policy, or check them when resuming.

    A resumed run recomputes the selection, which is only the same selection
    when all three are unchanged; otherwise it refuses.
    """
    spark = db.spark
    marker = f"{target}/{RUN_MARKER}"
    digest = hashlib.sha256(policy_to_json(policy).encode()).hexdigest()
    stamp = f"as_of={as_of.isoformat(sep=' ')}\nsource={source_fingerprint(db)}\npolicy={digest}"
    if fs.exists(spark, marker):
        found = fs.read_text(spark, marker).strip()
        if found != stamp:
            raise ValueError(
                f"target {target!r} holds a run with different inputs ({found!r}, now {stamp!r}); "
                "use a new target"
            )
    else:
        fs.write_text(spark, marker, stamp + "\n")


def _write_table(spark: SparkSession, df: DataFrame, stage: str, final: str) -> int:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(stage)
    n = int(obs.get["n"])
    target, _, name = final.rpartition("/")
    fs.mkdirs(spark, f"{target}/{COMMITTED}")
    for left in (final, f"{target}/{COMMITTED}/{name}"):  # of a run that died before it committed the table
        if fs.exists(spark, left):
            aside = f"{target}/_unfinished/{uuid.uuid4().hex[:12]}"
            fs.mkdirs(spark, aside)
            fs.rename(spark, left, f"{aside}/{name}")
    if not fs.rename(spark, stage, final):
        raise OSError(f"could not move {stage} to {final}")
    fs.write_text(spark, f"{target}/{COMMITTED}/{name}", f"{n}\n{_files(spark, final)}")
    return n


def execute_strip(
    plan: StripPlan,
    target: str,
    only: list[str] | None = None,
    write_report: bool = True,
) -> DataFrame | None:
    """Write the planned tables not yet in ``target``, then the report.

    ``only`` limits this call to some tables (the report is then not
    written unless every table is done). Returns the report read back.
    """
    db, spark = plan.db, plan.db.spark
    target = target.rstrip("/")
    if db.location is not None:
        refuse_overlap(spark, db.location, target)
    if not fs.exists(spark, target):
        fs.mkdirs(spark, target)
    _check_marker(db, target, plan.as_of, plan.policy)
    if fs.exists(spark, f"{target}/{REPORT}"):
        return spark.read.parquet(f"{target}/{REPORT}")
    done = finished_tables(spark, target)
    staging = f"{target}/_staging"
    staging_is_ours = not fs.exists(spark, staging)
    run_stage = f"{staging}/{uuid.uuid4().hex[:12]}"
    todo = [n for n in plan.tables if n not in done and (only is None or n in only)]

    def write(name: str):
        return lambda: _write_table(spark, plan.tables[name].df, f"{run_stage}/{name}", f"{target}/{name}")

    done.update(run_concurrently({n: write(n) for n in todo}))
    if fs.exists(spark, run_stage):
        fs.delete_own(spark, run_stage)
    if not write_report or any(n not in done for n in plan.tables):
        return None
    rows_in = {r["table_name"]: int(r["row_count"]) for r in table_sizes(db, list(plan.tables)).collect()}
    rows = [
        (n, tp.action, rows_in[n], done[n], len(tp.df.columns)) for n, tp in plan.tables.items()
    ]
    stage = f"{staging}/{uuid.uuid4().hex[:12]}"
    literal_frame(spark, rows, REPORT_SCHEMA).coalesce(1).write.parquet(f"{stage}/{REPORT}")
    fs.rename(spark, f"{stage}/{REPORT}", f"{target}/{REPORT}")
    # Only folders this call created are removed; leftovers of a run that
    # died stay where they are.
    fs.delete_own(spark, staging if staging_is_ours else stage)
    return spark.read.parquet(f"{target}/{REPORT}")


def strip_database(
    db: Database, policy: Policy, target: str, as_of: dt.datetime, scratch: Scratch | None = None
) -> DataFrame:
    """Mask, clean and cut ``db`` into ``target``; returns the per-table report.

    Refuses a target that equals, contains or lies inside the source. Backup
    copies are left out of the target; the keep set is never written there.
    """
    if db.location is not None:
        refuse_overlap(db.spark, db.location, target)
    if fs.exists(db.spark, f"{target.rstrip('/')}/{REPORT}"):
        _check_marker(db, target.rstrip("/"), as_of, policy)
        return db.spark.read.parquet(f"{target.rstrip('/')}/{REPORT}")
    own = scratch is None
    scratch = scratch or Scratch(db.spark)
    try:
        return execute_strip(plan_strip(db, policy, as_of, scratch), target)
    finally:
        # The report and tables read from the target, so the run's own
        # scratch folder (selection and key sets) can go.
        if own:
            scratch.cleanup()


def resume_strip_run(
    db: Database, policy: Policy, target: str, as_of: dt.datetime, scratch: Scratch | None = None
) -> DataFrame:
    """Finish a stopped strip run: committed tables are kept, the rest written.

    Runs with the same ``as_of`` produce the same tables, so the result
    equals an uninterrupted run. A target with a report is returned as it is.
    """
    return strip_database(db, policy, target, as_of, scratch)


OUTCOMES = "_outcomes"


def strip_with_outcomes(db: Database, policy: Policy, target: str, as_of: dt.datetime, scratch: Scratch) -> DataFrame:
    """A strip run that reports what became of every table, those left out included.

    Adds the written rows that carry a representative's fake identity, counted
    in the target. The report is written last; a target that has it is complete
    and only read.
    """
    spark, target = db.spark, target.rstrip("/")
    if db.location is not None:
        refuse_overlap(spark, db.location, target)
    if fs.exists(spark, f"{target}/{OUTCOMES}"):
        _check_marker(db, target, as_of, policy)
        return spark.read.parquet(f"{target}/{OUTCOMES}")
    plan = plan_strip(db, policy, as_of, scratch)
    execute_strip(plan, target, write_report=False)
    done = finished_tables(spark, target)
    names = [*plan.tables, *plan.omitted]
    rows_in = {r["table_name"]: int(r["row_count"]) for r in table_sizes(db, names).collect()}
    reps = sb.parent_keys(plan.reps, "person_id")
    counts = [
        sb.semi_join(spark.read.parquet(f"{target}/{db.stored_name(m.table)}"), m.key, reps)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(db.stored_name(m.table)).alias("t"), "n")
        for m in policy.masks
    ]
    masked = {r["t"]: int(r["n"]) for r in reduce(DataFrame.unionByName, counts).collect()}
    seeded = {s.table.lower() for s in policy.seeds}
    rows = [(n, "seeded" if n.lower() in seeded else t.action, rows_in[n], done[n], masked.get(n, 0), len(t.df.columns)) for n, t in plan.tables.items()]
    rows += [(n, "omitted", rows_in[n], 0, 0, 0) for n in plan.omitted]
    schema = StructType.fromDDL("table_name string, action string, rows_in bigint, rows_out bigint, rows_masked bigint, columns_out int")
    literal_frame(spark, rows, schema).coalesce(1).write.mode("errorifexists").parquet(f"{target}/{OUTCOMES}")
    return spark.read.parquet(f"{target}/{OUTCOMES}")


# Input checks.

VALIDATION_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("role", StringType(), False),
        StructField("present", BooleanType(), False),
        StructField("outcome", StringType(), False),
    ]
)


def required_tables(policy: Policy) -> list[tuple[str, str]]:
    """(table, role) pairs a strip run with this policy relies on."""
    pairs = [(policy.tenant_table, "parent"), (policy.root_table, "parent"), (policy.activity_table, "parent")]
    for rule in policy.key_rules:
        if rule.parent_table.lower() != policy.keep_set_table.lower():
            if (rule.parent_table, "parent") not in pairs:
                pairs.append((rule.parent_table, "parent"))
    pairs += [(m.table, "mask") for m in policy.masks]
    pairs += [(p.table, "purge") for p in policy.purges]
    pairs += [(s.table, "seed") for s in policy.seeds]
    return pairs


def _readable(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table; an empty folder or another format does not."""
    try:
        return bool(spark.read.parquet(path).columns)
    except (PySparkException, Py4JJavaError):
        return False


def validate_inputs(spark: SparkSession, location: str, policy: Policy, target: str | None = None) -> DataFrame:
    """Before any write: is every table the policy needs present?

    A missing parent or mask target is an error; any other missing table is
    skipped. A table is present if its Parquet footer can be read. A target overlapping the
    source is refused.
    """
    if target is not None:
        refuse_overlap(spark, location, target)
    needed = {table.lower() for table, _ in required_tables(policy)}
    present = {n.lower() for n, path in list_tables(spark, location).items() if n.lower() in needed and _readable(spark, path)}
    rows = []
    for table, role in required_tables(policy):
        ok = table.lower() in present
        outcome = "ok" if ok else ("error" if role in ("parent", "mask") else "skipped")
        rows.append((table, role, ok, outcome))
    return literal_frame(spark, rows, VALIDATION_SCHEMA)
