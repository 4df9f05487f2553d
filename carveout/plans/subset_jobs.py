"""Subsetting jobs over an extract folder.

The keep set is computed and written once per job; every person-keyed table
is then one semi join against it, and the claim, encounter and transaction
passes are semi joins against their parents as cut by the person pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.operators import subset as sb
from carveout.plans.clinic import clinic_policy
from carveout.plans.extract import open_extract, run_selection
from carveout.plans.strip_run import key_tests
from carveout.sources.database import run_concurrently, table_sizes
from carveout.sources.scratch import Scratch

SELECTION_TABLES = ("practice", "person", "patient_encounter")
PERSON_KEYED = ("person", "patient_encounter", "appointments", "claims", "transactions", "sig_events", "chart_notes")

# Key relationships of the clinic extract: child.column -> parent.key.
CLINIC_EDGES = [
    sb.Edge("patient_encounter", "person_id", "person", "person_id"),
    sb.Edge("appointments", "person_id", "person", "person_id"),
    sb.Edge("claims", "person_id", "person", "person_id"),
    sb.Edge("transactions", "person_id", "person", "person_id"),
    sb.Edge("chart_notes", "pt_id", "person", "person_id"),
    sb.Edge("appointments", "enc_id", "patient_encounter", "enc_id"),
    sb.Edge("claims", "enc_id", "patient_encounter", "enc_id"),
    sb.Edge("transactions", "enc_id", "patient_encounter", "enc_id"),
    sb.Edge("chart_notes", "encid", "patient_encounter", "enc_id"),
    sb.Edge("trans_detail", "claim_id", "claims", "claim_id"),
    sb.Edge("trans_detail", "trans_id", "transactions", "trans_id"),
]

# The passes a strip run applies, as edges: the person pass against the keep
# set, then claims, encounters and transactions against their cut parents.
STRIP_EDGES = [
    sb.Edge("person", "person_id", "keep_set", "person_id"),
    sb.Edge("patient_encounter", "person_id", "keep_set", "person_id"),
    sb.Edge("appointments", "person_id", "keep_set", "person_id"),
    sb.Edge("claims", "person_id", "keep_set", "person_id"),
    sb.Edge("transactions", "person_id", "keep_set", "person_id"),
    sb.Edge("sig_events", "person_id", "keep_set", "person_id"),
    sb.Edge("chart_notes", "pt_id", "keep_set", "person_id"),
    sb.Edge("chart_notes", "encid", "patient_encounter", "enc_id"),
    sb.Edge("trans_detail", "claim_id", "claims", "claim_id"),
    sb.Edge("trans_detail", "trans_id", "transactions", "trans_id"),
]


def _keep(spark: SparkSession, location: str, tables: tuple[str, ...]):
    policy = clinic_policy()
    db = open_extract(spark, location, tuple(dict.fromkeys(SELECTION_TABLES + tables)))
    scratch = Scratch(spark)
    keys = sb.parent_keys(run_selection(db, policy, scratch).keep, "person_id")
    return db, policy, keys, scratch


def _by_person(spark: SparkSession, location: str, table: str) -> DataFrame:
    db, _, keys, _ = _keep(spark, location, (table,))
    return sb.semi_join(db[table], "person_id", keys)


def subset_encounters(spark: SparkSession, location: str) -> DataFrame:
    """Encounters of kept persons."""
    return _by_person(spark, location, "patient_encounter")


def subset_appointments(spark: SparkSession, location: str) -> DataFrame:
    """Appointments (unmasked) of kept persons."""
    return _by_person(spark, location, "appointments")


def subset_claims(spark: SparkSession, location: str) -> DataFrame:
    """Claims (unmasked) of kept persons."""
    return _by_person(spark, location, "claims")


def subset_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Transactions of kept persons."""
    return _by_person(spark, location, "transactions")


def subset_by_person(spark: SparkSession, location: str) -> DataFrame:
    """Person pass over every person-keyed table; rows before and after.

    Which column of each table is tested comes from the column inventory.
    Survivors are written to the run's scratch folder for later passes, and
    both counts for all tables run as one job each.
    """
    db, policy, keys, scratch = _keep(spark, location, PERSON_KEYED + ("catalog_columns",))
    tests = key_tests(db, list(PERSON_KEYED), policy)
    first = policy.key_rules[0].pass_no
    cols = {n: [c for r, c in tests[n] if r.pass_no == first] for n in PERSON_KEYED}
    key_cols = {n: ",".join(c) for n, c in cols.items()}
    kept = run_concurrently(
        {
            n: (
                lambda n=n: scratch.materialize(
                    sb.cut(db[n], [(c, keys) for c in cols[n]]), f"person_pass_{n}", rebalance=True
                )
            )
            for n in PERSON_KEYED
        }
    )
    rows_in = table_sizes(db, list(PERSON_KEYED)).select("table_name", F.col("row_count").alias("rows_in"))
    out_parts = [
        df.agg(F.count(F.lit(1)).alias("rows_out")).select(
            F.lit(n).alias("table_name"), F.lit(key_cols[n]).alias("key_column"), "rows_out"
        )
        for n, df in kept.items()
    ]
    rows_out = reduce(DataFrame.unionByName, out_parts)
    return rows_out.join(rows_in, "table_name").select("table_name", "key_column", "rows_in", "rows_out")


def _cut_parent(spark: SparkSession, location: str, parent: str, child: str):
    db, _, keys, _ = _keep(spark, location, (parent, child))
    return db, sb.semi_join(db[parent], "person_id", keys)


def cascade_claims(spark: SparkSession, location: str) -> DataFrame:
    """Transaction detail rows whose claim survived the person pass."""
    db, claims = _cut_parent(spark, location, "claims", "trans_detail")
    return sb.semi_join(db["trans_detail"], "claim_id", sb.parent_keys(claims, "claim_id"))


def cascade_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Transaction detail rows whose transaction survived the person pass."""
    db, trans = _cut_parent(spark, location, "transactions", "trans_detail")
    return sb.semi_join(db["trans_detail"], "trans_id", sb.parent_keys(trans, "trans_id"))


def subset_trans_detail(spark: SparkSession, location: str) -> DataFrame:
    """Transaction detail cut by both the claim and the transaction pass."""
    db, _, keys, _ = _keep(spark, location, ("claims", "transactions", "trans_detail"))
    claims = sb.semi_join(db["claims"], "person_id", keys)
    trans = sb.semi_join(db["transactions"], "person_id", keys)
    return sb.cut(
        db["trans_detail"],
        [("claim_id", sb.parent_keys(claims, "claim_id")), ("trans_id", sb.parent_keys(trans, "trans_id"))],
    )


def cascade_encounters(spark: SparkSession, location: str) -> DataFrame:
    """Chart notes whose encounter survived the person pass.

    The encounter pass cuts tables without a person key by any of the
    encounter key spellings; in the extract that is chart_notes by encid.
    The person pass (pt_id) is not applied here.
    """
    db, enc = _cut_parent(spark, location, "patient_encounter", "chart_notes")
    return sb.semi_join(db["chart_notes"], "encid", sb.parent_keys(enc, "enc_id"))


def subset_chart_notes(spark: SparkSession, location: str) -> DataFrame:
    """Chart notes cut by the person pass (pt_id) and the encounter pass (encid)."""
    db, _, keys, _ = _keep(spark, location, ("chart_notes",))
    enc = sb.semi_join(db["patient_encounter"], "person_id", keys)
    return sb.cut(db["chart_notes"], [("pt_id", keys), ("encid", sb.parent_keys(enc, "enc_id"))])


def referential_orphans(spark: SparkSession, location: str) -> DataFrame:
    """NULL and dangling keys per relationship of the extract."""
    names = ("person", "patient_encounter", "appointments", "claims", "transactions", "trans_detail", "chart_notes")
    db = open_extract(spark, location, names)
    return sb.referential_orphans({n: db[n] for n in names}, CLINIC_EDGES)


def cascade_to_fixed_point(spark: SparkSession, location: str) -> DataFrame:
    """Repeat the four passes until a round removes nothing; rows kept per table."""
    tables = (
        "person",
        "patient_encounter",
        "appointments",
        "claims",
        "transactions",
        "sig_events",
        "chart_notes",
        "trans_detail",
    )
    db, _, keys, scratch = _keep(spark, location, tables)
    keep = keys.select(F.col(sb.PKEY).alias("person_id"))
    final, counts, _ = sb.cut_to_fixed_point(
        {n: db[n] for n in tables},
        STRIP_EDGES,
        {"keep_set": keep},
        lambda df, name: scratch.materialize(df, name, rebalance=True),
    )
    return sb.counts_frame(spark, counts)
