"""A copy of limited size that still fills as many practice and age-sex slots as fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carveout.operators import budget as bg
from carveout.operators import selection as sel
from carveout.operators import subset as sb
from carveout.plans.clinic import clinic_policy
from carveout.plans.extract import open_extract
from carveout.plans.subset_jobs import STRIP_EDGES
from carveout.policy import Policy
from carveout.sources.database import Database, refuse_overlap, table_sizes
from carveout.sources.scratch import Scratch

# Person key of every table that counts towards the limit.
OWNERS = {
    "person": "person_id",
    "patient_encounter": "person_id",
    "appointments": "person_id",
    "claims": "person_id",
    "transactions": "person_id",
    "chart_notes": "pt_id",
}
THROUGH = [sb.Edge("trans_detail", "trans_id", "transactions", "trans_id")]
BUDGET_TABLES = (*OWNERS, *(e.child for e in THROUGH))

SHARE = 20
"""The copy gets one row in so many."""


def choose_within_budget(db: Database, policy: Policy, budget: int, scratch: Scratch) -> DataFrame:
    """Persons to keep, with the practice, slot and rank they are kept for and the rows they bring.

    First comes every slot's most active person, then every slot's second, and
    so on; among persons of one rank those with the fewest rows.
    """
    scored = sel.scored_candidates(db[policy.root_table], db[policy.tenant_table], db[policy.activity_table], policy)
    candidates = bg.ranked_candidates(scored, bg.person_costs(db, OWNERS, THROUGH), scratch)
    return bg.fit_budget(candidates, ("rank", "row_cost", "practice_id", "slot"), "row_cost", budget, scratch)


def write_within_budget(db: Database, policy: Policy, target: str, scratch: Scratch, budget: int | None = None) -> DataFrame:
    """Cut the counted tables to the chosen persons, write them to ``target`` and return the choice.

    ``budget`` is the most rows that the copy may have; the default is a
    twentieth of the source. The passes are those of a strip run, which only
    remove rows, so the copy stays within the sum of the persons' rows. Values
    are copied as they are: mask the copy before it leaves a safe place.
    """
    if db.location is not None:
        refuse_overlap(db.spark, db.location, target)
    if budget is None:
        budget = sum(int(r["row_count"]) for r in table_sizes(db, list(BUDGET_TABLES)).collect()) // SHARE
    chosen = scratch.materialize(choose_within_budget(db, policy, budget, scratch), "chosen")
    edges = [e for e in STRIP_EDGES if e.child in BUDGET_TABLES]

    def write(df: DataFrame, name: str) -> DataFrame:
        path = f"{target.rstrip('/')}/{name}"
        df.hint("rebalance").write.mode("errorifexists").parquet(path)
        return db.spark.read.parquet(path)

    sb.cut_round({n: db[n] for n in BUDGET_TABLES}, edges, {"keep_set": chosen}, write)
    return chosen.select("person_id", "practice_id", "slot", "rank", "row_cost")


def strip_to_budget(spark: SparkSession, location: str) -> DataFrame:
    """The persons of a copy that has at most a twentieth of the extract's rows."""
    scratch = Scratch(spark)
    db = open_extract(spark, location, ("practice", *BUDGET_TABLES))
    return write_within_budget(db, clinic_policy(), scratch.table_path("small_copy"), scratch)
