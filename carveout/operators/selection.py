"""Choosing the representatives and the keep set.

Each listed practice gets, per age-and-sex slot, the person with the most
activity rows. Plan shape, chosen for very large inputs:

* Slot fitting is a projection: every person row gets the array of slots it
  fits (zero, one or two), so there is no range join and no cross join.
* Activity is counted with a grouped count on the normalized key; the partial
  (map-side) aggregation collapses a hot person before the shuffle.
* The winner per slot is a ``min`` over a struct ``(-count, key)``, which is
  distributive: no task ever holds a whole slot's candidates.
* Only the representatives (at most one per practice and slot) and the
  pinned test records reach the keep set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carveout.functions.columns import code_norm, key_norm, strict_yyyymmdd
from carveout.policy import Policy

KEEP_SET_COLUMNS = ("person_id", "last_name", "first_name", "ssn", "address1", "phone", "sex", "encounters")
IDENTITY_FIELDS = ("last_name", "first_name", "ssn", "address1", "phone", "sex")


def listed_persons(person: DataFrame, practice: DataFrame, policy: Policy) -> DataFrame:
    """Persons whose practice is listed in the tenant table (retired ones too)."""
    listed = practice.select(code_norm(policy.tenant_key).alias("_pk")).where(F.col("_pk").isNotNull())
    return person.join(listed, code_norm(person[policy.tenant_key]) == listed["_pk"], "left_semi")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def slots_sql(policy: Policy, dob: str, sexn: str) -> str:
    """Array of the slots that a parsed birth date and a normalized sex fit, as SQL over two column names.

    Built as text so that the driver makes one call to the JVM instead of one
    per literal and comparison; the plan is the same.
    """
    cases = []
    for c in policy.cohorts:
        cond = [f"{sexn} = {_sql_text(c.sex)}"]
        if c.born_after is not None:
            cond.append(f"{dob} > DATE '{c.born_after.isoformat()}'")
        if c.born_from is not None:
            cond.append(f"{dob} >= DATE '{c.born_from.isoformat()}'")
        if c.born_to is not None:
            cond.append(f"{dob} <= DATE '{c.born_to.isoformat()}'")
        cases.append(f"CASE WHEN {' AND '.join(cond)} THEN {int(c.slot)} END")
    return f"array_compact(array({', '.join(cases)}))"


def _fitting(person: DataFrame, practice: DataFrame, policy: Policy) -> DataFrame:
    # The date is parsed and the sex normalized once per row; the slot tests
    # then compare plain values.
    p = listed_persons(person, practice, policy).select(
        F.col(policy.root_key).alias("person_id"),
        F.col(policy.tenant_key).alias("practice_id"),
        code_norm(policy.tenant_key).alias("_pk"),
        key_norm(policy.root_key).alias("_k"),
        strict_yyyymmdd(policy.birth_date).alias("_dob"),
        F.upper(code_norm(policy.sex)).alias("_sx"),
    )
    # Rows fitting no slot keep an empty array; an explode drops them (and
    # the optimizer then filters them out before any join).
    return p.select("person_id", "practice_id", "_pk", "_k", F.expr(slots_sql(policy, "_dob", "_sx")).alias("_slots"))


def filter_cohort(person: DataFrame, practice: DataFrame, policy: Policy, practice_id: str, slot: int) -> DataFrame:
    """Persons of one listed practice who fit one slot, with or without activity."""
    slots = F.expr(slots_sql(policy, "_dob", "_sx"))
    return (
        listed_persons(person, practice, policy)
        .where(code_norm(policy.tenant_key) == F.lit(practice_id.rstrip()))
        .withColumns({"_dob": strict_yyyymmdd(policy.birth_date), "_sx": F.upper(code_norm(policy.sex))})
        .where(F.array_contains(slots, slot))
        .select(policy.root_key, policy.tenant_key, policy.birth_date, policy.sex)
    )


def assign_cohorts(person: DataFrame, practice: DataFrame, policy: Policy) -> DataFrame:
    """Every (person, slot) a person of a listed practice fits."""
    return _fitting(person, practice, policy).select(
        "person_id", "practice_id", F.explode("_slots").alias("slot")
    )


def activity_counts(activity: DataFrame, policy: Policy) -> DataFrame:
    """Activity rows per normalized person key; repeated rows count each time."""
    key = F.col(policy.activity_key)
    return activity.where(key.isNotNull()).groupBy(key_norm(key).alias("_k")).agg(F.count(F.lit(1)).alias("encounters"))


def count_activity(person: DataFrame, practice: DataFrame, activity: DataFrame, policy: Policy) -> DataFrame:
    """Activity count per candidate person; candidates with none have no row."""
    counts = activity_counts(activity, policy)
    fitting = _fitting(person, practice, policy).where(F.size("_slots") > 0)
    return fitting.join(counts, "_k").select("person_id", "encounters")


def scored_candidates(person: DataFrame, practice: DataFrame, activity: DataFrame, policy: Policy) -> DataFrame:
    """(practice, slot, person, count) for every candidate with activity.

    ``practice_id`` is the person's practice without trailing blanks, the
    value it matched in the tenant table. Where the root table names no
    practice, each practice's candidates come from the activity there.
    """
    if policy.tenant_key.lower() not in {c.lower() for c in person.columns}:
        return scored_by_visits(person, practice, activity, policy)
    counts = activity_counts(activity, policy)
    return (
        _fitting(person, practice, policy)
        .join(counts, "_k")
        .select(
            F.col("_pk").alias("practice_id"),
            F.explode("_slots").alias("slot"),
            "person_id",
            "_k",
            "encounters",
        )
    )


def top_per_cohort(scored: DataFrame) -> DataFrame:
    """The most active candidate per practice and slot; ties go to the lowest key.

    A person may still hold two slots here.
    """
    best = F.min(F.struct((-F.col("encounters")).alias("neg"), F.col("_k"), F.col("person_id"))).alias("best")
    return scored.groupBy("practice_id", "slot").agg(best).select(
        "practice_id",
        "slot",
        F.col("best.person_id").alias("person_id"),
        F.col("best._k").alias("_k"),
        (-F.col("best.neg")).alias("encounters"),
    )


def enforce_unique_key(top: DataFrame) -> DataFrame:
    """One slot per person: the lowest practice, then the lowest slot.

    The slots a person loses stay empty; nobody is promoted into them.
    """
    first = F.min(F.struct("practice_id", "slot", "person_id", "encounters")).alias("first")
    return top.groupBy("_k").agg(first).select(
        F.col("first.practice_id").alias("practice_id"),
        F.col("first.slot").alias("slot"),
        F.col("first.person_id").alias("person_id"),
        "_k",
        F.col("first.encounters").alias("encounters"),
    )


def identity_of_slot(policy: Policy, field: str, slot: str = "slot") -> Column:
    """A slot's fake identity field, looked up in a literal map of the policy.

    The identities are constants of the policy, so they are attached by a
    projection: no join and no exchange.
    """
    pairs = ", ".join(f"{int(c.slot)}, {_sql_text(getattr(c, field))}" for c in policy.cohorts)
    return F.expr(f"map({pairs})[{slot}]")


def assign_pseudonyms(winners: DataFrame, policy: Policy) -> DataFrame:
    """Attach each winner's slot identity: fake name, SSN, address, phone, sex."""
    return winners.select(
        "practice_id",
        "slot",
        "person_id",
        *[identity_of_slot(policy, f).alias(f) for f in IDENTITY_FIELDS],
        "encounters",
    )


def select_representatives(
    person: DataFrame, practice: DataFrame, activity: DataFrame, policy: Policy
) -> DataFrame:
    """Representatives with their fake identities, one per filled practice slot."""
    scored = scored_candidates(person, practice, activity, policy)
    return assign_pseudonyms(enforce_unique_key(top_per_cohort(scored)), policy)


def match_test_records(person: DataFrame, policy: Policy) -> DataFrame:
    """Existing test records: the pin column starts with the prefix, any case."""
    c = F.col(policy.pin_column)
    return person.where(F.lower(c).startswith(policy.pin_prefix.lower())).select(
        policy.root_key, policy.pin_column, policy.given_name
    )


def _pinned_extra(reps: DataFrame, pinned: DataFrame, policy: Policy) -> DataFrame:
    """Pinned records that are not representatives, shaped like keep-set rows."""
    rep_keys = reps.select(key_norm("person_id").alias("_rk"))
    return (
        pinned.where(F.col(policy.root_key).isNotNull())
        .join(rep_keys, key_norm(pinned[policy.root_key]) == rep_keys["_rk"], "left_anti")
        .select(
            F.col(policy.root_key).alias("person_id"),
            F.col(policy.pin_column).alias("last_name"),
            F.col(policy.given_name).alias("first_name"),
            F.lit("").alias("ssn"),
            F.lit("").alias("address1"),
            F.lit("").alias("phone"),
            F.lit("").alias("sex"),
            F.lit(0).cast("bigint").alias("encounters"),
        )
    )


def build_keep_set(reps: DataFrame, pinned: DataFrame, policy: Policy) -> DataFrame:
    """Representatives plus the pinned records that are not representatives.

    Pinned records keep their own names, get empty identity fields and a
    count of 0. Keys compare ignoring case; a NULL key is never pinned.
    """
    return reps.select(*KEEP_SET_COLUMNS).unionByName(_pinned_extra(reps, pinned, policy))


def selection_table(reps: DataFrame, pinned: DataFrame, policy: Policy) -> DataFrame:
    """Representatives and pinned records in one table.

    Representatives keep their practice and slot; pinned records that are not
    representatives have NULL there. Selecting the rows with a slot gives the
    representatives, dropping the two columns gives the keep set, so a run
    writes both with one job.
    """
    extra = _pinned_extra(reps, pinned, policy)
    return reps.select("practice_id", "slot", *KEEP_SET_COLUMNS).unionByName(
        extra.select(
            F.lit(None).cast("string").alias("practice_id"), F.lit(None).cast("int").alias("slot"), *KEEP_SET_COLUMNS
        )
    )


# Reports on the selection.


def slot_grid(practice: DataFrame, policy: Policy) -> DataFrame:
    """Every listed practice with every slot number (no join: an explode)."""
    slots = F.array(*[F.lit(c.slot) for c in policy.cohorts])
    return practice.select(
        F.col(policy.tenant_key).alias("practice_id"),
        code_norm(policy.tenant_key).alias("_pk"),
        F.explode(slots).alias("slot"),
    )


def cohort_coverage(person: DataFrame, practice: DataFrame, activity: DataFrame, policy: Policy) -> DataFrame:
    """Per practice and slot: fitting persons, active ones and their activity rows."""
    counts = activity_counts(activity, policy)
    per_slot = (
        _fitting(person, practice, policy)
        .join(counts, "_k", "left")
        .select("_pk", F.explode("_slots").alias("slot"), "encounters")
        .groupBy("_pk", "slot")
        .agg(
            F.count(F.lit(1)).alias("fitting"),
            F.count("encounters").alias("active"),
            F.sum("encounters").alias("encounters"),
        )
    )
    return (
        slot_grid(practice, policy)
        .join(per_slot, ["_pk", "slot"], "left")
        .select(
            "practice_id",
            "slot",
            F.coalesce("fitting", F.lit(0)).cast("bigint").alias("fitting"),
            F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
            F.coalesce("encounters", F.lit(0)).cast("bigint").alias("encounters"),
        )
    )


def unfilled_slots(
    coverage: DataFrame, top: DataFrame, reps: DataFrame, practice: DataFrame, policy: Policy
) -> DataFrame:
    """Listed practice slots without a representative, and why.

    ``taken``: the slot had a winner who kept a lower slot instead;
    ``no_activity``: people fit but none has activity; else ``no_candidate``.
    """
    grid = slot_grid(practice, policy)
    filled = reps.select(code_norm("practice_id").alias("_pk"), "slot")
    had_winner = top.select(code_norm("practice_id").alias("_pk"), "slot", F.lit(True).alias("_won"))
    cov = coverage.select(code_norm("practice_id").alias("_pk"), "slot", "fitting")
    reason = (
        F.when(F.col("_won"), F.lit("taken"))
        .when(F.col("fitting") > 0, F.lit("no_activity"))
        .otherwise(F.lit("no_candidate"))
    )
    return (
        grid.join(filled, ["_pk", "slot"], "left_anti")
        .join(had_winner, ["_pk", "slot"], "left")
        .join(cov, ["_pk", "slot"], "left")
        .select("practice_id", "slot", reason.alias("reason"))
    )


def slot_tie_audit(scored: DataFrame) -> DataFrame:
    """Slots whose winner was decided by the tie-break.

    Two distributive aggregations: per (slot, count) the number of holders
    and the lowest key, then per slot the highest count.
    """
    per_count = scored.groupBy("practice_id", "slot", "encounters").agg(
        F.count(F.lit(1)).alias("tied"), F.min(F.struct("_k", "person_id")).alias("low")
    )
    top = per_count.groupBy("practice_id", "slot").agg(
        F.max(F.struct("encounters", "tied", "low")).alias("t")
    )
    return top.where(F.col("t.tied") >= 2).select(
        "practice_id",
        "slot",
        F.col("t.encounters").alias("encounters"),
        F.col("t.tied").alias("tied"),
        F.col("t.low.person_id").alias("person_id"),
    )


def top_k_per_cohort(scored: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most active candidates per practice and slot, ranked from 1.

    ``row_number() <= k`` plans as a window group limit, which keeps only
    ``k`` rows per slot in each task before the shuffle.
    """
    w = Window.partitionBy("practice_id", "slot").orderBy(F.desc("encounters"), "_k", "person_id")
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("practice_id", "slot", F.col("rank").cast("int").alias("rank"), "person_id", "encounters")
    )


def scored_by_visits(person: DataFrame, practice: DataFrame, activity: DataFrame, policy: Policy) -> DataFrame:
    """Candidates of the practices where they have activity, for persons without a practice of their own.

    A person is a candidate of every listed practice with activity rows for
    them, which alone count there. Counting by person and practice comes first,
    so a hot person moves one row per practice and task.
    """
    counts = (
        activity.where(F.col(policy.activity_key).isNotNull())
        .groupBy(key_norm(policy.activity_key).alias("_k"), code_norm(policy.tenant_key).alias("_pk"))
        .agg(F.count(F.lit(1)).alias("encounters"))
    )
    listed = practice.select(F.col(policy.tenant_key).alias("practice_id"), code_norm(policy.tenant_key).alias("_pk")).dropDuplicates(["_pk"])
    people = person.select(
        F.col(policy.root_key).alias("person_id"),
        key_norm(policy.root_key).alias("_k"),
        strict_yyyymmdd(policy.birth_date).alias("_dob"),
        F.upper(code_norm(policy.sex)).alias("_sx"),
    )
    slots = people.select("person_id", "_k", F.explode(F.expr(slots_sql(policy, "_dob", "_sx"))).alias("slot"))
    return slots.join(counts.join(listed, "_pk"), "_k").select("practice_id", "slot", "person_id", "_k", "encounters")
