"""Properties of masking and subsetting on generated inputs, and plan shape.

Generated keys and names are made up for the test.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carveout.operators import masking as mk
from carveout.operators import subset as sb
from carveout.plans import mask_jobs, select_jobs, subset_jobs
from carveout.plans.clinic import CLINIC_MASKS

KEYS = st.sampled_from(["A1", "a1", "B2", "C3", "c3", "Z9", None])
ROWS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.text("xyz ", max_size=4))), max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _reps(spark):
    return spark.createDataFrame(
        [("A1", "TesttA", "NewbornMale", "111220001", "111 Test Street", "2220001", "M"),
         ("C3", "TesttC", "InfantMale", "111220003", "333 Test Street", "2220003", "M")],
        "person_id string, last_name string, first_name string, ssn string, address1 string, phone string, sex string",
    )


@SETTINGS
@given(rows=ROWS)
def test_mask_keeps_schema_rows_and_unmatched(spark, rows):
    df = spark.createDataFrame(rows, "person_id string, last_name string")
    rule = next(m for m in CLINIC_MASKS if m.table == "doc_queue_final")
    rule = type(rule)(rule.table, (("last_name", rule.assignments[0][1]),))
    out = mk.mask_table(df, mk.identities(_reps(spark)), rule)
    assert out.schema == df.schema
    got = Counter(tuple(r) for r in out.collect())
    expected = Counter(
        (k, {"A1": "TesttA", "C3": "TesttC"}.get(k.upper(), v) if k is not None else v) for k, v in rows
    )
    assert got == expected


@SETTINGS
@given(child=ROWS, parent=st.lists(KEYS, max_size=6), parts=st.integers(1, 5))
def test_cut_is_a_sub_multiset_with_live_parents(spark, child, parent, parts):
    c = spark.createDataFrame(child, "k string, v string").repartition(parts)
    p = spark.createDataFrame([(k,) for k in parent], "k string")
    out = Counter(tuple(r) for r in sb.semi_join(c, "k", sb.parent_keys(p, "k")).collect())
    live = {k.upper() for k in parent if k is not None}
    assert out == Counter(r for r in child if r[0] is not None and r[0].upper() in live)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001):
    for job in (
        select_jobs.select_representatives,
        select_jobs.top_k_per_cohort,
        select_jobs.cohort_coverage,
        mask_jobs.mask_person,
        subset_jobs.subset_trans_detail,
        subset_jobs.referential_orphans,
    ):
        plan = _plan(job(spark, sf001))
        for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_mask_join_is_broadcast(spark, sf001):
    df = mask_jobs.mask_claims(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in _plan(df)


def test_scans_read_only_needed_columns(spark, sf001):
    df = select_jobs.count_activity(spark, sf001)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<person_id:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = select_jobs.select_representatives(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = select_jobs.select_representatives(spark, sf001)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.where(F.col("person_id").isNull()).count() == 0


def test_shuffle_paths_give_the_same_results(spark, sf001):
    # With broadcasting off, every semi join and mask join must shuffle and
    # still produce the same rows.
    from carveout.plans import store_jobs

    with_broadcast = sorted(tuple(r) for r in store_jobs.strip_database(spark, sf001).collect())
    masked_a = sorted(tuple(r) for r in mask_jobs.mask_claims(spark, sf001).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        without = sorted(tuple(r) for r in store_jobs.strip_database(spark, sf001).collect())
        cut = subset_jobs.subset_trans_detail(spark, sf001)
        cut.write.format("noop").mode("overwrite").save()
        assert "SortMergeJoin" in _plan(cut)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert with_broadcast == without
    assert masked_a == sorted(tuple(r) for r in mask_jobs.mask_claims(spark, sf001).collect())


def test_mask_consistency_finds_damaged_rows(spark, sf001):
    from carveout.plans.clinic import clinic_policy
    from carveout.plans.extract import open_extract, run_selection
    from carveout.sources.scratch import Scratch

    policy = clinic_policy()
    db = open_extract(spark, sf001, ("practice", "person", "patient_encounter", "claims"))
    s = run_selection(db, policy, Scratch(spark))
    rule = next(m for m in policy.masks if m.table == "claims")
    ids = mk.identities(s.reps)
    marked = mk.mask_with_marker(db["claims"], ids, rule)
    hurt = [marked.where(F.col(mk.MATCHED) == hit).agg(F.min("claim_id")).first()[0] for hit in (True, False)]
    damaged = marked.drop(mk.MATCHED).withColumn("patient_last_name", F.when(F.col("claim_id").isin(hurt), None).otherwise(F.col("patient_last_name")))
    row = mk.mask_consistency(db["claims"], damaged, ids, rule, "claim_id", "claims").first()
    assert row.rows_wrong == 2 and row.rows_masked == marked.where(mk.MATCHED).count()


def test_hot_key_semi_join_is_split_and_exact(spark, tmp_path):
    # One made-up key holds a third of the child rows. With broadcasting off
    # and small skew thresholds, adaptive execution must split its partition.
    n = 30000
    child = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 4000).cast("string"))).alias("k"),
        F.col("id").alias("v"),
    )
    parent = spark.range(0, 4000, 2).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("k"))
    parent = parent.unionByName(spark.createDataFrame([("hot",)], "k string"))
    child.write.parquet(str(tmp_path / "child"))
    parent.write.parquet(str(tmp_path / "parent"))
    c, p = spark.read.parquet(str(tmp_path / "child")), spark.read.parquet(str(tmp_path / "parent"))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        out = sb.semi_join(c, "k", sb.parent_keys(p, "k"))
        rows = out.collect()
        plan = _plan(out)
    finally:
        for k in conf:
            spark.conf.unset(k)
    assert "SortMergeJoin(skew=true)" in plan
    expected = sum(1 for i in range(n) if i % 3 == 0 or (i % 4000) % 2 == 0)
    assert len(rows) == expected
