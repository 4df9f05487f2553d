"""Refresh jobs: the keep set or representatives from the batch extract, then
a stream over a landing folder of new rows into the test copy.

The set a stream filters or masks with is computed once, when the stream is
first started, and written beside its checkpoint; a restart reads it back, so
every micro-batch of the stream's life uses the same set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carveout.operators import masking as mk
from carveout.operators import subset as sb
from carveout.plans.clinic import clinic_policy
from carveout.plans.extract import open_extract, run_selection
from carveout.sources import fs
from carveout.sources.database import snapshot_table
from carveout.sources.schemas import declared_schema
from carveout.sources.scratch import Scratch
from carveout.streaming.refresh import drain, mask_stream, subset_stream

SELECTION_TABLES = ("practice", "person", "patient_encounter")


def _once(spark: SparkSession, path: str, compute) -> DataFrame:
    """The frame stored at ``path``, computing and storing it on first use."""
    marker = f"{path}.stored"
    if fs.exists(spark, marker):
        return spark.read.parquet(fs.read_text(spark, marker).strip())
    # A start that died while storing leaves no marker; the next one stores anew.
    fresh = f"{path}-{uuid.uuid4().hex[:12]}"
    stored = snapshot_table(spark, compute(), fresh)
    fs.write_text(spark, marker, fresh)
    return stored


def refresh_encounters(spark: SparkSession, location: str, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Append newly landed encounters of kept persons to ``target``.

    The keep set comes from the extract at ``location`` on the first start.
    Returns the target read back (only committed files).
    """

    def keep_keys() -> DataFrame:
        db = open_extract(spark, location, SELECTION_TABLES)
        return sb.parent_keys(run_selection(db, clinic_policy(), Scratch(spark)).keep, "person_id")

    keys = _once(spark, f"{checkpoint.rstrip('/')}_keep_keys", keep_keys)
    query = subset_stream(spark, landing, declared_schema("patient_encounter"), "person_id", keys, target, checkpoint)
    drain(query)
    return spark.read.parquet(target)


def refresh_appointments(spark: SparkSession, location: str, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Append newly landed appointments, representatives masked, to ``target``."""
    policy = clinic_policy()

    def reps() -> DataFrame:
        db = open_extract(spark, location, SELECTION_TABLES)
        return run_selection(db, policy, Scratch(spark)).reps

    stored = _once(spark, f"{checkpoint.rstrip('/')}_representatives", reps)
    ids = mk.identities(stored)
    rule = next(m for m in policy.masks if m.table == "appointments")
    query = mask_stream(spark, landing, declared_schema("appointments"), ids, rule, target, checkpoint)
    drain(query)
    return spark.read.parquet(target)
