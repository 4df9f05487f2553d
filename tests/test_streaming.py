"""Streaming refresh: landed files are filtered or masked exactly once, also
across a stop and restart. Keys and names are made up for the test."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.types import StructType

from carveout.operators import masking as mk
from carveout.operators import subset as sb
from carveout.plans.clinic import CLINIC_MASKS
from carveout.streaming.refresh import drain, mask_stream, subset_stream

DDL = "enc_id string, person_id string, n int"
BATCHES = [
    [("E1", "A", 1), ("E2", "b", 2), ("E3", None, 3)],
    [("E4", "a", 4), ("E4", "a", 4), ("E8", "C", 8)],
    [("E5", "a", 5), ("E6", "Z", 6)],
    [("E7", "B", 7)],
]


def _land(spark, folder, i):
    spark.createDataFrame(BATCHES[i], DDL).coalesce(1).write.parquet(str(folder / f"slice{i}"))
    part = next(p for p in (folder / f"slice{i}").iterdir() if p.suffix == ".parquet")
    part.rename(folder / "landing" / f"arrival-{i}.parquet")


def test_subset_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    schema = StructType.fromDDL(DDL)
    keys = sb.parent_keys(spark.createDataFrame([("a",), ("B",)], "person_id string"), "person_id")
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "checkpoint")
    for i in (0, 1):
        _land(spark, tmp_path, i)
    drain(subset_stream(spark, str(tmp_path / "landing"), schema, "person_id", keys, target, checkpoint))
    first = Counter(tuple(r) for r in spark.read.parquet(target).collect())
    assert first == Counter([("E1", "A", 1), ("E2", "b", 2), ("E4", "a", 4), ("E4", "a", 4)])
    for i in (2, 3):
        _land(spark, tmp_path, i)
    drain(subset_stream(spark, str(tmp_path / "landing"), schema, "person_id", keys, target, checkpoint))
    drain(subset_stream(spark, str(tmp_path / "landing"), schema, "person_id", keys, target, checkpoint))
    got = Counter(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == first + Counter([("E5", "a", 5), ("E7", "B", 7)])


def test_mask_stream_emits_every_row_once(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    schema = StructType.fromDDL("enc_id string, person_id string, last_name string, first_name string")
    rows = [("E1", "A", "Real", "Name"), ("E2", "C", "Other", "Person"), ("E3", None, None, None)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "slice"))
    part = next(p for p in (tmp_path / "slice").iterdir() if p.suffix == ".parquet")
    part.rename(tmp_path / "landing" / "arrival-0.parquet")
    reps = spark.createDataFrame(
        [("a", "TesttA", "NewbornMale", "111220001", "111 Test Street", "2220001", "M")],
        "person_id string, last_name string, first_name string, ssn string, address1 string, phone string, sex string",
    )
    rule = next(m for m in CLINIC_MASKS if m.table == "doc_queue_final")
    target = str(tmp_path / "target")
    query = mask_stream(
        spark, str(tmp_path / "landing"), schema, mk.identities(reps), rule, target, str(tmp_path / "checkpoint")
    )
    drain(query)
    got = sorted((tuple(r) for r in spark.read.parquet(target).collect()), key=str)
    assert got == sorted(
        [("E1", "A", "TesttA", "NewbornMale"), ("E2", "C", "Other", "Person"), ("E3", None, None, None)], key=str
    )
