"""A copy in which every patient has an invented identity, the same in all tables.

The usual masks cover representatives only, so the copy still shows everyone
else. This run leaves no patient's name, address, phone or social security
number in the tables that it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.operators import masking as mk
from carveout.operators import pseudonyms as ps
from carveout.plans.extract import open_extract
from carveout.policy import ADDRESS, FIRST, LAST, SSN, Field, MaskRule
from carveout.sources.database import Database, refuse_overlap, run_concurrently
from carveout.sources.scratch import Scratch

HOME, DAY, ALT = (Field(c) for c in ps.PHONES)

EVERYONE_MASKS = (
    MaskRule("person", (
        ("last_name", (LAST,)), ("first_name", (FIRST,)), ("ssn", (SSN,)), ("address_line_1", (ADDRESS,)),
        ("home_phone", (HOME,)), ("day_phone", (DAY,)), ("alt_phone", (ALT,)), ("email_address", ("Test@Test.Com",)),
    )),
    MaskRule("appointments", (
        ("last_name", (LAST,)), ("first_name", (FIRST,)), ("description", (LAST, ", ", FIRST)), ("address_line_1", (ADDRESS,)),
        ("work_phone", (DAY,)), ("home_phone", (HOME,)),
    )),
    MaskRule("claims", (
        ("patient_last_name", (LAST,)), ("patient_first_name", (FIRST,)), ("patient_address_line_1", (ADDRESS,)), ("patient_phone", (HOME,)),
        ("resp_party_last_name", ("Bloggs",)), ("resp_party_first_name", ("Joseph",)), ("resp_party_address_line_1", ("12345 HighTest St",)),
    )),
)

TRIAL_SECRET = "for trials on invented patients only"


def masked_for_everyone(table: DataFrame, ids: DataFrame, rule: MaskRule) -> DataFrame:
    """``table`` with each row's person under their new identity.

    Rows that name somebody the person table does not have lose these columns.
    """
    columns = [c for c, _ in rule.assignments]
    masked = mk.mask_with_marker(table.withColumn("_named", F.coalesce(rule.key, columns[0]).isNotNull()), ids, rule)
    unknown = ~F.col(mk.MATCHED) & F.col("_named")
    return masked.select(*[F.when(~unknown, F.col(c)).alias(c) if c.lower() in columns else F.col(c) for c in table.columns])


def mask_everyone(db: Database, target: str, secret: str) -> Database:
    """Write person, appointments and claims under invented identities to ``target``.

    The table that leads from persons to identities is removed at the end;
    :func:`pseudonyms.find_persons` leads back with the secret and the source.
    """
    spark, scratch, target = db.spark, Scratch(db.spark), target.rstrip("/")
    if db.location is not None:
        refuse_overlap(spark, db.location, target)
    try:
        key = EVERYONE_MASKS[0].key
        ids = ps.invented_identities(db["person"], ps.number_persons(db["person"], key, scratch), key, secret)
        # One identity for each key, also where a person's row repeats.
        ids = scratch.materialize(ids.groupBy("_mk").agg(*[F.min(c).alias(c) for c in ids.columns[1:]]), "identities")
        write = lambda rule: lambda: masked_for_everyone(db[rule.table], ids, rule).write.mode("errorifexists").parquet(f"{target}/{rule.table}")
        run_concurrently({rule.table: write(rule) for rule in EVERYONE_MASKS if rule.table in db})
    finally:
        scratch.cleanup()
    return Database(spark, {r.table: spark.read.parquet(f"{target}/{r.table}") for r in EVERYONE_MASKS if r.table in db}, target)


def mask_all_patients(spark: SparkSession, location: str, secret: str = TRIAL_SECRET) -> DataFrame:
    """The person table of a copy in which every patient has an invented identity."""
    db = open_extract(spark, location, ("person", "appointments", "claims"))
    return mask_everyone(db, Scratch(spark).table_path("everyone"), secret)["person"]
