"""Command line: run a strip, a mask-only run, a preview or an input check.

    spark-submit -m carveout strip    --source SRC --target DST [--as-of 2024-01-01T10:00:00]
    spark-submit -m carveout mask     --source SRC --target DST
    spark-submit -m carveout everyone --source SRC --target DST
    spark-submit -m carveout estimate --source SRC [--fraction 0.1]
    spark-submit -m carveout validate --source SRC [--target DST]

Every command takes ``--policy FILE`` with a policy as JSON; the default is
the clinic preset. ``--free-text`` also masks the representatives' values inside
the preset's notes, messages and event texts.

``everyone`` writes persons, appointments and claims under invented identities;
the secret key comes from the environment variable CARVEOUT_SECRET.

(or ``python -m carveout ...`` with PySpark installed). Intermediate results
go under ``spark.checkpoint.dir``, which must be set for the session.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from pyspark.sql import SparkSession

from carveout.operators import estimate as est
from carveout.operators import subset as sb
from carveout.plans.clinic import clinic_policy
from carveout.policy import policy_from_json
from carveout.plans.extract import open_extract, run_selection
from carveout.plans.mask_everyone import mask_everyone
from carveout.plans.mask_run import mask_database
from carveout.plans.strip_run import strip_database, subset_table_tests, validate_inputs
from carveout.sources import fs
from carveout.sources.scratch import Scratch


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one command."""
    parser = argparse.ArgumentParser(prog="carveout", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("strip", "mask", "everyone", "estimate", "validate"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder of Parquet tables, one per name")
        p.add_argument("--tables", help="comma-separated tables to read; default: all in the folder")
        p.add_argument("--policy", help="policy as JSON (see policy_to_json); default: the clinic preset")
        if name in ("strip", "mask", "everyone"):
            p.add_argument("--target", required=True, help="separate folder for the output")
        if name in ("strip", "mask"):
            p.add_argument("--free-text", action="store_true", help="also mask notes, messages and event texts")
        if name == "validate":
            p.add_argument("--target", help="intended output folder, checked for overlap")
        if name == "strip":
            p.add_argument("--as-of", default=None, help="run time, ISO format; defaults to now")
        if name == "estimate":
            p.add_argument("--fraction", type=float, default=0.1)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"carveout-{args.command}").getOrCreate()
    policy = policy_from_json(fs.read_text(spark, args.policy)) if args.policy else clinic_policy(getattr(args, "free_text", False))
    if args.command == "validate":
        validate_inputs(spark, args.source, policy, args.target).show(truncate=False)
        return
    if args.command == "everyone":
        mask_everyone(open_extract(spark, args.source, ("person", "appointments", "claims")), args.target, os.environ["CARVEOUT_SECRET"])
        return
    tables = args.tables.split(",") if args.tables else None
    db = open_extract(spark, args.source, tables)
    if tables:  # the caller leaves the other tables out on purpose
        policy = policy.restricted_to(set(db))
    if args.command == "strip":
        as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else dt.datetime.now().replace(microsecond=0)
        strip_database(db, policy, args.target, as_of).show(truncate=False)
    elif args.command == "mask":
        mask_database(db, policy, args.target).show(truncate=False)
    else:
        tests = subset_table_tests(db, policy)
        keep = run_selection(db, policy, Scratch(spark)).keep
        est.estimate_kept_rows(
            {n: db[n] for n in tests},
            tests,
            sb.parent_keys(keep, "person_id"),
            policy,
            fraction=args.fraction,
            exact=(policy.root_table,),
        ).show(truncate=False)


if __name__ == "__main__":
    main()
