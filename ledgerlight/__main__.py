"""Run one job from the command line and write its result.

    python -m ledgerlight attribution_batch /data/tables --out /data/out/attributed
    python -m ledgerlight latest_transactions /data/tables --show 5

The job name is any function of ``ledgerlight.plans.batch`` or
``ledgerlight.plans.streams`` taking ``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlight.plans import batch, streams


def find_job(name: str):
    for module in (batch, streams):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlight", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. attribution_batch")
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"ledgerlight-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
