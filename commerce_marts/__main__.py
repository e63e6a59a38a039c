"""Command line: build the models, run the data assertions or report freshness.

    python -m commerce_marts build     --data /data/shop [--as-of 2025-01-31]
    python -m commerce_marts test      --data /data/shop
    python -m commerce_marts freshness --data /data/shop [--now 2025-02-01T06:00:00]

Outputs go under ``spark.checkpoint.dir`` (set it to a shared folder on a
cluster); each command prints its report.
"""

from __future__ import annotations

import argparse
import datetime as dt

from commerce_marts.config import DATASET_CONFIG
from commerce_marts.operators import quality
from commerce_marts.plans import build, quality as quality_plans
from commerce_marts.plans.assertions import FRESHNESS_RULES
from commerce_marts.plans.context import Models, warehouse
from commerce_marts.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="commerce_marts", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["build", "test", "freshness"])
    parser.add_argument("--data", required=True, help="folder with one Parquet dataset per raw table")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=DATASET_CONFIG.as_of, help="run date")
    parser.add_argument("--now", type=dt.datetime.fromisoformat, default=None, help="freshness reference time")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "build":
        models = Models(spark, args.data, cfg=DATASET_CONFIG.with_as_of(args.as_of))
        for name, materialization, rows in build.build_all(models, warehouse(spark, args.data)):
            print(f"{name:28s} {materialization:6s} {rows}")
        return 0
    if args.command == "test":
        report = quality_plans.test_all(spark, args.data)
        report.orderBy("table_name", "column_name", "test_name").show(200, truncate=False)
        return 1 if report.where("status = 'fail'").count() else 0
    now = args.now or dt.datetime.now().replace(microsecond=0)
    raw = quality_plans.raw_tables(spark, args.data)
    report = quality.freshness(raw, FRESHNESS_RULES, now)
    report.show(truncate=False)
    return 1 if report.where("status = 'error'").count() else 0


if __name__ == "__main__":
    raise SystemExit(main())
