"""Run one job from the command line.

    python -m shelfwise plans.sales_dashboard.revenue_monthly /data/retail --show 20
    python -m shelfwise plans.analyst.revenue_by_store /data/retail --out /data/reports/revenue_by_store

The job is given as ``<module>.<function>`` under the ``shelfwise`` package;
it is called with the session and the table folder.
"""

from __future__ import annotations

import argparse
import importlib

from shelfwise.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and function, e.g. plans.analyst.revenue_by_store")
    parser.add_argument("tables", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result as Parquet to this folder (overwriting)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]", help="Spark master when no cluster session exists")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"shelfwise.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
