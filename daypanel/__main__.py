"""Command line: run one job over a table folder.

    spark-submit --py-files daypanel.zip -m daypanel refresh_all_dashboards \\
        --tables hdfs:///data/tables --as-of 2024-01-15

    python -m daypanel orders_daily_backfill --tables /data/tables \\
        --from 2024-01-01 --to 2024-01-31 --output /data/out/orders_daily

Each daily dashboard is one command (``inventory_dashboard_refresh``,
``orders_dashboard_refresh``, ``support_dashboard_refresh``,
``customer_dashboard_refresh``) or all three at once
(``refresh_all_dashboards``).  Any other job of ``daypanel.jobs`` runs the
same way.  A job's result is written as Parquet to ``--output`` or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from daypanel import jobs
from daypanel.session import configure


# Helpers of ``daypanel.jobs`` that return something other than a result frame.
_NOT_JOBS = {"loaded_tables", "snapshot_store", "stored_tables"}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and name not in _NOT_JOBS
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daypanel", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--as-of", dest="as_of", help="reporting day, yyyy-MM-dd")
    parser.add_argument("--from", dest="from_date", help="first day of a range")
    parser.add_argument("--to", dest="to_date", help="last day of a range")
    parser.add_argument("--store", dest="store_dir", help="snapshot store folder")
    parser.add_argument("--since", help="take orders that arrived after this UTC time")
    parser.add_argument("--until", help="take orders that arrived up to this UTC time")
    parser.add_argument("--load", dest="load_dir", help="folder of the source tables stored by day")
    parser.add_argument("--dashboard", help="inventory, orders or customers, for refresh_from_load")
    parser.add_argument("--output", help="write the result here as Parquet")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"daypanel {args.job}")).getOrCreate()
    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    kwargs = {
        k: v
        for k, v in vars(args).items()
        if k in accepted and k not in ("tables",) and v is not None
    }
    result = fn(spark, args.tables, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
