"""Run one job from the command line.

    python -m attrition <job> <source folder> [--month M] [--months M1,M2] [--model-month P] [--show N] [--out PATH]

``--help`` lists all options; one that the job does not take is an error.

``<job>`` is any job of :mod:`attrition.plans`; ``--list`` prints them. Row and
class counts are printed as the job runs. The result is shown (``--show``) or written as Parquet (``--out``).
The Spark session comes from the environment (``spark-submit`` settings or a
local default).
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from attrition.plans import foresight, jobs, revenue


def available() -> dict:
    return {
        name: fn for module in (jobs, foresight, revenue) for name, fn in vars(module).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m attrition", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--month")
    parser.add_argument("--months", help="comma-separated yyyyMM months")
    parser.add_argument("--model-month")
    parser.add_argument("--feature-month")
    parser.add_argument("--label-month")
    parser.add_argument("--day", help="snapshot day, yyyyMMdd")
    parser.add_argument("--role-set")
    parser.add_argument("--format", choices=["csv", "parquet"], help="format of score tables")
    parser.add_argument("--skip-empty", action="store_true", help="leave a month's extract as it was if the new one is empty")
    parser.add_argument("--show", type=int, default=20, help="rows to show (0 for none)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder (an existing one is refused)")
    args = parser.parse_args(argv)
    found = available()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in found or not args.source:
        parser.error(f"unknown job {args.job!r} or missing source folder; see --list")
    fn = found[args.job]
    params = inspect.signature(fn).parameters
    months = args.months and [m.strip() for m in args.months.split(",") if m.strip()]
    given = {
        "month": args.month, "months": months, "model_month": args.model_month, "feature_month": args.feature_month,
        "label_month": args.label_month, "day": args.day, "role_set": args.role_set, "fmt": args.format,
        "skip_empty": args.skip_empty or None,
    }
    kwargs = {name: value for name, value in given.items() if value is not None}
    if unknown := sorted(set(kwargs) - set(params)):
        parser.error(f"job {args.job!r} does not take {', '.join(unknown)}; it takes {', '.join(list(params)[2:]) or 'no options'}")

    from pyspark.sql import SparkSession

    logging.basicConfig(format="%(message)s")
    logging.getLogger("attrition").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"attrition-{args.job}").getOrCreate()
    df = fn(spark, args.source, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
