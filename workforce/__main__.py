"""Run one job over a folder of HR tables and print its result.

    python -m workforce <job> <data_dir> [--rows N]

``<job>`` is a function of ``workforce.plans.reports``,
``workforce.plans.jobs`` or ``workforce.plans.views`` taking
``(spark, data_dir)``, for example ``monthly_payroll_report`` or
``employee_change_merge``. Jobs that store tables write under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from workforce.plans import jobs, reports, views


def available() -> dict:
    out = {}
    for module in (reports, views, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    out[name] = fn
    return out


def main() -> None:
    jobs_by_name = available()
    parser = argparse.ArgumentParser(prog="python -m workforce", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs_by_name))
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"workforce-{args.job}").getOrCreate()
    jobs_by_name[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
