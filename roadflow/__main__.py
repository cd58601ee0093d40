"""Run one job or report from the command line.

    python -m roadflow list
    python -m roadflow <job> <data_dir> [--out PATH] [--show N]

``<job>`` is the name of a function in ``roadflow.plans`` taking
``(spark, data_dir)``. With ``--out`` the result is written as Parquet to
PATH; otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import roadflow.plans


def jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(roadflow.plans.__path__):
        mod = importlib.import_module(f"roadflow.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or not fn.__doc__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        for name, fn in sorted(table.items()):
            print(f"{name:32s} {' '.join(fn.__doc__.split())[:90]}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error("give a job name from 'list' and a data folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"roadflow-{args.job}").getOrCreate()
    df = table[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
