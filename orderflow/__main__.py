"""Run one job over a folder of tables and write its result as Parquet.

    python -m orderflow <job> <tables folder> <output folder> [--master local[8]]

``<job>`` is any job of ``orderflow.plans.jobs`` or ``orderflow.plans.streams``.
"""

from __future__ import annotations

import argparse
import inspect

from orderflow.plans import jobs, streams
from orderflow.session import build_session


def available() -> dict:
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def main() -> None:
    jobs_by_name = available()
    parser = argparse.ArgumentParser(prog="orderflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs_by_name))
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master)
    jobs_by_name[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
