"""Run one job from the command line.

    python -m ledgerwarden JOB TABLES [name=value ...] [--out FOLDER] [--show N]

JOB is a function of ``ledgerwarden.jobs`` (``run_retention``,
``revenue_report``, ``integrity_report``, ...), TABLES the folder holding the
tables, and each ``name=value`` one of the job's parameters (for example
``as_of=2026-07-01`` or ``start=2025-01 end=2025-03``). The result is shown,
or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import typing

from ledgerwarden import jobs
from ledgerwarden.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _typed(job, params: dict[str, str]) -> dict[str, object]:
    """The parameters of a job in the types its signature declares."""
    types = typing.get_type_hints(job)
    readers = {int: int, float: float, bool: lambda text: text.lower() in ("true", "yes", "1")}
    return {name: readers.get(types.get(name), str)(text) for name, text in params.items()}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerwarden", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables")
    parser.add_argument("params", nargs="*", help="name=value parameters of the job")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=50, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    args = parser.parse_args(argv)
    params = dict(item.split("=", 1) for item in args.params)
    spark = build_session(args.master)
    job = getattr(jobs, args.job)
    result = job(spark, args.tables, **_typed(job, params))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
