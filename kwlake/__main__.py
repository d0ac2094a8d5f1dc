"""Command line: run one job over a folder of tables.

    python -m kwlake <job> <base_dir> [--out PATH] [--show N] [--master URL]

Jobs are the functions of ``kwlake.jobs.*`` (``python -m kwlake --list``).
With ``--out`` the result is written as Parquet; otherwise the first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect

from kwlake.jobs import fetches, graph, ingest, intake, lake, logs, notifications, serving, upkeep
from kwlake.session import build_session

MODULES = (ingest, intake, fetches, serving, lake, upkeep, logs, notifications, graph)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kwlake", description="Run a keyword search-volume job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
