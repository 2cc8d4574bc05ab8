"""Run one job by name: ``python -m concourse JOB PATH [--output DIR] [--show N]``.

JOB is any job of ``concourse.plans.reads``, ``concourse.plans.maintenance`` or
``concourse.streaming.jobs`` (``--list`` prints them). PATH is the folder of the
airport tables. The result is written as Parquet to ``--output`` when given,
otherwise its first rows are printed. Under ``spark-submit`` the launcher's master
and settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from concourse.plans import maintenance, reads
from concourse.session import build_session
from concourse.streaming import jobs as streams


def available_jobs() -> dict:
    """Public job functions taking (spark, path, ...), by name."""
    found = {}
    for module in (reads, maintenance, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "path"]:
                found[name] = fn
    return found


def job_settings(job, pairs: list[str]) -> dict:
    """Keyword arguments for ``job`` from NAME=VALUE texts, typed as its defaults are."""
    params = inspect.signature(job).parameters
    settings = {}
    for pair in pairs:
        name, given, value = pair.partition("=")
        if not given or name not in list(params)[2:]:
            raise ValueError(f"{pair!r} sets nothing; this job has {', '.join(list(params)[2:]) or 'no settings'}")
        default = params[name].default
        if isinstance(default, bool):
            settings[name] = value.lower() == "true"
        elif isinstance(default, int):
            settings[name] = int(value)
        elif name in ("ids", "keys"):
            numbers = bool(default) and isinstance(default[0], int)
            settings[name] = [int(part) if numbers else part for part in value.split(",")]
        else:
            settings[name] = value
    return settings


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m concourse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("path", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--with", dest="settings", action="append", default=[], metavar="NAME=VALUE",
                        help="a setting of the job, such as as_of=2026-07-01, k=5 or out_dir=PATH; "
                             "values of lists such as keys and ids are joined by commas")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.path:
        parser.error(f"unknown job {args.job!r} or missing path; use --list")
    try:
        settings = job_settings(jobs[args.job], args.settings)
    except ValueError as wrong:
        parser.error(str(wrong))
    spark = build_session(f"concourse-{args.job}")
    result = jobs[args.job](spark, args.path, **settings)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
