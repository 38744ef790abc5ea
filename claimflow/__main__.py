"""Run one job or report from the command line.

    python -m claimflow refresh_claims s3://bucket/extracts --param target=s3://bucket/claims
    python -m claimflow claims_by_provider s3://bucket/extracts --show 20
    python -m claimflow --list

Every public function of ``claimflow.jobs.*`` and ``claimflow.streaming.*``
that takes ``(spark, location, ...)`` is a job; ``--param name=value``
passes its keyword arguments (lists with commas between).  Without ``--show``
the job runs to completion and the row count of its result is printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable

PACKAGES = ("claimflow.jobs", "claimflow.streaming")
# Modules of shared helpers, not jobs.
HELPER_MODULES = ("claimflow.jobs.common", "claimflow.streaming.sources")
HELPERS = ("materialised_header",)


def discover_jobs() -> dict[str, Callable]:
    """Every public (spark, location, ...) function of the job and streaming modules, by name."""
    jobs: dict[str, Callable] = {}
    for package_name in PACKAGES:
        package = importlib.import_module(package_name)
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package_name}.{info.name}")
            if module.__name__ in HELPER_MODULES:
                continue
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("_") or fn.__module__ != module.__name__ or name in HELPERS:
                    continue
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "location"]:
                    jobs[name] = fn
    return jobs


def convert(job: Callable, name: str, text: str):
    """The value of parameter ``name``, in the type that ``job`` declares for it.

    Settings that a job passes on undeclared (such as the forest's) are numbers.
    """
    declared = inspect.signature(job).parameters.get(name)
    kind = str(declared.annotation).split(" ")[0] if declared else "int"
    if kind == "bool":
        return text.lower() in ("true", "yes", "1")
    if kind.startswith("Sequence"):
        return text.split(",")
    return {"int": int, "float": float}.get(kind, str)(text)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print its result or row count."""
    parser = argparse.ArgumentParser(prog="claimflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job or report name")
    parser.add_argument("location", nargs="?", help="folder holding <table>.parquet per source")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=0, metavar="ROWS")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = discover_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.location:
        parser.error(f"unknown job {args.job!r} or missing location")
    params = dict(p.split("=", 1) for p in args.param)
    from claimflow.session import build_session

    # Jobs report rows and load times as information.
    logging.basicConfig(format="%(message)s")
    logging.getLogger("claimflow").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.location, **{k: convert(jobs[args.job], k, v) for k, v in params.items()})
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
