"""Command line: list the named jobs, or run one and write its result as Parquet.

    python -m kestrel list
    python -m kestrel run item_similarity /data/tables /data/out/item_similarity

Spark settings come from the usual places (spark-defaults.conf, ``spark-submit --conf``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

import kestrel.plans


def jobs() -> dict[str, Callable]:
    """Every public ``job(spark, root)`` function of the ``kestrel.plans`` modules."""
    found: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(kestrel.plans.__path__):
        module = importlib.import_module(f"kestrel.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names with their first docstring line")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("out", help="output folder (must not exist)")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m kestrel list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"kestrel-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
