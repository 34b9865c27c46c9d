"""Run one job from the command line and write its result as Parquet.

    python -m swapyard browse_cards /data/market /data/out/browse_cards
    python -m swapyard --list

The Spark session comes from the environment (``spark-submit`` settings or defaults); on a
cluster set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from swapyard.plans import monthly, privacy, reads, streams, writes

_MODULES = (reads, writes, monthly, privacy, streams)


def jobs() -> dict:
    """Every job ``job(spark, base)`` by name."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not callable(fn) or name.startswith("_") or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = inspect.signature(fn).parameters.values()
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="swapyard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--run", help="folder that a write or stream job keeps its tables and progress in")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available or not args.base or not args.output:
        parser.error("give a known job, a base folder and an output folder")
    from pyspark.sql import SparkSession

    job = available[args.job]
    if args.run and "run" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps nothing in a run folder")
    spark = SparkSession.builder.appName(f"swapyard-{args.job}").getOrCreate()
    job(spark, args.base, **({"run": args.run} if args.run else {})).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
