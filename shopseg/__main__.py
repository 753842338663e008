"""Command line: run one job over a folder of input tables and write its result.

    python -m shopseg list
    python -m shopseg run customer_labels_no_noise --input /data/retail --output /data/out/labels
    python -m shopseg run segment_customers_saved_vectors --input /data/retail --output /data/out/dashboard

The job's stage tables go under the folder named by ``spark.checkpoint.dir``; the
result is written as Parquet to ``--output``, which must not exist yet, or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopseg.plans import jobs
from shopseg.streaming import jobs as streaming_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopseg", description="Shopper segmentation jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding the input tables as Parquet")
    run.add_argument("--output", help="new folder to write the result to (Parquet); shown when absent")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.command == "list":
        for name, fn in sorted(known.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see 'python -m shopseg list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shopseg-{args.job}").getOrCreate()
    result = known[args.job](spark, args.input)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
