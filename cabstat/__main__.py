"""Run one job over a tables folder and print its result.

    python -m cabstat <job> <tables_dir> [--out DIR] [--show N] [--explain]

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings (master, ``spark.checkpoint.dir``, memory) apply unchanged.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cabstat import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main() -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m cabstat")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="output folder for jobs that write")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of rows")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"cabstat-{args.job}").getOrCreate()
    job = known[args.job]
    if args.out and "out_dir" in inspect.signature(job).parameters:
        df = job(spark, args.tables_dir, out_dir=args.out)
    else:
        df = job(spark, args.tables_dir)
    if args.explain:
        df.explain(mode="formatted")
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
