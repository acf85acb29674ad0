"""Run one job from the command line.

    python -m lakeshore plans.trips:fact_trips_table /data/raw [--output PATH] [--master URL]

The job is named as ``module:function`` below ``lakeshore``; it receives the
session and the data folder. Its result is written as Parquet to ``--output``
when given, otherwise its rows are counted.
"""

from __future__ import annotations

import argparse
import importlib

from lakeshore.session import build_session


def resolve(spec: str):
    """The job function named by 'module:function' (module relative to lakeshore)."""
    module_name, _, function_name = spec.partition(":")
    if not function_name:
        raise SystemExit(f"job must look like module:function, got {spec!r}")
    module = importlib.import_module(f"lakeshore.{module_name}")
    return getattr(module, function_name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakeshore", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function below lakeshore, e.g. plans.trips:fact_trips_table")
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--master", help="Spark master URL; the cluster default when omitted")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(master=args.master)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"wrote {args.output}")
    else:
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
