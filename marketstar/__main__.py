"""Command line: run one job on a folder of raw extracts.

    spark-submit --py-files marketstar.zip -m marketstar revenue_by_state s3://bucket/extracts \\
        --output s3://bucket/reports/revenue_by_state/2024-06-30

Without ``--output`` the first rows are printed.  With it, the result is
written as Parquet to a location that must not exist yet, so a rerun never
overwrites an earlier report.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marketstar import jobs
from marketstar.session import configure


def available_jobs() -> dict[str, object]:
    """Public functions of :mod:`marketstar.jobs` that take (spark, raw_dir)."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "raw_dir"] and name not in ("warehouse", "output_root"):
            found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="marketstar", description="Run a marketstar job.")
    parser.add_argument("job", choices=sorted(registry), help="job to run")
    parser.add_argument("raw_dir", help="folder holding the raw extracts as <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    session = spark or configure(SparkSession.builder.appName(f"marketstar {args.job}").getOrCreate())
    result = registry[args.job](session, args.raw_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
