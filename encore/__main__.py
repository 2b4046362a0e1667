"""Run one job from the command line and write its result.

    spark-submit --py-files encore.zip -m encore <job> <tables_dir> <output> [--format parquet]
    python -m encore --list

The session comes from `spark-submit` (or a local one when run with plain
Python); set `spark.checkpoint.dir` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from encore.plans import jobs

    catalog = jobs()
    parser = argparse.ArgumentParser(prog="encore", description="Run one encore job over landed tables.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in catalog:
        parser.print_usage(sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"encore-{args.job}").getOrCreate()
    catalog[args.job](spark, args.tables_dir).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
