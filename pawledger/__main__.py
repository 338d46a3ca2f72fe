"""Command line: run one job over a landing folder.

    spark-submit --py-files pawledger.zip pawledger/__main__.py region_stats hdfs:///landing/notices
    python -m pawledger refresh_marts /data/landing --out /data/reports/refresh-2026-01

``--out`` writes the result as Parquet to a new folder (an existing folder
is an error, never overwritten); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pawledger.jobs import JOBS


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parses the command line, runs the job and prints or writes its result."""
    parser = argparse.ArgumentParser(prog="pawledger", description="Run a notice job over a landing folder.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="job", help="one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("source_dir", help="folder holding notice_raw.parquet, notice_pages.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"pawledger-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
