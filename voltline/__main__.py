"""Run one job over a warehouse folder and write its result.

    spark-submit --py-files voltline.zip -m voltline <job> <tables_dir> <output> [--format F]
    python -m voltline trailing_year_growth /data/warehouse /data/out/growth
    python -m voltline make_market_share /data/warehouse /data/out/share --make Tesla --window 6

``<job>`` is a name from ``voltline.jobs`` without the ``_job`` suffix
(``python -m voltline --list`` prints them).  The result is written with
Spark (Parquet by default), never collected to the driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from voltline import jobs
from voltline.session import build_session


def job_names() -> list[str]:
    return sorted(n[:-4] for n in dir(jobs) if n.endswith("_job"))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="voltline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--make", help="manufacturer label")
    parser.add_argument("--fuel", help="fuel label")
    parser.add_argument("--window", type=int, help="months of the rolling mean")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not (args.tables_dir and args.output):
        parser.error(f"unknown job or missing folders; jobs: {', '.join(job_names())}")
    job = getattr(jobs, f"{args.job}_job")
    chosen = {name: getattr(args, name) for name in ("make", "fuel", "window")
              if getattr(args, name) is not None}
    if unknown := chosen.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no choice of {', '.join(sorted(unknown))}")
    spark = build_session(f"voltline-{args.job}")
    result = job(spark, args.tables_dir, **chosen)
    result.write.mode("overwrite").format(args.format).save(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
