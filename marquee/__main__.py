"""Run the film report, the nightly run or one catalogue job from the command line.

    python -m marquee report --titles titles.tsv --ratings ratings.tsv --credits credits.tsv \
        --people people.tsv --aliases aliases.tsv --run-date 2024-01-15 --database film_report
    python -m marquee nightly ...                  (same arguments; also stores the five extracts)
    python -m marquee top_titles /data/catalogue --out /data/reports/top_titles
    python -m marquee --list

``report`` and ``nightly`` store their tables in the database named. The exit status is 0
on success; on failure it is 1, the reason is printed and the report tables are as they
were. A job's result is written as parquet (or shown when no --out is given). The session
comes from the environment (spark-submit or SparkSession.builder defaults).
"""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from marquee.plans import jobs, loads
from marquee.sources.tsv import read_extract

PROGRAMS = ("report", "nightly")


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def run_program(name: str, argv: list[str]) -> int:
    """Store the film report ('report'), or the extracts and then the report ('nightly')."""
    parser = argparse.ArgumentParser(prog=f"marquee {name}", description="Compute and store the film report.")
    for extract in loads.EXTRACT_ORDER:
        parser.add_argument(f"--{extract}", required=True, metavar="PATH", help=f"tab-separated file of the {extract}")
    parser.add_argument("--run-date", required=True, type=datetime.date.fromisoformat, help="date the tables are stamped with")
    parser.add_argument("--database", default="default", help="database of the stored tables")
    args = parser.parse_args(argv)
    paths = {extract: getattr(args, extract) for extract in loads.EXTRACT_ORDER}
    reports = {report: f"{args.database}.{report}" for report in loads.REPORTS}
    spark = SparkSession.builder.appName(f"marquee-{name}").getOrCreate()
    try:
        if name == "nightly":
            tables = {extract: f"{args.database}.{extract}" for extract in paths}
            stored = loads.nightly_catalog_run(spark, paths, tables, reports, args.run_date)
        else:
            frames = {extract: read_extract(spark, path, extract) for extract, path in paths.items()}
            stored = loads.publish_report(spark, **frames, tables=reports, run_instant=args.run_date)
        stored.show(truncate=False)
    except (PySparkException, ValueError) as failure:
        print(f"marquee {name} failed: {failure}", file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in PROGRAMS:
        return run_program(argv[0], argv[1:])
    parser = argparse.ArgumentParser(prog="marquee", description=f"Run a catalogue job over a snapshot folder, or one of {', '.join(PROGRAMS)}.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder with one parquet dataset per catalogue table")
    parser.add_argument("--out", help="write the result here as parquet (replacing it)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error("give a job from --list and a catalogue folder")

    spark = SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
