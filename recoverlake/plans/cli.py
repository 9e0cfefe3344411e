"""Command-line entry point for a full refresh.

    spark-submit -m recoverlake.plans.cli --input <raw root> --output <out root>
    python -m recoverlake.plans.cli --input <raw root> --output <out root> [--as-of 2026-06-01]

Reads the six raw tables under --input (Parquet, or headed CSV with
--format csv), writes bronze, silver and
gold under --output as a new version, and prints the run report and the
version's folder. With --gold-format csv the gold tables are headed CSV too.
Running again with the same --run-ts resumes a stopped run.
"""

from __future__ import annotations

import argparse
import datetime as dt

from recoverlake.plans.refresh import current_root, full_refresh
from recoverlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Raw to bronze, silver and gold refresh.")
    ap.add_argument("--input", required=True, help="folder holding the six raw tables")
    ap.add_argument("--output", required=True, help="folder for the bronze, silver and gold layers")
    ap.add_argument("--as-of", default="2026-06-01", help="reporting date, YYYY-MM-DD")
    ap.add_argument("--run-ts", default=None, help="run time, ISO format; reuse it to resume a run")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"],
                    help="feed format under --input: <table>.parquet or headed <table>.csv")
    ap.add_argument("--gold-format", default="parquet", choices=["parquet", "csv"],
                    help="csv: deliver the five gold tables as headed CSV too, below gold_csv/")
    ap.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else None
    report = full_refresh(spark, args.input, args.output,
                          as_of=dt.date.fromisoformat(args.as_of), run_ts=run_ts, fmt=args.format,
                          gold_format=args.gold_format)
    for row in report.collect():
        print(f"{row['metric']}\t{row['item'] or ''}\t{row['value']}")
    print(f"written to\t\t{current_root(spark, args.output.rstrip('/'))}")


if __name__ == "__main__":
    main()
