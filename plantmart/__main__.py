"""Command line: run one job over a folder of raw tables.

    python -m plantmart production_kpis /data/plant/landing --out /data/reports/kpis --format parquet
    python -m plantmart daily_etl_run /data/plant/landing --lake /data/plant/lake --run-date 2025-03-01

Without ``--out`` the first rows are printed.  The ETL run takes ``--lake`` and
``--run-date``.
"""

from __future__ import annotations

import argparse
import datetime as dt


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plantmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, for example production_kpis or daily_etl_run")
    parser.add_argument("folder", help="folder holding <table>.parquet files and payloads.parquet")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--lake", help="lake root for daily_etl_run")
    parser.add_argument("--run-date", default=dt.date.today().isoformat(), help="day of the ETL run")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    from . import jobs
    from .session import build_session
    from .sources.csv import write_csv

    spark = build_session()
    if args.job == "daily_etl_run" and args.lake:
        from .plans import etl

        result = etl.daily_etl_run(spark, args.folder, etl.Lake(spark, args.lake), args.run_date)
    else:
        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job!r}")
        result = job(spark, args.folder)
    if args.out:
        if args.format == "csv":
            write_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
