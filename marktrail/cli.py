"""Command line for scheduled runs: ``spark-submit -m marktrail.cli <command> ...``.

Commands:

* ``daily``: assemble, clean, load, summarise and alert one search date;
* ``backfill``: replay archived snapshots into the histories;
* ``repair``: load one stored day again and restate its statistics and alerts;
* ``job``: run one table job by name and write its result as Parquet;
* ``ingest-snapshots`` / ``ingest-pages``: load whatever landed since the
  last run (Structured Streaming with an available-now trigger).

The watchlist and the alert rules may be Parquet tables or the JSON
configuration arrays (``.json``), whose array positions become the ids.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktrail import schemas
from marktrail.jobs import alerts, cleaning, pages, stats
from marktrail.operators.cleaning import DEFAULT_SHIPPING_THRESHOLD, clean_snapshots
from marktrail.plans import daily
from marktrail.plans.loading import HistoryTable, replace_dates
from marktrail.plans.restating import restate_statistics
from marktrail.session import build_session
from marktrail.sources import files
from marktrail.sources.tables import read_parquet
from marktrail.streaming import pages as page_stream
from marktrail.streaming import snapshots as snapshot_stream

JOB_MODULES = (cleaning, pages, stats, alerts)


def _config_or_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    if path.endswith(".json"):
        reader = files.read_watchlist_config if kind == "watchlist" else files.read_rules_config
        return reader(spark, path)
    return read_parquet(spark, path, schemas.TABLE_SCHEMAS[kind])


def _snapshots(spark: SparkSession, path: str, daily_files: bool) -> DataFrame:
    if daily_files:
        return files.read_dated_snapshot_arrays(spark, path)
    return read_parquet(spark, path, schemas.LISTING_SNAPSHOTS)


def _histories(spark: SparkSession, warehouse: str) -> tuple[HistoryTable, HistoryTable]:
    return (
        HistoryTable.products_filtered(spark, f"{warehouse}/products_filtered"),
        HistoryTable.price_analysis(spark, f"{warehouse}/price_analysis"),
    )


def _outputs(root: str) -> daily.Outputs:
    return daily.Outputs(f"{root}/snapshots", f"{root}/alerts", f"{root}/digest")


def _date(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marktrail")
    sub = parser.add_subparsers(dest="command", required=True)

    d = sub.add_parser("daily", help="run one search date end to end")
    d.add_argument("--pages", required=True, help="landed search pages (Parquet)")
    d.add_argument("--watchlist", required=True)
    d.add_argument("--rules", required=True)
    d.add_argument("--warehouse", required=True, help="folder of the two history tables")
    d.add_argument("--outputs", required=True, help="folder for snapshots, alerts and digests")
    d.add_argument("--day", required=True, help="search date, YYYY-MM-DD")
    d.add_argument("--load-date", help="load date stamped on new rows (default: today)")
    d.add_argument("--shipping-threshold", type=float, default=DEFAULT_SHIPPING_THRESHOLD)

    b = sub.add_parser("backfill", help="replay archived snapshots")
    r = sub.add_parser("repair", help="load one stored day again and restate its statistics and alerts")
    r.add_argument("--day", required=True, help="search date, YYYY-MM-DD")
    for replay in (b, r):
        replay.add_argument("--snapshots", required=True, help="archived snapshots (Parquet)")
        replay.add_argument(
            "--daily-files", action="store_true", help="the snapshots are JSON arrays in files named YYYY-MM-DD-*.json"
        )
        replay.add_argument("--rules", required=True)
        replay.add_argument("--warehouse", required=True)
        replay.add_argument("--outputs", required=True)
        replay.add_argument("--load-date")
        replay.add_argument("--shipping-threshold", type=float, default=DEFAULT_SHIPPING_THRESHOLD)

    j = sub.add_parser("job", help="run one table job and write its result")
    j.add_argument("name")
    j.add_argument("--tables", required=True, help="folder of <table>.parquet files")
    j.add_argument("--out", required=True, help="Parquet folder for the result (must not exist)")

    s = sub.add_parser("ingest-snapshots", help="load snapshot files landed since the last run")
    s.add_argument("--source", required=True, help="landing folder of snapshot files (Parquet)")
    s.add_argument("--warehouse", required=True)
    s.add_argument("--checkpoint", required=True, help="stream progress folder")
    s.add_argument("--load-date")
    s.add_argument("--shipping-threshold", type=float, default=DEFAULT_SHIPPING_THRESHOLD)

    p = sub.add_parser("ingest-pages", help="stage landed pages and load the search days they close")
    p.add_argument("--source", required=True, help="landing folder of page files (Parquet)")
    p.add_argument("--watchlist", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--outputs", required=True, help="folder for staged pages and snapshots")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--runs", help="finished runs (Parquet); without them a day is loaded after a waiting period")
    p.add_argument("--complete-after-days", type=int, default=page_stream.DEFAULT_COMPLETE_AFTER_DAYS)
    p.add_argument("--load-date")
    p.add_argument("--shipping-threshold", type=float, default=DEFAULT_SHIPPING_THRESHOLD)

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "daily":
        products, prices = _histories(spark, args.warehouse)
        daily.run_daily(
            read_parquet(spark, args.pages, schemas.SEARCH_PAGES),
            _config_or_table(spark, args.watchlist, "watchlist"),
            _config_or_table(spark, args.rules, "alert_rules"),
            products,
            prices,
            _outputs(args.outputs),
            _date(args.day),
            _date(args.load_date),
            args.shipping_threshold,
        )
    elif args.command == "backfill":
        products, prices = _histories(spark, args.warehouse)
        daily.backfill(
            _snapshots(spark, args.snapshots, args.daily_files),
            _config_or_table(spark, args.rules, "alert_rules"),
            products,
            prices,
            _outputs(args.outputs),
            _date(args.load_date),
            args.shipping_threshold,
        )
    elif args.command == "repair":
        products, prices = _histories(spark, args.warehouse)
        day = _date(args.day)
        found = _snapshots(spark, args.snapshots, args.daily_files).where(F.col("search_date") == F.lit(day))
        replace_dates(clean_snapshots(found, args.shipping_threshold), products, _date(args.load_date), [day])
        outputs = _outputs(args.outputs)
        restate_statistics(
            products,
            prices,
            _config_or_table(spark, args.rules, "alert_rules"),
            outputs.alerts,
            _date(args.load_date),
            [day],
            outputs.digest,
        )
    elif args.command == "ingest-snapshots":
        products, _ = _histories(spark, args.warehouse)
        snapshot_stream.ingest_snapshots(
            spark,
            args.source,
            products,
            args.checkpoint,
            _date(args.load_date),
            shipping_threshold=args.shipping_threshold,
        )
    elif args.command == "ingest-pages":
        products, _ = _histories(spark, args.warehouse)
        page_stream.ingest_pages(
            spark,
            args.source,
            _config_or_table(spark, args.watchlist, "watchlist"),
            products,
            f"{args.outputs}/staged-pages",
            f"{args.outputs}/snapshots",
            args.checkpoint,
            _date(args.load_date),
            args.complete_after_days,
            shipping_threshold=args.shipping_threshold,
            runs=read_parquet(spark, args.runs, schemas.SEARCH_RUNS) if args.runs else None,
        )
    else:
        find_job(args.name)(spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
