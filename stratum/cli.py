"""Command-line jobs, one per step, for ``spark-submit``.

    python -m stratum.cli fetch     --api-url U --dataset D --responses R [--per-page 50]
    python -m stratum.cli fetch-all --settings T --responses R [--per-page 50]
    python -m stratum.cli extract   --responses R --dataset D --bronze B
    python -m stratum.cli convert   --bronze B --silver S [--partition-column country]
    python -m stratum.cli aggregate --silver S --gold G
    python -m stratum.cli publish   --gold G [--database dbcrawler] [--table views]
    python -m stratum.cli refresh   --responses R --dataset D --root ROOT --step-log L [--run-id N]
    python -m stratum.cli api-to-table --api-url U --dataset D --responses R --root ROOT --step-log L
    python -m stratum.cli refresh-all --responses R --settings T --storage-root P --step-log L

Each job uses the active session (or creates one) and exits non-zero on
failure, so a scheduler can chain them by success.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from stratum.plans.fetch import fetch_page_range, fetch_page_ranges, read_responses
from stratum.plans.catalog import DEFAULT_DATABASE, DEFAULT_TABLE, publish
from stratum.plans.layers import RAISE, SKIP, aggregate, convert, extract
from stratum.plans.workflow import DatasetLayout, StepLog, refresh, refresh_from_api, refresh_many


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stratum", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="job", required=True)

    f = sub.add_parser("fetch", help="fetch pages 1, 2, ... of an API into the responses table")
    f.add_argument("--api-url", required=True)
    f.add_argument("--dataset", required=True)
    f.add_argument("--responses", required=True)
    f.add_argument("--per-page", type=int, default=50)
    f.add_argument("--pages-per-round", type=int, default=64)
    f.add_argument("--max-pages-per-round", type=int, default=None,
                   help="let rounds double in size up to this many pages")
    f.add_argument("--max-pages", type=int, default=None,
                   help="fail when this many pages hold no empty one")

    fa = sub.add_parser(
        "fetch-all", help="fetch every dataset of a settings table, all APIs in shared rounds"
    )
    fa.add_argument("--settings", required=True, help="Parquet table of run settings")
    fa.add_argument("--responses", required=True)
    fa.add_argument("--per-page", type=int, default=50)
    fa.add_argument("--pages-per-round", type=int, default=64)
    fa.add_argument("--max-pages-per-round", type=int, default=None,
                    help="let rounds double in size up to this many pages")
    fa.add_argument("--max-pages", type=int, default=None,
                   help="fail when this many pages hold no empty one")

    e = sub.add_parser("extract", help="land a dataset's latest usable run as bronze")
    e.add_argument("--responses", required=True, help="Parquet table of API responses")
    e.add_argument("--dataset", required=True)
    e.add_argument("--bronze", required=True)
    e.add_argument("--on-error", choices=[SKIP, RAISE], default=SKIP)

    c = sub.add_parser("convert", help="bronze JSON to silver Parquet")
    c.add_argument("--bronze", required=True)
    c.add_argument("--silver", required=True)
    c.add_argument("--partition-column", default="country")

    a = sub.add_parser("aggregate", help="silver to gold (count per key pair)")
    a.add_argument("--silver", required=True)
    a.add_argument("--gold", required=True)
    a.add_argument("--keys", default="brewery_type,country")
    a.add_argument("--partition-column", default="country")

    u = sub.add_parser("publish", help="register gold in the catalog")
    u.add_argument("--gold", required=True)
    u.add_argument("--database", default=DEFAULT_DATABASE)
    u.add_argument("--table", default=DEFAULT_TABLE)

    r = sub.add_parser("refresh", help="the whole workflow for one dataset")
    r.add_argument("--responses", required=True)
    r.add_argument("--dataset", required=True)
    r.add_argument("--root", required=True, help="folder holding bronze/, silver/, gold/")
    r.add_argument("--step-log", required=True)
    r.add_argument("--run-id", type=int, help="resume this run instead of starting one")
    r.add_argument("--database", default=DEFAULT_DATABASE)
    r.add_argument("--table", default=DEFAULT_TABLE)

    t = sub.add_parser("api-to-table", help="fetch a paged API and run the whole workflow on it")
    t.add_argument("--api-url", required=True)
    t.add_argument("--per-page", type=int, default=50)
    t.add_argument("--responses", required=True)
    t.add_argument("--dataset", required=True)
    t.add_argument("--root", required=True, help="folder holding bronze/, silver/, gold/")
    t.add_argument("--step-log", required=True)
    t.add_argument("--run-id", type=int, help="resume this run instead of starting one")
    t.add_argument("--database", default=DEFAULT_DATABASE)
    t.add_argument("--table", default=DEFAULT_TABLE)

    m = sub.add_parser("refresh-all", help="the workflow for every dataset of a settings table")
    m.add_argument("--responses", required=True)
    m.add_argument("--settings", required=True, help="Parquet table of run settings")
    m.add_argument("--storage-root", required=True, help='prefix of bucket names, e.g. "s3a://"')
    m.add_argument("--step-log", required=True)
    m.add_argument("--parallel", type=int, default=8)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = spark or SparkSession.builder.appName(f"stratum-{args.job}").getOrCreate()
    if args.job == "fetch":
        run = fetch_page_range(spark, args.api_url, args.responses, args.dataset,
                               per_page=args.per_page, pages_per_round=args.pages_per_round,
                               max_pages_per_round=args.max_pages_per_round,
                               max_pages=args.max_pages)
        logging.info("fetched run %s", run)
    elif args.job == "fetch-all":
        rows = spark.read.parquet(args.settings).select("dataset", "api_url").collect()
        apis = [(r["dataset"], r["api_url"], args.per_page) for r in rows]
        runs = fetch_page_ranges(spark, apis, args.responses,
                                 pages_per_round=args.pages_per_round,
                                 max_pages_per_round=args.max_pages_per_round,
                                 max_pages=args.max_pages)
        logging.info("fetched runs %s", runs)
    elif args.job == "extract":
        got = extract(spark, read_responses(spark, args.responses), args.bronze, args.dataset,
                      on_error=args.on_error, keep_records=False)
        logging.info("run %s: %s records landed", got.run_id, got.count)
    elif args.job == "convert":
        convert(spark, args.bronze, args.silver, partition_column=args.partition_column)
    elif args.job == "aggregate":
        aggregate(spark, args.silver, args.gold, keys=args.keys.split(","),
                  partition_column=args.partition_column)
    elif args.job == "publish":
        publish(spark, args.gold, database=args.database, table=args.table)
    elif args.job == "refresh":
        layout = DatasetLayout.under(args.root, args.dataset, database=args.database,
                                     table=args.table)
        refresh(spark, read_responses(spark, args.responses), layout,
                step_log=StepLog(spark, args.step_log), run_id=args.run_id)
    elif args.job == "api-to-table":
        layout = DatasetLayout.under(args.root, args.dataset, database=args.database,
                                     table=args.table)
        refresh_from_api(spark, args.api_url, args.responses, layout, per_page=args.per_page,
                         step_log=StepLog(spark, args.step_log), run_id=args.run_id)
    elif args.job == "refresh-all":
        rows = spark.read.parquet(args.settings).collect()
        layouts = [DatasetLayout.from_settings(r.asDict(), args.storage_root) for r in rows]
        refresh_many(spark, read_responses(spark, args.responses), layouts,
                     step_log=StepLog(spark, args.step_log), parallel=args.parallel)
    return 0


if __name__ == "__main__":
    sys.exit(main())
