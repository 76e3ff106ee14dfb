"""Run a job on a directory of NDJSON uploads and CSV files, or a query on Parquet tables."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from meterloom.catalogue import discover_queries
from meterloom.incremental.ledger import FileIngestJob
from meterloom.jobs import backfill, full_run, ingest
from meterloom.session import build_session
from meterloom.settings import Settings
from meterloom.sinks.outputs import OutputFolder
from meterloom.sinks.store import Store
from meterloom.sinks.tables import write_table
from meterloom.sources.dimensions import read_devices
from meterloom.sources.ndjson import UploadFiles


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its report as JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterloom").setLevel(logging.INFO)
    print(json.dumps(args.job(build_session(), args), indent=2))


def _run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write curated readings, anomalies, hourly metrics, billing and a summary."""
    settings = Settings(whole_seconds=not args.exact_time)
    run = full_run.run_lossless if args.lossless else full_run.run
    return run(spark, args.data_dir, args.out_dir, settings).as_report()


def _validate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write curated readings, quarantining malformed lines instead of failing."""
    lines = UploadFiles.in_folder(spark, args.data_dir).lines()
    devices = read_devices(spark, args.data_dir)
    return ingest.write_validated(lines, devices, OutputFolder(spark, args.out_dir))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Ingest readings from unprocessed files into a store."""
    job = FileIngestJob(Store(spark, args.out_dir), read_devices(spark, args.data_dir))
    return {"new_files": len(job.update_from_folder(args.data_dir))}


def _backfill(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Rebuild one UTC day of an hourly table partitioned by day."""
    batches = UploadFiles.in_folder(spark, args.data_dir).batches()
    devices = read_devices(spark, args.data_dir)
    backfill.rebuild_day(batches, devices, OutputFolder(spark, args.out_dir), args.day)
    return {"rebuilt_day": args.day.isoformat()}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a query on a directory of Parquet tables and write its result."""
    result = discover_queries()[args.name](spark, args.data_dir)
    table_path = OutputFolder(spark, args.out_dir).table_path(args.name)
    return {"table": table_path, "rows": write_table(result, table_path).count()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    jobs = {
        "run": _run,
        "validate": _validate,
        "ingest": _ingest,
        "backfill": _backfill,
        "query": _run_query,
    }
    commands = {
        name: subparsers.add_parser(name, help=job.__doc__)
        for name, job in jobs.items()
    }
    for name, command in commands.items():
        command.set_defaults(job=jobs[name])
        command.add_argument("data_dir", help="the folder to read")
        command.add_argument("out_dir", help="the folder to write")
    commands["run"].add_argument(
        "--exact-time", action="store_true", help="meter with fractions of a second"
    )
    commands["run"].add_argument(
        "--lossless",
        action="store_true",
        help="quarantine bad lines and keep undeclared members",
    )
    commands["backfill"].add_argument(
        "day", type=date.fromisoformat, help="like 2025-09-30"
    )
    commands["query"].add_argument("name", choices=sorted(discover_queries()))
    return parser
