"""Command-line interface with one subcommand per file-based job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from jamflow.functions.names import file_name
from jamflow.functions.times import ISO_OPTIONAL_Z_FORMAT
from jamflow.ml.features import read_lifetimes_csv
from jamflow.ml.training import TrainingConfig
from jamflow.operators.columns import MAX_COLUMNS
from jamflow.plans.audits.files import audit_file_status
from jamflow.plans.cleaning.archive import clean_year_folder
from jamflow.plans.cleaning.joining import concat_csv_files
from jamflow.plans.cleaning.staging import StagingArea
from jamflow.plans.lifetimes.from_files import BLOCK_MB, lifetimes_from_globs
from jamflow.plans.lifetimes.options import LifetimeOptions
from jamflow.plans.models.end_to_end import PIPELINE_TRAINING_CONFIG, run_pipeline
from jamflow.plans.models.outlook import run_upper_bounds
from jamflow.plans.models.scoring import run_scoring
from jamflow.plans.models.training import train_from_csv
from jamflow.schemas import LIFETIME_KEYS, SPARSE_THRESHOLD
from jamflow.scratch import releasing_scratch
from jamflow.session import build_session
from jamflow.sinks.folders import write_csv
from jamflow.sources.files import scan_folder, scan_year_folder, stream_folder
from jamflow.streaming.backfill import BackfilledLifetimes
from jamflow.streaming.lifetimes import LifetimeStream


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid input, exit with an error message instead of a traceback."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("jamflow").setLevel(logging.INFO)
    spark = build_session(f"jamflow {args.command}")
    try:
        with releasing_scratch(spark):
            args.run(spark, args)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        parser.exit(1, f"jamflow {args.command}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "jamflow", description="Jobs on traffic-jam snapshots."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, source_metavar: str, **source_kwargs
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("source", metavar=source_metavar, **source_kwargs)
        subparser.add_argument(
            "-o", "--output", required=True, help="folder to write to"
        )
        return subparser.add_argument

    clean = add_command("clean", _run_clean, "YEAR_FOLDER")
    clean(
        "--threshold",
        type=float,
        default=SPARSE_THRESHOLD,
        help="drop columns this sparse",
    )
    clean("--strict", action="store_true", help="stop at a corrupt file")
    join = add_command("join", _run_join, "CSV_FOLDER")
    for add_arg in (clean, join):
        add_arg(
            "--max-columns",
            type=int,
            default=MAX_COLUMNS,
            help="refuse input with more",
        )
    add_command("audit", _run_audit, "YEAR_FOLDER")
    add_command("stage", _run_stage, "YEAR_FOLDER")

    lifetimes = add_command("lifetimes", _run_lifetimes, "GLOB", nargs="+")
    lifetimes("-v", "--verbose", action="store_true", help="report each skipped file")
    watch = add_command("watch", _run_watch, "FOLDER")
    backfill = add_command("backfill", _run_backfill, "FOLDER")
    backfill(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="end of backlog, in UTC",
    )
    for add_arg in (lifetimes, watch, backfill):
        add_arg(
            "-b", "--block-mb", type=int, default=BLOCK_MB, help="most input at a time"
        )
        add_arg(
            "-c", "--columns", nargs="+", default=LIFETIME_KEYS, help="jam keys to keep"
        )
    for add_arg in (watch, backfill):
        add_arg(
            "--interval", help="keep running and look this often, such as '5 minutes'"
        )

    train = add_command("train", _run_train, "LIFETIMES_CSV")
    train("--limit", type=int, help="use only this many of the earliest lifetimes")
    bounds = add_command("bounds", _run_bounds, "LIFETIMES_CSV")
    score = add_command("score", _run_score, "LIFETIMES_CSV")
    score("--networks", required=True, help="table of saved networks")
    chain = add_command("chain", _chain, "SNAPSHOTS_PARQUET")
    for add_arg in (train, bounds, chain):
        add_arg(
            "--seed",
            type=int,
            default=TrainingConfig.seed,
            help="seed of the split and the weights",
        )
        add_arg(
            "--epochs",
            type=int,
            default=TrainingConfig.epochs,
            help="passes over the fit rows",
        )
    for add_arg in (lifetimes, watch, backfill, chain):
        add_arg(
            "--time-format",
            help=f"Spark pattern of the capture time, or {ISO_OPTIONAL_Z_FORMAT}",
        )
        add_arg(
            "--strict",
            action="store_true",
            help="stop at a wrong type or an unreadable time",
        )
    return parser


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a year of raw snapshots into one table of complete sightings."""
    clean_year_folder(
        spark, args.source, args.output, args.threshold, args.strict, args.max_columns
    )


def _run_lifetimes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reduce raw snapshots to a CSV table with one row per jam."""
    lifetimes_from_globs(
        spark,
        args.source,
        args.output,
        block_mb=args.block_mb,
        keys=args.columns,
        verbose=args.verbose,
        time_format=args.time_format,
        strict=args.strict,
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a lifetime table current as snapshot files arrive."""
    files_df = stream_folder(spark, args.source, args.block_mb * 10**6)
    job = LifetimeStream(spark, args.output, _build_lifetime_options(args))
    job.start(files_df, args.interval).awaitTermination()


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder's backlog in blocks, then keep the same lifetime table current."""
    block_bytes = args.block_mb * 10**6
    job = BackfilledLifetimes(
        spark, args.output, args.cutoff, _build_lifetime_options(args)
    )
    job.backfill(scan_folder(spark, args.source), block_bytes)
    job.start(
        stream_folder(spark, args.source, block_bytes), args.interval
    ).awaitTermination()


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """List every file with its size and whether it can be read."""
    write_csv(audit_file_status(scan_folder(spark, args.source)), args.output)


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the snapshots that are new since the last run to a flat staging table."""
    StagingArea(spark, args.output).load(scan_year_folder(spark, args.source))


def _run_join(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join per-snapshot CSV files with differing headers into one table."""
    files_df = scan_folder(spark, args.source).filter(col("file_path").endswith(".csv"))
    named_files_df = files_df.withColumn("file_name", file_name("file_path"))
    concat_csv_files(named_files_df, args.output, args.max_columns)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the duration network, and save it with its history and its held-out predictions."""
    train_from_csv(spark, args.source, args.output, args.seed, args.limit, args.epochs)


def _run_bounds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Estimate the duration within which a jam clears nine times in ten."""
    config = TrainingConfig(epochs=args.epochs, seed=args.seed)
    run_upper_bounds(read_lifetimes_csv(spark, args.source), args.output, config)


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict each lifetime's duration with the newest saved network."""
    lifetimes_df = read_lifetimes_csv(spark, args.source)
    run_scoring(lifetimes_df, spark.read.parquet(args.networks), args.output)


def _chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from parsed snapshots to predictions, reusing the stages that are finished."""
    config = replace(PIPELINE_TRAINING_CONFIG, epochs=args.epochs, seed=args.seed)
    run_pipeline(
        spark.read.parquet(args.source),
        args.output,
        config,
        args.time_format,
        args.strict,
    )


def _build_lifetime_options(args: argparse.Namespace) -> LifetimeOptions:
    return LifetimeOptions(tuple(args.columns), args.time_format, args.strict)
