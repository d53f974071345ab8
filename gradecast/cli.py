"""Command-line interface for the full study, individual reports, CSV ingestion and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gradecast.plans import exports
from gradecast.plans.catalog import REPORTS
from gradecast.plans.study import STUDY_LAYOUT, run_study
from gradecast.session import get_session
from gradecast.sources.csv_files import BUDGET_MIB
from gradecast.sources.versions import publish
from gradecast.streaming.catalog import STREAMS
from gradecast.streaming.runtime import LandingZone, StreamJob

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gradecast").setLevel(logging.INFO)
    arguments.run(get_session(), arguments).show(MAX_DISPLAY_ROWS, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using the first docstring line of each command and job as its help text."""
    parser = argparse.ArgumentParser(
        "gradecast", description="Predict grade point averages from school records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, choices: dict[str, Callable] | None = None
    ) -> argparse.ArgumentParser:
        epilog = "\n".join(
            f"  {choice}\n      {_get_docstring_summary(job)}"
            for choice, job in (choices or {}).items()
        )
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name",
                choices=choices,
                metavar="name",
                help="one of those listed below",
            )
        else:
            subparser.add_argument(
                "--dataset", required=True, help="a headed CSV file or a folder of them"
            )
        return subparser

    study_parser = add_command("study", _run_study_command)
    study_parser.add_argument("--seed", type=int, help="0 to 2^32-1; otherwise 7")
    study_parser.add_argument(
        "--mode",
        type=int,
        help="1 unscaled, 2 scaled, 3 principal components; otherwise 2",
    )
    study_parser.add_argument(
        "--output",
        help="folder for all findings; by default a new one in shared storage",
    )
    study_parser.add_argument(
        "--budget-mib",
        type=float,
        default=BUDGET_MIB,
        help="sample size; 'inf' keeps every line",
    )

    profile_parser = add_command("profile", _run_profile_command)
    profile_parser.add_argument(
        "--budget-mib",
        type=float,
        default=BUDGET_MIB,
        help="sample size; 'inf' keeps every line",
    )

    load_parser = add_command("load", _run_load_command)
    load_parser.add_argument(
        "--output", required=True, help="folder for the typed table and the quarantine"
    )
    load_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="take names from the header and types from the data",
    )
    for csv_command in (study_parser, load_parser):
        csv_command.add_argument(
            "--by-position",
            action="store_true",
            help="expect the columns of students, ids included",
        )

    report_parser = add_command("report", _run_report_command, REPORTS)
    report_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    report_parser.add_argument(
        "--output",
        help="folder for the whole result and whatever else the report writes",
    )
    report_parser.add_argument(
        "--seed", type=int, help="for reports that draw at random"
    )
    report_parser.add_argument(
        "--mode",
        type=int,
        choices=(1, 2, 3),
        help="for reports with a choice of preprocessing",
    )

    stream_parser = add_command(
        "stream",
        _run_stream_command,
        {name: job.start for name, job in STREAMS.items()},
    )
    stream_parser.add_argument(
        "--data", required=True, help="the folder that holds the students table"
    )
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="the folder with one subfolder of arriving files per source",
    )
    stream_parser.add_argument(
        "--state", required=True, help="folder for the job's checkpoint and tables"
    )
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it the job catches up and ends"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _run_study_command(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the full study on CSV exports."""
    layout = exports.POSITIONAL_LAYOUT if arguments.by_position else STUDY_LAYOUT
    settings = (
        arguments.seed,
        arguments.mode,
        arguments.output,
        arguments.budget_mib,
        layout,
    )
    return run_study(spark, arguments.dataset, *settings)


def _run_profile_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    """Infer the column types of CSV exports and count the nulls in a sample."""
    return exports.profile_exports(spark, arguments.dataset, arguments.budget_mib)


def _run_load_command(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load CSV exports into a typed table and show the quarantined lines."""
    if arguments.infer_types:
        return exports.load_exports_with_inferred_schema(
            spark, arguments.dataset, arguments.output
        )
    layout = (
        exports.POSITIONAL_LAYOUT if arguments.by_position else exports.HEADER_LAYOUT
    )
    loaded_df = exports.load_exports(spark, arguments.dataset, arguments.output, layout)
    quarantine_df = exports.read_quarantined_lines(spark, arguments.output)
    if loaded_df.isEmpty() and (first_rejected := quarantine_df.first()):
        raise SystemExit(f"every data line was refused, such as {first_rejected}")
    return quarantine_df


def _run_report_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    """Run a single report on the input tables."""
    report = REPORTS[arguments.name]
    report_params = inspect.signature(report).parameters
    options = {
        name: value
        for name in ("seed", "mode")
        if (value := getattr(arguments, name)) is not None
    }
    if unsupported_options := options.keys() - report_params.keys():
        raise SystemExit(
            f"{arguments.name} takes no {' or '.join(sorted(unsupported_options))}"
        )
    if "output_dir" in report_params:
        options["output_dir"] = arguments.output
    result_df = report(spark, arguments.data, **options)
    return (
        publish(result_df, arguments.output, arguments.name)
        if arguments.output
        else result_df
    )


def _run_stream_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    """Run a streaming job and show its result once all available input is processed."""
    stream = STREAMS[arguments.name]
    job = StreamJob(spark, arguments.state, arguments.interval)
    stream.start(
        job,
        LandingZone(spark, arguments.landing, arguments.files_per_batch),
        arguments.data,
    ).awaitTermination()
    return stream.result(job)
