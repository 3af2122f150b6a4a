"""Command-line interface to prepare a dataset, add an incremental delivery or generate a report."""

import argparse
import datetime
import json
from collections.abc import Sequence

from doorstep.operators.identity import (
    MAX_USERS_PER_DEVICE,
    RESOLUTION_STRATEGIES,
    IdentityRule,
)
from doorstep.plans.prepare import STAGES, PreparationJob, validate_stages
from doorstep.plans.report import report_prepared
from doorstep.plans.update import add_delivery
from doorstep.session import build_session
from doorstep.sources.raw_inputs import DeliveredFiles, RawTables

_INPUT_FORMATS = {"csv": DeliveredFiles, "parquet": RawTables}


def main(arguments: Sequence[str] | None = None) -> None:
    """Validate the arguments, run the job and print its metrics as JSON."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        stages = validate_stages(options.operations.replace(",", " ").split())
    except ValueError as error:
        parser.error(str(error))
    print(
        json.dumps(
            _run_report(options) if options.report else _run_prepare(options, stages)
        )
    )


def _run_prepare(options: argparse.Namespace, stages: Sequence[str]) -> dict[str, int]:
    job = PreparationJob(
        _INPUT_FORMATS[options.format](build_session(), options.input_folder),
        options.output_folder,
        identity_rule=IdentityRule(
            options.max_users, options.pick, fill_shared=not options.skip_shared_devices
        ),
        decimal_comma=options.decimal_comma,
        retry_failed_lookups=options.retry_failed_lookups,
    )
    return (
        job.run(stages)
        if options.delivery is None
        else add_delivery(job, options.delivery)
    )


def _run_report(options: argparse.Namespace) -> dict[str, dict[str, int]]:
    filters = options.first_day, options.last_day, options.day, options.listing
    report_df = report_prepared(
        build_session(), options.input_folder, options.output_folder, *filters
    )
    sections = {}
    for section, metric, value in sorted(report_df.collect()):
        sections.setdefault(section, {})[metric] = value
    return sections


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doorstep", description="Prepare listings and events for recommendation."
    )
    parser.add_argument(
        "input_folder",
        help="holds the raw listings and events, or for a report the prepared tables",
    )
    parser.add_argument(
        "output_folder", help="receives the prepared tables, or a report's CSV files"
    )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--operations",
        default=",".join(STAGES),
        help="stages to run (default: %(default)s)",
    )
    mode.add_argument(
        "--delivery",
        metavar="NAME",
        help="add the input to the earlier deliveries, keeping all keys",
    )
    mode.add_argument("--report", action="store_true", help="inspect a prepared folder")

    prepare = parser.add_argument_group("preparation")
    prepare.add_argument(
        "--format",
        choices=_INPUT_FORMATS,
        default="csv",
        help="of the input (default: %(default)s)",
    )
    prepare.add_argument(
        "--max-users",
        type=int,
        default=MAX_USERS_PER_DEVICE,
        help="users on an unshared device",
    )
    prepare.add_argument(
        "--pick",
        choices=RESOLUTION_STRATEGIES,
        default="smallest",
        help="which of a device's users to choose",
    )
    prepare.add_argument(
        "--skip-shared-devices",
        action="store_true",
        help="leave their visitors anonymous",
    )
    prepare.add_argument(
        "--decimal-comma",
        action="store_true",
        help="also read amounts such as 1.234,56",
    )
    prepare.add_argument(
        "--retry-failed-lookups",
        action="store_true",
        help="let new answers heal cached failures",
    )

    report = parser.add_argument_group("report")
    parse_date = datetime.date.fromisoformat
    report.add_argument("--first-day", type=parse_date, help="of the daily counts")
    report.add_argument(
        "--last-day", type=parse_date, help="of the daily counts, included"
    )
    report.add_argument(
        "--day",
        type=parse_date,
        help="to preview and check for nulls (default: the latest)",
    )
    report.add_argument("--listing", metavar="ID", help="to look up")
    return parser
