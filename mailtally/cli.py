"""Command-line interface. Each job's options are derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from mailtally.errors import MailtallyError
from mailtally.functions.dates import GRAINS
from mailtally.functions.documents import leaf_paths
from mailtally.operators.aggregates import MEASUREMENTS
from mailtally.operators.events import DIMENSIONS
from mailtally.operators.requests import Request
from mailtally.plans.registry import JOBS
from mailtally.session import build_session
from mailtally.settings import DEFAULTS, Period, Settings
from mailtally.sources.responses import PROFILE_ATTRIBUTES
from mailtally.storage.scratch import release_scratch

log = logging.getLogger("mailtally")


def _parse_request(text: str) -> Request:
    return Request(**json.loads(text))


def _parse_milliseconds(text: str) -> timedelta:
    return timedelta(milliseconds=float(text))


_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "DAY"}
_JOB_OPTIONS = {
    "data_dir": {"required": True, "help": "the folder of the input tables"},
    "raw_dir": {"required": True, "help": "the folder of raw response files"},
    "drops": {
        "nargs": "+",
        "help": "the folders to look at in each table's (default: all)",
    },
    "from_paths": {
        "action": "store_true",
        "help": "describe files by their paths, not by logs",
    },
    "strict": {"action": "store_true", "help": "fail on faulty input"},
    "parsed_responses": {
        "help": "a store made by landed_responses_parse, to spare parsing"
    },
    "fields": {
        "nargs": "+",
        "choices": leaf_paths(PROFILE_ATTRIBUTES),
        "help": "the attributes to read",
    },
    "retry_window": {
        "type": _parse_milliseconds,
        "metavar": "MS",
        "help": "how soon a retry follows its failure (default: 1)",
    },
    "look_back_days": {
        "type": int,
        "help": "how old a lost group's stand-in may be (default: 7)",
    },
    "carry_forward_days": {
        "type": int,
        "help": "count lost groups as in a run at most this old",
    },
    "most_writes": {
        "type": int,
        "help": "compact a day that more loads added to (default: 8)",
    },
    "at_once": {
        "action": "store_true",
        "help": "store only the state after the last load",
    },
    "profile_ids": {
        "nargs": "+",
        "help": "the people to erase (default: those who vanished)",
    },
    "changes_only": {
        "action": "store_true",
        "help": "the input holds only people who changed",
    },
    "repair": {
        "action": "store_true",
        "help": "rebuild the counters that have drifted",
    },
    "table_name": {
        "help": "the table's name in the SQL catalog, such as marts.daily_report"
    },
    "target": {"required": True, "help": "the folder of the stored table"},
    "view": {"required": True, "help": "the view's name, such as marts.daily_report"},
    "report": {"help": "a stored report table to read instead of report_history"},
    "run_days": {
        **_DATE_ARG_KWARGS,
        "nargs": "+",
        "help": "the nightly runs to load (default: all)",
    },
    "first_day": {
        **_DATE_ARG_KWARGS,
        "help": "the first night to rebuild (default: the range's start)",
    },
    "last_day": {
        **_DATE_ARG_KWARGS,
        "help": "the last night to rebuild (default: the run day)",
    },
    "recorded_since": {
        **_DATE_ARG_KWARGS,
        "help": "skip events recorded before this UTC day",
    },
    "listed_after": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "merge the runs after this day",
    },
    "loads": {
        **_DATE_ARG_KWARGS,
        "nargs": "+",
        "help": "a day of each month to load (default: all)",
    },
    "title_headers": {
        "action": "store_true",
        "help": "use headers such as 'Open Rate'",
    },
    "metric_ids": {"nargs": "+", "help": "the metrics to measure (default: all)"},
    "by": {"nargs": "*", "choices": DIMENSIONS, "help": "the dimensions to group by"},
    "measurements": {"nargs": "+", "choices": MEASUREMENTS, "help": "what to measure"},
    "where": {"help": "a condition on the events, in Spark SQL"},
    "grains": {
        "nargs": "+",
        "choices": GRAINS,
        "help": "the sizes of the time buckets",
    },
    "requests": {
        "type": _parse_request,
        "nargs": "+",
        "metavar": "JSON",
        "help": "objects with name, metric, measurement and, if wanted, by and where",
    },
    "metric_id": {"help": "the one metric to look at (default: all)"},
    "page_size": {"type": int, "help": "the events on a page (default: 50)"},
    "label_horizons": {
        "type": int,
        "help": "learn from so many recent horizons (default: all)",
    },
    "buckets": {"type": int, "help": "into how many folders the people are hashed"},
    "files_per_batch": {"type": int, "help": "the most files to put in one batch"},
}


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    add_arg = parser.add_argument_group("settings").add_argument
    period = DEFAULTS.period
    forecast_period = DEFAULTS.forecast_period
    add_arg(
        "--start",
        **_DATE_ARG_KWARGS,
        default=period.start,
        help="the range's first day (%(default)s)",
    )
    add_arg(
        "--end",
        **_DATE_ARG_KWARGS,
        default=period.end,
        help="the day after the range (%(default)s)",
    )
    add_arg(
        "--range-zone",
        default=period.zone,
        help="the zone of range and buckets (%(default)s)",
    )
    add_arg(
        "--run-day",
        **_DATE_ARG_KWARGS,
        help="the report's date (today in the shop's zone)",
    )
    add_arg("--zone", default=DEFAULTS.zone, help="the shop's time zone (%(default)s)")
    add_arg(
        "--run-time",
        type=time.fromisoformat,
        default=DEFAULTS.run_time,
        help="when the nightly run starts (%(default)s)",
    )
    add_arg(
        "--focus-message",
        default=DEFAULTS.focus_message,
        help="the followed one (%(default)s)",
    )
    add_arg(
        "--all-messages", action="store_true", help="follow all messages instead of one"
    )
    add_arg(
        "--segment-name",
        default=DEFAULTS.segment_name,
        help="the mailing list (%(default)s)",
    )
    add_arg(
        "--forecast-start",
        **_DATE_ARG_KWARGS,
        default=forecast_period.start,
        help="where history ends (%(default)s)",
    )
    add_arg(
        "--forecast-end",
        **_DATE_ARG_KWARGS,
        default=forecast_period.end,
        help="where forecasts end (%(default)s)",
    )
    add_arg("--strict", action="store_true", help="fail on faulty input")
    add_arg(
        "--event-log",
        help="a table made by event_log_load, to read instead of raw events",
    )
    add_arg("--parsed-responses", **_JOB_OPTIONS["parsed_responses"])
    add_arg(
        "--audience-tables",
        help="tables made by audience_tables_load, to spare shuffles",
    )


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        period=Period(args.start, args.end, args.range_zone),
        run_day=args.run_day or datetime.now(ZoneInfo(args.zone)).date(),
        zone=args.zone,
        run_time=args.run_time,
        focus_message=None if args.all_messages else args.focus_message,
        segment_name=args.segment_name,
        forecast_period=Period(args.forecast_start, args.forecast_end, args.range_zone),
        strict=args.strict,
        event_log=args.event_log,
        parsed_responses=args.parsed_responses,
        audience_tables=args.audience_tables,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="mailtally", description="Email-marketing analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            if parameter == "settings":
                _add_settings_arguments(subparser)
            else:
                flag = "--" + parameter.replace("_", "-")
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **_JOB_OPTIONS[parameter]
                )
        subparser.add_argument(
            "--output", help="write the result to this new folder, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows (20)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "settings" in parameters:
        # Resolve the run date before starting Spark, in case startup crosses midnight.
        try:
            job_kwargs["settings"] = _build_settings(args)
        except (ValueError, ZoneInfoNotFoundError) as error:
            parser.error(error.args[0])

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = job(build_session(f"mailtally {args.job}"), **job_kwargs)
    except MailtallyError as error:
        log.error("%s failed: %s", args.job, error)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
    release_scratch(result_df.sparkSession)
    return 0
