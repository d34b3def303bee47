"""Command-line interface: ``python -m tallyline <job> --inputs <folder> [options]``.

Each job's options are derived from the keyword-only parameters of its function.
"""

import argparse
import inspect
import json
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from tallyline import metrics
from tallyline.plans.catalog import JOBS
from tallyline.session import build_session
from tallyline.sources.feeds import SCHEMAS
from tallyline.storage import scratch


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _parse_feed_path(text: str) -> tuple[str, str]:
    feed, _, path = text.partition("=")
    if feed not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected FEED=PATH, with FEED one of {', '.join(SCHEMAS)}"
        )
    return feed, path


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyline", description="Run one job. Each has its own --help."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in jobs.items():
        command = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--inputs", metavar="FOLDER", help="a folder with one entry per feed"
        )
        source.add_argument(
            "--feed",
            metavar="FEED=PATH",
            type=_parse_feed_path,
            action="append",
            help="one feed's path",
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            help_text = f"default: {option.default}"
            option_type = (typing.get_args(option.annotation) or (option.annotation,))[
                0
            ]
            parse_kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if option_type is bool
                else {"type": option_type}
            )
            command.add_argument(
                flag, default=option.default, help=help_text, **parse_kwargs
            )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the result as a new Parquet table",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print; default: 20",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run a job, then print the first result rows and the job metrics as JSON. Returns 1 on failure."""
    args = build_parser(jobs).parse_args(argv)
    job = jobs[args.command]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    try:
        with metrics.collect() as job_metrics, scratch.cleaned():
            result = job(
                build_session(f"tallyline {args.command}"),
                args.inputs or dict(args.feed),
                **options,
            )
            if args.save:
                result = scratch.write_table(result, args.save)
            if args.show:
                result.show(args.show, truncate=80)
    except Exception as error:
        print(f"{args.command} failed: {error}", file=sys.stderr)
        return 1
    print(json.dumps(job_metrics))
    return 0
