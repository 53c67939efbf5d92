"""Run any job from a shell or a scheduler. Job keyword arguments are exposed as command-line options."""

import argparse
import inspect
import logging
import time
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from musterbook.errors import MusterbookError
from musterbook.jobs import JOBS, Job, options, summary
from musterbook.session import build_session

log = logging.getLogger("musterbook")

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="musterbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        command = subparsers.add_parser(
            name, help=summary(job).replace("%", "%%"), description=inspect.getdoc(job)
        )
        command.add_argument("data_dir", help="the folder of source tables")
        command.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        for parameter in options(job):
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
            if parameter.name == "fail_on_stop":
                # A scheduler can only detect an aborted run from the exit code.
                command.set_defaults(fail_on_stop=True)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run the job specified in ``argv`` and return the exit code: 0 on success, 1 if a check fails."""
    args = vars(build_parser(jobs).parse_args(argv))
    job_name = args.pop("job")
    data_dir = args.pop("data_dir")
    output_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        result_df = jobs[job_name](build_session(job_name), data_dir, **args)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=40)
    except MusterbookError as error:
        log.error("%s failed: %s", job_name, error)
        return 1
    log.info("%s succeeded in %.1f seconds", job_name, time.monotonic() - start_time)
    return 0


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    type_ = (get_args(annotation) or [annotation])[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if type_ is bool
        else {"type": _PARSERS.get(type_, type_)}
    )
    if get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is inspect.Parameter.empty:
        return kwargs | {"required": True}
    help_text = None if parameter.default is None else "default: %(default)s"
    return kwargs | {"default": parameter.default, "help": help_text}
