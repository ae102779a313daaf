"""Command-line interface: ``python -m pitchframe JOB DATA_DIR [--option value ...]``.

Each public function in a ``jobs`` module becomes a subcommand, with arguments derived from its signature.
"""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from pitchframe.plans.analytics import jobs as analytics
from pitchframe.plans.backup import jobs as backup
from pitchframe.plans.changes import jobs as changes
from pitchframe.plans.ingest import jobs as ingest
from pitchframe.plans.quality import jobs as quality
from pitchframe.plans.reports import jobs as reports
from pitchframe.plans.storage import jobs as storage
from pitchframe.session import build_session
from pitchframe.streaming import jobs as streaming

Jobs = dict[str, Callable[..., DataFrame]]

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    dict: json.loads,
}


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    ingest, reports, changes, quality, analytics, storage, backup, streaming
)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitchframe", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            converter = _CONVERTERS[
                (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
            ]
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, type=converter)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    option,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print otherwise",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    output_path = args.pop("save")
    num_rows = args.pop("show")
    result = job(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
