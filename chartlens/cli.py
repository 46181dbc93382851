"""Run any job from the command line: ``python -m chartlens top_songs DATA_DIR --output-dir OUT --as-of 2025-05-03``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args

from chartlens.errors import ChartlensError
from chartlens.jobs import get_all_jobs
from chartlens.session import build_session

# Maps job parameter types to argparse options. Parameters of other types, such as rule sets, keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, Mapping[str, str]]: {"type": json.loads, "metavar": "JSON"},
}
_OPTION_HELP = {
    "output_dir": "folder for outputs and state; by default a new one under spark.checkpoint.dir",
    "as_of": "handle only this day (YYYY-MM-DD) instead of every day",
    "run_date": "the collection run (YYYY-MM-DD)",
    "header_maps": 'what header names stand for, per folder: {"csv_artist_daily": {"date": "snapshot_date"}}',
    "files_per_batch": "take in at most this many new files at a time",
}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="folder that holds the stored tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if param_type in _ARGPARSE_KWARGS_BY_TYPE:
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            help_text = _OPTION_HELP.get(
                parameter.name, None if required else f"default: {parameter.default}"
            )
            parser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                help=help_text,
                **_ARGPARSE_KWARGS_BY_TYPE[param_type],
            )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print if it is not saved",
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in the arguments and print or save its result. ``jobs`` defaults to the chart jobs."""
    jobs = jobs or get_all_jobs()
    parser = argparse.ArgumentParser(
        prog="chartlens", description="Music-chart and audience analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartlens").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except ChartlensError as error:
        parser.exit(1, f"chartlens: {error}\n")
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=40)
