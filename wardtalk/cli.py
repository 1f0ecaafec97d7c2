"""Command-line interface: ``wardtalk <job> --data-dir <folder> [options]``.

A job is any public function in ``JOB_PACKAGES`` with the signature ``(spark, data_dir, ...)``.
Options and help text are generated from its parameters and docstring, so new jobs don't need to
be registered here.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardtalk import learning, plans, streaming
from wardtalk.functions.days import utc_today, utc_yesterday
from wardtalk.session import build_session
from wardtalk.streaming import posts, responses

Job = Callable[..., DataFrame]

JOB_PACKAGES = (plans, learning, streaming)
STREAMS = {
    stream.name: stream
    for stream in (
        responses.PostCollector,
        responses.InfluencerBoard,
        posts.PostSentiment,
        posts.EntityCounts,
        posts.NegativeAlerts,
        posts.AuthorBursts,
    )
}


class _StorePairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes {self.metavar} pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


# Keyword arguments to ``add_argument`` for each supported parameter type.
_ARGPARSE_KWARGS_BY_TYPE: Mapping[Any, Mapping[str, Any]] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "nargs": "+"},
    Sequence[str]: {"metavar": "NAME", "nargs": "+"},
    Mapping[str, str]: {"metavar": "NAME=VALUE", "nargs": "+", "action": _StorePairs},
}


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in ``JOB_PACKAGES`` and return them keyed by name."""
    jobs = {}
    for package in JOB_PACKAGES:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, _is_job):
                if function.__module__ == module.__name__:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardtalk",
        description="Collect, annotate and report on health-care social posts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    _add_stream_options(
        subparsers.add_parser("stream", help="Run a streaming job on an inbox.")
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardtalk").setLevel(logging.INFO)
    options.pop("run")(build_session(), **options)


def _is_job(member: object) -> bool:
    """Return whether ``member`` is a job. Functions that take a DataFrame are steps, not jobs."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters
    takes_dataframe = any(
        parameter.annotation is DataFrame for parameter in parameters.values()
    )
    return list(parameters)[:2] == ["spark", "data_dir"] and not takes_dataframe


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add CLI options for the job's parameters.

    Jobs with ``output_dir`` and a date parameter are treated as scheduled: they default to the
    dates for today's run.
    """
    parameters = inspect.signature(job).parameters
    has_output_dir = "output_dir" in parameters
    date_defaults = {
        "days": [utc_yesterday()],
        "run_day": utc_today(),
        "run_days": [utc_today()],
    }
    scheduled_defaults = date_defaults if has_output_dir else {}
    for name, parameter in list(parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        kwargs = _get_argparse_kwargs(parameter.annotation)
        if name in scheduled_defaults:
            date_group = parser.add_mutually_exclusive_group()
            date_group.add_argument(
                flag, help="default: as for a run today (UTC)", **kwargs
            )
            date_group.add_argument(
                "--all-days", dest=name, action="store_const", const=None
            )
            parser.set_defaults(**{name: scheduled_defaults[name]})
        elif parameter.default is parameter.empty or name == "output_dir":
            parser.add_argument(flag, required=True, **kwargs)
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **kwargs
            )
    parser.add_argument(
        "--result", help="write the result to this new folder, as Parquet"
    )
    parser.set_defaults(run=partial(_run_job, job))


def _get_argparse_kwargs(annotation: Any) -> Mapping[str, Any]:
    for param_type, kwargs in _ARGPARSE_KWARGS_BY_TYPE.items():
        if annotation in (param_type, param_type | None):
            return kwargs
    raise TypeError(
        f"A parameter of type {annotation} can't be given on the command line."
    )


def _run_job(job: Job, spark: SparkSession, result: str | None, **options: Any) -> None:
    result_df = job(spark, **options)
    if result:
        result_df.write.parquet(result)
    else:
        result_df.show(truncate=60)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument(
        "--data-dir", required=True, help="the folder with the lexicons"
    )
    parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files land"
    )
    parser.add_argument("--output-dir", required=True)
    parser.add_argument(
        "--every", help="poll at an interval like '1 hour'; else end when done"
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.set_defaults(run=_run_stream)


def _run_stream(
    spark: SparkSession, name: str, data_dir: str, output_dir: str, **options: Any
) -> None:
    STREAMS[name](spark, data_dir, output_dir).start(**options).awaitTermination()
