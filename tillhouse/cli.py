"""Command-line interface: ``tillhouse JOB DATA_DIR [options]``.

Options are generated from each job's keyword-only parameters, so ``tillhouse JOB --help`` is always up to date.
Parameters that take objects, such as a live web source or a database, can only be passed from Python.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import types
import typing
from collections.abc import Mapping, Sequence
from typing import Any, Literal

from tillhouse.jobs import AREAS, JOBS, Job
from tillhouse.session import build_session
from tillhouse.sources.formats import FORMATS, write_files

_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
}


def _get_argument_options(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` options for a type annotation, or None if the CLI does not support the type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (types.UnionType, typing.Union):
        arg_options = _get_argument_options(type_args[0])
        if typing.get_origin(type_args[1]) is Literal:
            return {
                "type": lambda text: (
                    text
                    if text in typing.get_args(type_args[1])
                    else arg_options["type"](text)
                )
            }
        return arg_options
    if origin is Sequence:
        element_options = _get_argument_options(type_args[0])
        return element_options and {**element_options, "nargs": "+"}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return (
        {"type": _ARGUMENT_PARSERS[annotation]}
        if annotation in _ARGUMENT_PARSERS
        else None
    )


def _build_job_parser(job: Job) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        f"tillhouse {job.__name__}",
        description=inspect.getdoc(job),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("data_dir", help="the folder that holds the source tables")
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder, and do not print it",
    )
    parser.add_argument(
        "--save-as",
        choices=FORMATS,
        default="parquet",
        help="the file format for --save",
    )
    for param in inspect.signature(job, eval_str=True).parameters.values():
        if param.kind is param.KEYWORD_ONLY and (
            arg_options := _get_argument_options(param.annotation)
        ):
            flag = f"--{param.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=param.default, help="default: %(default)s", **arg_options
            )
    return parser


def format_job_list(areas: Sequence[types.ModuleType] = AREAS) -> str:
    """Format a list of all jobs grouped by area, with the first line of each job's docstring."""
    lines = ["usage: tillhouse JOB DATA_DIR [options]"]
    for area in areas:
        lines += ["", inspect.getdoc(area).splitlines()[0]]
        lines += [
            f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}"
            for job in area.JOBS
        ]
    return "\n".join(lines).replace("``", "")


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    areas: Sequence[types.ModuleType] = AREAS,
) -> None:
    """Run the job named in ``argv``, or list the jobs in ``areas`` if none is given."""
    parser = argparse.ArgumentParser(
        "tillhouse", description="Run a job. Without one, list all jobs."
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument(
        "job_arguments", nargs=argparse.REMAINDER, help="see tillhouse JOB --help"
    )
    args = parser.parse_args(argv)
    if args.job is None:
        print(format_job_list(areas))
        return

    job = jobs[args.job]
    options = vars(_build_job_parser(job).parse_args(args.job_arguments))
    output_dir = options.pop("save")
    file_format = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result_df = job(build_session(f"tillhouse {args.job}"), **options)
    if output_dir:
        write_files(result_df, output_dir, file_format, mode="fail")
    else:
        result_df.show(truncate=False)
