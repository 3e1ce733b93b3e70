"""Command-line interface: ``python -m inkledger <job> --data-dir DIR [options]``.

Each job is a subcommand whose options are its keyword parameters. Dates and the output directory are
required, so a scheduled run never falls back to an example date or to temporary storage.
"""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path
from typing import Any, get_args

from inkledger.dates import checked_day
from inkledger.jobs import discover_jobs
from inkledger.session import session_builder
from inkledger.sources.delimited import export_delimited
from inkledger.sources.workspace import cleanup_temp_dirs

_PREVIEW_ROWS = 40
_DATE_PARAMETERS = ("dt", "first", "last", "as_of", "arrived_from")
_DATE_LIST_PARAMETERS = ("cutoffs", "coverage_days", "publishing_days")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="inkledger", description="Reports on revenue sharing with publishers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--export", metavar="DIR", help="write the result there as delimited text"
        )
        subparser.add_argument(
            "--export-delimiter", default="\t", metavar="TEXT", help="default: a tab"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    name, default = parameter.name, parameter.default
    if name == "out_dir":
        return {
            "required": True,
            "help": "the folder for the job's tables and checkpoints",
        }
    if name in _DATE_PARAMETERS:
        return {
            "type": _parse_date_arg,
            "required": default is not None,
            "metavar": "YYYYMMDD",
        }
    if name in _DATE_LIST_PARAMETERS:
        return {
            "type": _parse_date_arg,
            "nargs": "*",
            "default": (),
            "metavar": "YYYYMMDD",
        }
    if name == "statement":
        return {
            "type": _read_text_arg,
            "required": True,
            "help": "SQL text, or @FILE to read it from a file",
        }
    if name == "aliases":
        return {"type": _parse_key_value_pairs, "metavar": "VIEW=TABLE,..."}
    if parameter.annotation is bool:
        return {"action": "store_true"}
    is_int = int in (parameter.annotation, *get_args(parameter.annotation))
    return {
        "type": int if is_int else str,
        "default": default,
        "help": "default: %(default)s",
    }


def _parse_date_arg(value: str) -> str:
    try:
        return checked_day(value)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _read_text_arg(value: str) -> str:
    return (
        Path(value[1:]).read_text(encoding="utf-8") if value.startswith("@") else value
    )


def _parse_key_value_pairs(value: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in value.split(","))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, export or preview its result, and clean up its temporary directories."""
    options = vars(build_parser().parse_args(argv))
    job, export_dir, delimiter = (
        options.pop(name) for name in ("job", "export", "export_delimiter")
    )
    spark = session_builder().getOrCreate()
    try:
        result = job(spark, **options)
        if export_dir is None:
            result.show(_PREVIEW_ROWS, truncate=40)
        else:
            print(
                f"{export_delimited(result, export_dir, delimiter)} records written to {export_dir}"
            )
    finally:
        cleanup_temp_dirs(spark)
