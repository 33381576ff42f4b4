"""Command-line interface: ``python -m quizmill JOB DATA_DIR [options]``, one subcommand per job."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Sequence
from pathlib import Path
from pkgutil import resolve_name

from quizmill.catalog import JOBS
from quizmill.operators.inference import CallPolicy
from quizmill.session import build_session
from quizmill.streaming.runner import TriggerConfig

# Type converter and help text for parameters that are not plain strings or numbers.
_OPTIONS = {
    "bank_dir": (
        str,
        "folder of the bank and all outputs; without it, a trial on a fresh bank",
    ),
    "model": (
        lambda name: resolve_name(name)(),
        "MODULE:FACTORY that returns the Model to ask",
    ),
    "converter": (resolve_name, "MODULE:FACTORY that returns the converter"),
    "properties": (
        lambda path: json.loads(Path(path).read_text()),
        "JSON file of JDBC properties",
    ),
}

# Dataclass parameters that are built from several command-line options.
_OPTION_GROUPS = {
    "policy": (
        CallPolicy,
        {"rate": float, "pause_seconds": float, "questions_per_task": int},
    ),
    "pace": (
        TriggerConfig,
        {"files_per_batch": int, "every": str, "sweep_seconds": int},
    ),
}


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name in _OPTION_GROUPS:
        config_cls, fields = _OPTION_GROUPS[parameter.name]
        group = subparser.add_argument_group(parameter.name, inspect.getdoc(config_cls))
        for field, arg_type in fields.items():
            group.add_argument(_format_flag(field), type=arg_type)
        return
    if parameter.default is False:
        subparser.add_argument(_format_flag(parameter.name), action="store_true")
        return
    required = parameter.default is parameter.empty
    has_default = not required and parameter.default is not None
    fallback = (
        (type(parameter.default), f"default: {parameter.default}")
        if has_default
        else (str, None)
    )
    arg_type, help_text = _OPTIONS.get(parameter.name, fallback)
    subparser.add_argument(
        _format_flag(parameter.name), type=arg_type, required=required, help=help_text
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each subcommand from its job's signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="quizmill", description="Run a question bank job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="folder of Parquet datasets, or a tree of exam files"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; by default it is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show its result or write it to Parquet."""
    args = vars(build_parser().parse_args(argv))
    options = {name: value for name, value in args.items() if value is not None}
    job = JOBS[options.pop("job")]
    output = options.pop("output", None)
    for name, (config_cls, fields) in _OPTION_GROUPS.items():
        if overrides := {
            field: options.pop(field) for field in fields if field in options
        }:
            defaults = getattr(options.get("model"), name, config_cls())
            options[name] = dataclasses.replace(defaults, **overrides)
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
