"""Run any query or job from the command line: ``python -m tillcast <job> --data-dir <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tillcast.features.holidays import TET_DATES, Holidays
from tillcast.models.trees import TreeSettings
from tillcast.models.tuning import Effort
from tillcast.plans import (
    baselines,
    estimates,
    feature_tables,
    features,
    forecasting,
    loading,
    questions,
    reports,
    streams,
    training,
    trend,
)
from tillcast.session import build_session
from tillcast.settings import PERIODS, Periods
from tillcast.sources.exports import export_csv

_COMMAND_MODULES = (
    loading,
    questions,
    reports,
    estimates,
    features,
    feature_tables,
    baselines,
    trend,
    training,
    forecasting,
    streams,
)

# Training settings exposed as CLI options: tuning counts, search ranges and the untuned model's hyperparameters.
_TUNING_COUNT_OPTIONS = {
    "trials": "settings to try per target",
    "patience": "trees without improvement that end a fit",
    "halvings": "times that poor trials are dropped early",
    "folds": "cross-validation folds",
}
_SEARCH_RANGES = ("tree_counts", "learning_rates")
_FIXED_SETTINGS = ("tree_count", "learning_rate", "max_depth")

# Job parameters exposed as CLI options, mapped to (type converter, help text).
_OPTIONS = {
    "data_dir": (str, "folder of the input tables"),
    "inbox_dir": (
        str,
        "folder in which the files of each feed arrive, one subfolder per table",
    ),
    "output_dir": (str, "folder for what the job stores and exports"),
    "cutoff": (date.fromisoformat, "first day that is not history"),
    "validation_start": (date.fromisoformat, "first day of the validation set"),
    "until": (date.fromisoformat, "last day to forecast in this run"),
    "sample_size": (int, "explain only this many holdout days per shop"),
    "folds": (int, "number of cross-validation folds"),
    "upper_limit": (float, "amount to which a forecast that runs away is cut"),
    "line_measure": (str, "SQL expression for what an order line is worth"),
}


def jobs(
    topics: Sequence[ModuleType] = _COMMAND_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in topics
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _add_tuning_arguments(subparser: argparse.ArgumentParser, usual: Effort) -> None:
    def add_option(
        name: str, default: object, help_text: str, **kwargs: object
    ) -> None:
        subparser.add_argument(
            _to_cli_flag(name),
            default=default,
            help=f"{help_text}; default: {default}",
            **kwargs,
        )

    for name, help_text in _TUNING_COUNT_OPTIONS.items():
        add_option(name, getattr(usual, name), help_text, type=int)
    for name in _SEARCH_RANGES:
        add_option(
            name,
            getattr(usual, name),
            "lowest and highest to try",
            type=type(getattr(usual, name)[0]),
            nargs=2,
        )
    for name in _FIXED_SETTINGS:
        add_option(
            name,
            getattr(usual.fixed, name),
            "of the untuned model",
            type=type(getattr(usual.fixed, name)),
        )


def _pop_tuning_config(args: dict) -> Effort:
    fixed_settings = TreeSettings(**{name: args.pop(name) for name in _FIXED_SETTINGS})
    counts = {name: args.pop(name) for name in _TUNING_COUNT_OPTIONS}
    return Effort(
        **counts,
        **{name: tuple(args.pop(name)) for name in _SEARCH_RANGES},
        fixed=fixed_settings,
    )


def build_parser(
    topics: Sequence[ModuleType] = _COMMAND_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Run a query or job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs(topics).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = inspect.signature(job).parameters
        for parameter, (arg_type, help_text) in _OPTIONS.items():
            if parameter in parameters:
                is_required = (
                    parameter == "output_dir"
                    or parameters[parameter].default is inspect.Parameter.empty
                )
                subparser.add_argument(
                    _to_cli_flag(parameter),
                    type=arg_type,
                    required=is_required,
                    default=argparse.SUPPRESS,
                    help=help_text,
                )
        if "effort" in parameters:
            _add_tuning_arguments(subparser, parameters["effort"].default)
        if "periods" in parameters:
            for field, default in asdict(PERIODS).items():
                subparser.add_argument(
                    _to_cli_flag(field),
                    type=date.fromisoformat,
                    default=default,
                    help=f"default: {default}",
                )
        if "options" in parameters:
            subparser.add_argument(
                "--sources",
                nargs="+",
                help="traffic sources to keep apart; default: all in the data",
            )
            subparser.add_argument(
                "--lunar-new-years",
                nargs="+",
                type=date.fromisoformat,
                default=[],
                help="after 2024",
            )
        subparser.add_argument(
            "--master", help="Spark master; by default the one given to spark-submit"
        )
        subparser.add_argument(
            "--export",
            metavar="FOLDER",
            help="export the result as CSV instead of showing its top",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, topics: Sequence[ModuleType] = _COMMAND_MODULES
) -> None:
    args = vars(build_parser(topics).parse_args(argv))
    job = jobs(topics)[args.pop("job")]
    master = args.pop("master")
    export_dir = args.pop("export")
    parameters = inspect.signature(job).parameters
    if "effort" in parameters:
        args["effort"] = _pop_tuning_config(args)
    if "periods" in parameters:
        args["periods"] = Periods(
            **{field: args.pop(field) for field in asdict(PERIODS)}
        )
    if "options" in parameters:
        args["options"] = replace(
            parameters["options"].default,
            sources=tuple(args.pop("sources") or ()) or None,
            holidays=Holidays((*TET_DATES, *args.pop("lunar_new_years"))),
        )

    result_df = job(build_session(master), **args)
    if export_dir:
        print(export_csv(result_df, export_dir))
    else:
        result_df.show(truncate=40)
