"""Command-line interface with one subcommand per job, plus ``query`` for the built-in queries."""

from __future__ import annotations

import inspect
import pkgutil
import sys
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from modelkeel import plans
from modelkeel.commands import COMMANDS, Call, Command
from modelkeel.errors import InputError, SettingsError
from modelkeel.session import build_session
from modelkeel.settings import Settings
from modelkeel.sources.workspace import Workspace


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "run_key": {
        "required": True,
        "help": "names this run; the same key resumes it instead of repeating it",
    },
    "apply": {
        "action": "store_true",
        "help": "act on the decisions; without it they are only recorded",
    },
    "only": {
        "type": int,
        "nargs": "+",
        "metavar": "MODEL_ID",
        "help": "move just these models, not the whole fleet",
    },
    "run_ids": {
        "nargs": 2,
        "required": True,
        "metavar": ("A", "B"),
        "help": "the runs to compare",
    },
    "released": {
        "action": "store_true",
        "help": "use the models trained and promoted in the workspace",
    },
    "csv_folder": {
        "help": "read the CSV files below this folder instead of a table of lines"
    },
    "bins": {
        "type": int,
        "nargs": "+",
        "default": (),
        "metavar": "N",
        "help": "numbers of PSI bins for CSV files",
    },
    "effective_at": {
        "type": _utc_time,
        "help": "serve the new version for requests from then on (default: at once)",
    },
    "hour": {
        "type": _utc_time,
        "help": "the hour to run, such as 2025-03-04T02 (default: the request log's last)",
    },
    "every": {
        "help": 'keep running at this interval, such as "1 minute" (default: stop when caught up)'
    },
    "files_per_trigger": {
        "type": int,
        "help": "the most files to take into one micro-batch",
    },
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``plans`` modules, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    )
    return {
        name: function
        for module in (
            import_module(f"{plans.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_job_arguments(parser: ArgumentParser, command: Command) -> None:
    parser.add_argument(
        "--workspace", required=True, help="the folder that the job writes to"
    )
    parser.add_argument(
        "--data", help="the folder that holds the input tables as <name>.parquet"
    )
    parser.add_argument(
        "--config",
        type=Path,
        help="a TOML file of settings; options take precedence over it",
    )
    for table in command.tables:
        parser.add_argument(
            _to_cli_flag(table), metavar="PATH", help="this table, if it lies elsewhere"
        )
    for option in command.options:
        parser.add_argument(_to_cli_flag(option), **_OPTIONS[option])
    for section in command.sections:
        defaults = getattr(Settings(), section)
        group = parser.add_argument_group(f"[{section}]", inspect.getdoc(defaults))
        for name, default in asdict(defaults).items():
            if isinstance(default, bool):
                kwargs = {"action": BooleanOptionalAction}
            elif isinstance(default, tuple):
                kwargs = {"type": int, "nargs": "+", "metavar": "N"}
            else:
                kwargs = {"type": type(default), "metavar": "VALUE"}
            group.add_argument(
                _to_cli_flag(name),
                dest=f"{section}.{name}",
                help=f"default: {default}",
                **kwargs,
            )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(
        prog="modelkeel",
        description="Spark jobs for the life cycle of tabular classifiers.",
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, command in COMMANDS.items():
        help_text = command.run.__doc__
        _add_job_arguments(
            subcommands.add_parser(name, help=help_text, description=help_text), command
        )

    queries = discover_queries()
    query_parser = subcommands.add_parser(
        "query",
        help="Run a ready-made query.",
        epilog="\n".join(
            f"{name}\n    {function.__doc__}"
            for name, function in sorted(queries.items())
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name",
        choices=sorted(queries),
        metavar="NAME",
        help="one of the queries listed below",
    )
    query_parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds the input tables as <name>.parquet",
    )
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser


def read_settings(options: Namespace) -> Settings:
    """Load the default settings, overridden by the config file and then by CLI options."""
    overrides: dict[str, dict] = {}
    for key, value in vars(options).items():
        section, _, name = key.partition(".")
        if name and value is not None:
            overrides.setdefault(section, {})[name] = value
    return Settings.from_toml(
        options.config.read_text() if options.config else ""
    ).updated(overrides)


def _run_command(options: Namespace) -> DataFrame:
    if options.command == "query":
        return discover_queries()[options.name](build_session(), options.data)
    settings = read_settings(options)
    spark = build_session(f"modelkeel {options.command}")
    return COMMANDS[options.command].run(
        Call(spark, Workspace(spark, options.workspace), settings, options)
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 2 for invalid settings or inputs."""
    options = build_parser().parse_args(argv)
    try:
        result = _run_command(options)
    except (InputError, SettingsError) as error:
        print(f"modelkeel: {error}", file=sys.stderr)
        return 2
    if getattr(options, "output", None):
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
    return 0
