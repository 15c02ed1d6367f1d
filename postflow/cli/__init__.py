"""Command-line interface: ``postflow [--config FILE] COMMAND [OPTIONS]``.

Any option can be set in a TOML config file. Top-level keys apply to every command that accepts the
option, a table named after a command applies only to that command, and the ``spark`` table holds Spark config.
Command-line arguments take precedence, followed by the command's table, then top-level keys.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Any

from postflow.cli.commands import COMMANDS
from postflow.cli.options import OPTIONS, StreamOptions
from postflow.metrics import logger
from postflow.session import build_session

# Injected command parameters that don't map to a single CLI option.
_SPARK, _STREAM = "spark", "stream"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Streaming commands block until the query terminates."""
    config_parser = argparse.ArgumentParser(
        prog="postflow", add_help=False, allow_abbrev=False
    )
    config_parser.add_argument(
        "--config", type=Path, help="a TOML file with defaults for the options"
    )
    config_path = config_parser.parse_known_args(argv)[0].config
    config = tomllib.loads(config_path.read_text("utf-8")) if config_path else {}
    if invalid_settings := _find_invalid_settings(config):
        config_parser.error(
            f"unknown or invalid settings in {config_path}: {', '.join(invalid_settings)}"
        )

    args = vars(_build_parser(config_parser, config).parse_args(argv))
    command_name = args["command"]
    if _SPARK in inspect.signature(COMMANDS[command_name]).parameters:
        logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
        logger.setLevel(logging.INFO)
        args[_SPARK] = build_session(f"postflow-{command_name}", config.get(_SPARK))
    _call(COMMANDS[command_name], args)


def _call(function: Callable, args: dict[str, Any]) -> Any:
    names = inspect.signature(function).parameters
    return function(
        **{
            name: _call(StreamOptions, args) if name == _STREAM else args[name]
            for name in names
        }
    )


def _build_parser(
    config_parser: argparse.ArgumentParser, config: dict[str, Any]
) -> argparse.ArgumentParser:
    summary = "Land, store, repair and study JSON streams of social posts."
    parser = argparse.ArgumentParser(
        "postflow", description=summary, parents=[config_parser], allow_abbrev=False
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        settings = config | config.get(name, {})
        for parameter in _get_option_parameters(command):
            _add_option(subparser, parameter, settings.get(parameter.name))
    return parser


def _get_option_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    for name, parameter in inspect.signature(function).parameters.items():
        if name == _STREAM:
            yield from _get_option_parameters(StreamOptions)
        elif name != _SPARK:
            yield parameter


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, config_value: object
) -> None:
    """Add the CLI option for a parameter. It is required unless the command or config file provides a default."""
    option_kwargs = dict(OPTIONS[parameter.name])
    if config_value is not None:
        # argparse applies the same type conversion to string defaults as to command-line arguments.
        option_kwargs["default"] = (
            config_value if isinstance(config_value, bool | list) else str(config_value)
        )
    elif parameter.default is parameter.empty:
        option_kwargs["required"] = True
    else:
        option_kwargs["default"] = parameter.default
    if option_kwargs.get("default"):
        option_kwargs["help"] += " (default: %(default)s)"
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **option_kwargs)


def _find_invalid_settings(config: dict[str, Any]) -> list[str]:
    """Return the config keys that are unknown or whose value isn't among the option's choices."""
    sections = {
        "": (
            {
                name: value
                for name, value in config.items()
                if name not in (*COMMANDS, _SPARK)
            },
            set(OPTIONS),
        )
    }
    for name in config.keys() & COMMANDS.keys():
        sections[f"{name}."] = config[name], {
            parameter.name for parameter in _get_option_parameters(COMMANDS[name])
        }
    return sorted(
        prefix + name
        for prefix, (settings, allowed_keys) in sections.items()
        for name, value in settings.items()
        if name not in allowed_keys
        or value not in OPTIONS[name].get("choices", [value])
    )
