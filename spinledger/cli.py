"""The command line: ``run`` a named query, do a ``task`` on a warehouse, or ``follow`` folders."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spinledger import tasks
from spinledger.queries import (
    charts,
    discovery,
    ingest,
    listening,
    sound,
    staging,
    streams,
    upkeep,
)
from spinledger.queries.workspace import open_warehouse
from spinledger.session import build_session
from spinledger.sources.inputs import Inputs
from spinledger.sources.scratch import scratch_scope
from spinledger.streaming import activity, ingestion
from spinledger.streaming import charts as live_charts

AREAS = (ingest, staging, upkeep, charts, listening, sound, discovery, streams)

# Maps each streaming job to its input sources.
STREAM_SOURCES = {
    ingestion.ingest_history: ["play_responses"],
    ingestion.load_staged_files: ["staged_files"],
    ingestion.listener_cursors: ["play_responses"],
    ingestion.latest_features: ["feature_responses"],
    ingestion.pair_plays_with_features: ["play_responses", "feature_responses"],
    activity.hourly_plays: ["play_responses"],
    activity.sessions: ["play_responses"],
    live_charts.top_tracks: ["play_history"],
    live_charts.trending_tracks: ["play_history"],
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every entry point in ``spinledger.queries``, keyed by name."""
    return {
        name: function
        for module in AREAS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# argparse options for each parameter type. Other types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    date: {"type": date.fromisoformat},
    datetime: {"type": _instant},
}


def _add_subcommand(
    subparsers, function: Callable, action: Callable
) -> argparse.ArgumentParser:
    summary = function.__doc__.splitlines()[0]
    command = subparsers.add_parser(
        function.__name__, help=summary, description=summary
    )
    command.set_defaults(function=function, action=action)
    return command


def _add_parameters(command: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each parameter after the session, required unless it has a default."""
    for param in list(inspect.signature(function).parameters.values())[1:]:
        is_required = param.default is param.empty
        default_kwargs = (
            {"required": True} if is_required else {"default": param.default}
        )
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(param.annotation, {})
        command.add_argument(
            f"--{param.name}".replace("_", "-"), **default_kwargs, **type_kwargs
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spinledger", description=__doc__)
    modes = parser.add_subparsers(required=True)

    query_parsers = modes.add_parser("run").add_subparsers(
        required=True, metavar="NAME"
    )
    for function in get_named_queries().values():
        command = _add_subcommand(query_parsers, function, _run)
        command.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
        _add_parameters(command, function)

    task_parsers = modes.add_parser("task").add_subparsers(
        required=True, metavar="NAME"
    )
    for function in tasks.TASKS:
        _add_parameters(_add_subcommand(task_parsers, function, _do), function)

    stream_parsers = modes.add_parser("follow").add_subparsers(
        required=True, metavar="NAME"
    )
    for function in STREAM_SOURCES:
        command = _add_subcommand(stream_parsers, function, _follow)
        command.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        command.add_argument("--warehouse-dir", required=True)
        command.add_argument("--progress-dir", help="by default inside the warehouse")
        command.add_argument(
            "--interval", help="such as '1 hour'; by default, stop when caught up"
        )
    return parser


def _do(spark: SparkSession, function: Callable, **arguments) -> None:
    with scratch_scope(spark):
        function(spark, **arguments)


def _run(
    spark: SparkSession, function: Callable, output: str | None, **arguments
) -> None:
    with scratch_scope(spark):
        result = function(spark, **arguments)
        if output:
            result.write.parquet(output)
        else:
            result.show()


def _follow(
    spark: SparkSession,
    function: Callable,
    data_dir: str,
    warehouse_dir: str,
    progress_dir: str | None,
    interval: str | None,
) -> None:
    inputs = Inputs(spark, data_dir)
    sources = [inputs.stream(name) for name in STREAM_SOURCES[function]]
    if function is ingestion.ingest_history:
        sources.append(lambda: inputs.track_features)
    warehouse = open_warehouse(spark, warehouse_dir, progress=progress_dir)
    function(*sources, warehouse, interval).awaitTermination()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session unless one is provided."""
    arguments = vars(_build_parser().parse_args(argv))
    arguments.pop("action")(spark or build_session(), **arguments)
