"""Command-line interface: one subcommand per job, plus ``query`` for the built-in queries.

A job's options are derived from its function signature, and its report is printed as one JSON line.
"""

import argparse
import inspect
import json
import os
import tempfile
import typing
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from typing import Any, Literal

from pyspark.sql import SparkSession

from hopweave.jobs import (
    components,
    exploration,
    learning,
    search,
    storage,
    streams,
    structure,
    triangles,
)
from hopweave.jobs.base import JobResult, publish_result
from hopweave.plans.checkpoints import LOCAL_SCRATCH_VARIABLE, scratch_scope
from hopweave.queries.catalog import QUERIES
from hopweave.session import build_session


def query(spark: SparkSession, name: str, data: str, output: str) -> JobResult:
    """Run a built-in query on a dataset directory and write the result."""
    if name not in QUERIES:
        raise SystemExit(
            f"there is no query {name!r}; `hopweave list-queries` shows them all"
        )
    return publish_result(QUERIES[name](spark, data), output, rows="count(*)")


JOBS: tuple[Callable[..., JobResult], ...] = (
    exploration.explore,
    exploration.vertex_metrics,
    search.hop_distances,
    search.search_forest,
    search.search_log,
    search.resumable_search,
    search.distance_index,
    search.cheapest_roots,
    components.list_components,
    components.count_components,
    components.extract_largest_component,
    components.store_labels,
    components.update_labels,
    triangles.count_triangles,
    triangles.count_triangles_by_lists,
    triangles.vertex_triangles,
    structure.layer_graph,
    structure.cut_graph,
    structure.color_vertices,
    storage.validate_files,
    storage.locate_malformed_lines,
    storage.load_edge_list,
    storage.export_edge_list,
    storage.partition_edges,
    storage.compare_strategies,
    storage.merge_edge_changes,
    storage.upsert_vertices,
    learning.predict_links,
    learning.infer_ages,
    learning.assign_roles,
    learning.embed_vertices,
    streams.ingest_files,
    streams.track_components,
    streams.track_degrees,
    streams.track_hours,
    streams.track_answers,
    streams.track_strong_edges,
    streams.track_triangles,
    streams.track_distances,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="hopweave", description="Graph analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            # A job's two sources may define the same option; register it only once.
            conflict_handler="resolve",
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    subparsers.add_parser(
        "list-queries", help="Show the ready-made queries."
    ).set_defaults(job=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its scratch tables on exit."""
    options = vars(build_parser().parse_args(argv))
    job = options["job"]
    if job is None:
        for name, query_fn in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return
    os.environ.setdefault(LOCAL_SCRATCH_VARIABLE, tempfile.gettempdir())
    spark = build_session(f"hopweave {job.__name__}")
    with scratch_scope(spark):
        print(json.dumps(job(spark, **_bind_arguments(job, options)).report))


def _get_cli_parameters(target: Callable) -> Iterator[inspect.Parameter]:
    return (
        p for p in inspect.signature(target).parameters.values() if p.name != "spark"
    )


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into their fields."""
    for parameter in _get_cli_parameters(target):
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type = parameter.annotation
        type_args = typing.get_args(param_type)
        if is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(param_type) is Literal:
            parser.add_argument(flag, choices=type_args, default=parameter.default)
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=param_type, required=True)
        else:
            parser.add_argument(
                flag, type=(type_args or [param_type])[0], default=parameter.default
            )


def _bind_arguments(target: Callable, options: dict[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        name = parameter.name
        param_type = parameter.annotation
        kwargs[name] = (
            param_type(**_bind_arguments(param_type, options))
            if is_dataclass(param_type)
            else options[name]
        )
    return kwargs
