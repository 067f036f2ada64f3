"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailsift.jobs import (
    access,
    entity_map,
    fields,
    ingest,
    link_tables,
    links,
    pages,
    sequences,
    training,
    vectors,
    wide_site,
)
from trailsift.plans.catalog import list_queries
from trailsift.session import build_session
from trailsift.sources.sinks import require_path_absent, write_table
from trailsift.storage import Paths
from trailsift.streaming import access as access_streams
from trailsift.streaming import links as link_streams
from trailsift.streaming import sessions as session_streams
from trailsift.streaming import vectors as vector_streams
from trailsift.streaming.runner import drain

BATCH_JOBS = (
    sequences.train_model,
    sequences.train_owner_models,
    sequences.merge_training_days,
    sequences.score_sessions,
    sequences.list_pair_probabilities,
    sequences.explain_scores,
    sequences.explain_scores_by_owner,
    ingest.ingest_link_logs,
    ingest.ingest_link_lines_by_header,
    ingest.ingest_quoted_link_lines,
    ingest.ingest_access_logs,
    ingest.load_entity_map,
    links.detect_growth,
    links.resolve_entities,
    links.detect_resolved_growth,
    links.detect_with_saved_map,
    links.trace_alerts,
    links.export_hub_graph,
    links.export_link_graph,
    fields.screen_fields,
    link_tables.build_hashed_graphs,
    link_tables.export_graph_core,
    link_tables.explain_merges,
    link_tables.audit_merges,
    link_tables.rewrite_link_log,
    link_tables.detect_daily_growth,
    link_tables.sketch_link_days,
    link_tables.estimate_link_fanout,
    link_tables.summarize_baseline,
    link_tables.screen_growth,
    entity_map.update_entity_map,
    access.split_access_log,
    access.export_org_graph,
    access.find_org_communities,
    access.measure_community_efficacy,
    access.measure_community_drift,
    access.measure_component_efficacy,
    pages.extract_transitions,
    pages.assemble_sequences,
    pages.build_vectors,
    pages.detect_odd_sessions,
    wide_site.detect_odd_sequences,
    vectors.validate_vectors,
    vectors.encode_vectors,
    vectors.score_held_out,
    vectors.flag_outliers,
    vectors.measure_detection,
    training.train_and_evaluate,
    training.train_resumably,
    training.sweep_settings,
    training.refine_network,
)

STREAMING_JOBS = (
    access_streams.ingest_sign_ins,
    access_streams.watch_shared_browsers,
    session_streams.score_arriving_sessions,
    session_streams.track_page_transitions,
    link_streams.watch_link_growth,
    link_streams.watch_hourly_sharing,
    link_streams.track_entity_map,
    vector_streams.score_arriving_vectors,
    vector_streams.learn_from_arrivals,
)


def _run_query(
    spark: SparkSession, query: Callable, data_dir: str, output: str
) -> DataFrame:
    require_path_absent(spark, output)
    return write_table(query(spark, data_dir), output)


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _argparse_kwargs(param_type: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter of type ``param_type``."""
    if param_type is bool:
        return {"action": "store_true"}
    if param_type == Paths:
        return {"nargs": "+", "metavar": "PATH"}
    if param_type is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if get_origin(param_type) is Mapping:
        return {"nargs": "+", "action": _StoreMapping, "metavar": "NAME=VALUE"}
    if get_origin(param_type) is Sequence:
        return {"nargs": "+", **_argparse_kwargs(get_args(param_type)[0])}
    return {"type": getattr(param_type, "parse", param_type)}


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(
        function.__name__.replace("_", "-"), help=summary, description=description
    )
    command.add_argument(
        "--conf",
        **_argparse_kwargs(Mapping[str, str]),
        default={},
        help="Spark settings",
    )
    return command


def _add_job(subparsers, job: Callable) -> argparse.ArgumentParser:
    command = _add_command(subparsers, job)
    command.set_defaults(job=job)
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        command.add_argument(
            f"--{name.replace('_', '-')}",
            **_argparse_kwargs(type_hints[name]),
            **option_kwargs,
        )
    return command


def _add_show_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--show", type=int, metavar="N", help="print N rows of the result"
    )


def _add_queries(subparsers) -> None:
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of the standard tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for query in list_queries():
        command = _add_command(query_subparsers, query)
        command.set_defaults(job=_run_query, query=query)
        command.add_argument("--data-dir", required=True)
        command.add_argument(
            "--output", required=True, help="the Parquet table to write"
        )
        _add_show_option(command)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all built-in jobs and queries."""
    parser = argparse.ArgumentParser(
        "trailsift", description="Find anomalies and resolve entities in activity logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in BATCH_JOBS:
        _add_show_option(_add_job(subparsers, job))
    for job in STREAMING_JOBS:
        _add_job(subparsers, job).add_argument(
            "--once", action="store_true", help="stop when no file is waiting"
        )
    _add_queries(subparsers)
    return parser


def build_batch_parser(
    program: str, description: str, jobs: Sequence[Callable]
) -> argparse.ArgumentParser:
    """Build a parser for custom batch ``jobs``, each taking a SparkSession followed by type-annotated parameters."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        _add_show_option(_add_job(subparsers, job))
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the job selected by ``argv``, using ``parser`` if given and the built-in parser otherwise."""
    arguments = vars((parser or build_parser()).parse_args(argv))
    job, spark_conf, show, once = (
        arguments.pop(name, None) for name in ("job", "conf", "show", "once")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trailsift").setLevel(logging.INFO)

    # By default, an idle stream polls its input directory 100 times per second.
    spark_conf = {"spark.sql.streaming.pollingDelay": "2s", **spark_conf}
    result = job(
        SparkSession.getActiveSession() or build_session(settings=spark_conf),
        **arguments,
    )
    if not isinstance(result, StreamingQuery):
        if show:
            result.show(show)
    elif once:
        drain(result)
    else:
        result.awaitTermination()
