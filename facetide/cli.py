"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import inspect
import pkgutil
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from enum import EnumType
from importlib import import_module
from inspect import Parameter
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from facetide import queries
from facetide.plans import (
    emotion_windows,
    end_to_end,
    erasure,
    ingestion,
    loading,
    maintenance,
    repair,
    topic_compaction,
    training,
    word_count,
)
from facetide.session import get_session
from facetide.sources.dataset import register_views
from facetide.streaming import alerts, deliveries, kafka, panes, totals, windows
from facetide.streaming import ingestion as live_ingestion
from facetide.streaming.job import StreamJob


def get_standard_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in ``facetide.queries``, keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{info.name}")
        for info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _write_or_show(df: DataFrame, output: str | None, file_format: str) -> None:
    if output:
        df.write.save(output, file_format)
    else:
        df.show(truncate=80)


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a standard query on a data folder, and write its result to a new folder or show its first rows."""
    queries_by_name = get_standard_queries()
    if name not in queries_by_name:
        raise SystemExit(
            f"no query is called {name}; choose from: {', '.join(sorted(queries_by_name))}"
        )
    _write_or_show(queries_by_name[name](spark, data_dir), output, file_format)


def run_statement(
    spark: SparkSession,
    statement: str,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run Spark SQL over the tables of a data folder, and write its result to a new folder or show its first rows."""
    register_views(spark, data_dir)
    _write_or_show(spark.sql(statement), output, file_format)


COMMANDS = {
    "query": run_query,
    "sql": run_statement,
    "ingest": ingestion.ingest_uploads,
    "ingest-folder": ingestion.ingest_folder,
    "count-emotions": emotion_windows.count_emotions,
    "count-and-list-hits": emotion_windows.count_and_list_hits,
    "rebuild-panes": emotion_windows.rebuild_panes,
    "screen-messages": emotion_windows.screen_messages,
    "write-window-totals": emotion_windows.write_window_totals,
    "run-all": end_to_end.uploads_to_report,
    "count-words": word_count.count_words_in_files,
    "load-rows": loading.load_requests,
    "insert-names": loading.insert_standard_names,
    "compact": maintenance.compact_window_table,
    "compact-topic": topic_compaction.compact_topic,
    "erase": erasure.erase_listed_objects,
    "backfill": maintenance.backfill_windows,
    "export": maintenance.export_images,
    "upsert-images": maintenance.upsert_images,
    "sketch-paths": maintenance.sketch_paths,
    "list-retries": repair.list_retries,
    "republish": repair.republish_faces,
    "recover-images": repair.recover_images,
    "merge-stragglers": repair.merge_stragglers,
    "replay-quarantine": repair.replay_quarantine,
    "train-moods": training.train_moods,
    "train-emotions": training.train_emotion_model,
    "train-latency": training.train_latency_model,
    "stream-ingest": live_ingestion.start_ingestion,
    "stream-ingest-uris": live_ingestion.start_uri_ingestion,
    "stream-ingest-folder": live_ingestion.start_folder_ingestion,
    "stream-file-inventory": live_ingestion.start_file_inventory,
    "stream-windows": windows.start_emotion_windows,
    "stream-panes": panes.start_emotion_panes,
    "stream-sliding": windows.start_sliding_counts,
    "stream-expired": windows.start_expired_hits,
    "stream-all": windows.start_uploads_to_windows,
    "stream-alerts": alerts.start_alerts,
    "stream-deduplicate": deliveries.start_deduplication,
    "stream-matches": deliveries.start_response_matching,
    "stream-sessions": deliveries.start_upload_sessions,
    "stream-window-totals": totals.start_window_totals,
    "stream-grade-counts": totals.start_grade_counts,
    "stream-delays": totals.start_delay_quantiles,
    "stream-words": totals.start_word_counts,
    "stream-series": totals.start_series_statistics,
    "kafka-import": kafka.start_kafka_import,
    "kafka-export": kafka.start_kafka_export,
}


def _get_parameters(target: Callable) -> list[Parameter]:
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.name != "spark"
    ]


def _get_argparse_kwargs(param_type: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter type."""
    origin = get_origin(param_type)
    if origin is UnionType:
        return _get_argparse_kwargs(get_args(param_type)[0])
    if origin is Sequence:
        return {"type": get_args(param_type)[0], "nargs": "+"}
    if origin is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
    if isinstance(param_type, EnumType):
        return {"type": param_type, "choices": list(param_type)}
    return (
        {"action": BooleanOptionalAction}
        if param_type is bool
        else {"type": param_type}
    )


def _add_options(
    parser: ArgumentParser, target: Callable, defaults: object = None
) -> None:
    """Add an option for each parameter. Dataclasses such as ``Windowing`` expand to one option per field."""
    for param in _get_parameters(target):
        default = getattr(defaults, param.name, param.default)
        if is_dataclass(param.annotation):
            _add_options(parser, param.annotation, default)
            continue
        kwargs = (
            {"required": True}
            if default is Parameter.empty
            else {"default": default, "help": f"default: {default}"}
        )
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            **kwargs,
            **_get_argparse_kwargs(param.annotation),
        )


def _build_arguments(target: Callable, args: Namespace) -> dict[str, Any]:
    def resolve_argument(name: str, param_type: Any) -> Any:
        return (
            param_type(**_build_arguments(param_type, args))
            if is_dataclass(param_type)
            else getattr(args, name)
        )

    return {
        param.name: resolve_argument(param.name, param.annotation)
        for param in _get_parameters(target)
    }


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = ArgumentParser(
        prog="facetide", description="Face and emotion analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        summary = doc.partition("\n")[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=doc,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, awaiting termination if it starts a streaming job."""
    args = build_parser().parse_args(argv)
    job = COMMANDS[args.command]
    job_kwargs = _build_arguments(job, args)
    result = job(get_session(f"facetide {args.command}"), **job_kwargs)
    if isinstance(result, StreamJob):
        result.wait()
