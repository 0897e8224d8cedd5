"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from boardcast.errors import BoardcastError, SourceError
from boardcast.jobs import (
    audit,
    backtest,
    diagnose,
    export,
    imports,
    refresh,
    score,
    snapshot,
    train,
)
from boardcast.plans.catalog import all_queries
from boardcast.session import build_session
from boardcast.sources.base import Source
from boardcast.sources.dataset_csv import HEADERS
from boardcast.sources.folder import FolderSource
from boardcast.sources.jdbc import JdbcSource
from boardcast.sources.versions import resolve_current_folder, publishing
from boardcast.streaming import forecasts, intake, moves, scoring
from boardcast.streaming.runner import StreamSettings

log = logging.getLogger("boardcast")

JobHandler = Callable[[Source, argparse.Namespace], object]

OPTIONS = {
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--source": {
        "required": True,
        "help": "a folder of Parquet tables, a snapshot or a jdbc: URL",
    },
    "--jdbc-options": {
        "type": Path,
        "help": "a JSON file of JDBC options, such as the login",
    },
    "--output": {"required": True, "help": "where the result is published"},
    "--model": {
        "required": True,
        "help": "where the trained model or bundle was published",
    },
    "--limit": {"type": int, "help": "export only this many tasks, lowest ids first"},
    "--language": {
        "choices": sorted(HEADERS),
        "default": "en",
        "help": "of the CSV header",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "use only moves logged before this time",
    },
    "--task-ids": {"type": int, "nargs": "+", "help": "only these tasks"},
    "--assignee-ids": {
        "type": int,
        "nargs": "+",
        "help": "list only these assignees' tasks",
    },
    "--no-days-to-due": {
        "action": "store_true",
        "help": "omit the input that leaks the label",
    },
    "--history-from-train": {
        "action": "store_true",
        "help": "keep held-out tasks out of history",
    },
    "--use-text-length": {
        "action": "store_true",
        "help": "feed the real text length instead of 0",
    },
    "--history": {
        "help": "the output of stream-history, to read instead of tracking the moves"
    },
    "--interval": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "--bucket-ids": {
        "type": int,
        "default": StreamSettings.bucket_ids,
        "help": "ids per bucket",
    },
    "--with-imports": {
        "action": "store_true",
        "help": "also audit the spreadsheet rows",
    },
    "--trained-at": {
        "type": datetime.fromisoformat,
        "nargs": 2,
        "required": True,
        "metavar": ("OLD", "RETRAINED"),
        "help": "the two moments up to which the bundles know the log",
    },
}
COMMON_OPTIONS = ("--source", "--jdbc-options", "--output")
STREAM_OPTIONS = ("--interval", "--bucket-ids")


def _require_folder_source(source: Source) -> FolderSource:
    if not isinstance(source, FolderSource):
        raise SourceError("this job reads a folder of Parquet tables, not a database")
    return source


def _make_stream_handler(
    job: Callable[..., DataFrame], *option_names: str
) -> JobHandler:
    """Return a handler that runs a streaming job with its source, option values and settings."""

    def handler(source: Source, args: argparse.Namespace) -> None:
        settings = StreamSettings(args.interval, args.bucket_ids)
        job(
            _require_folder_source(source),
            *(getattr(args, name) for name in option_names),
            settings=settings,
        )

    return handler


def _publish_query(source: Source, args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](
        source.spark, _require_folder_source(source).folder
    )
    with publishing(source.spark, args.output) as staging:
        result_df.write.parquet(f"{staging.folder}/{args.name}")


# Maps each subcommand to its (description, command-specific options, handler).
COMMANDS: dict[str, tuple[str, Sequence[str], JobHandler]] = {
    "snapshot": (
        "check the board tables and copy them to Parquet",
        (),
        lambda source, args: snapshot.take_snapshot(source, args.output).show(
            100, truncate=False
        ),
    ),
    "export": (
        "write the task dataset as CSV, with its report",
        ("--limit", "--language"),
        lambda source, args: export.export_dataset(
            source, args.output, args.limit, args.language
        ),
    ),
    "report": (
        "write the delivery report",
        (),
        lambda source, args: export.publish_delivery_report(
            source, args.output
        ).summary.show(vertical=True),
    ),
    "refresh": (
        "merge newly logged moves into the stored dataset",
        ("--until",),
        lambda source, args: refresh.refresh_dataset(source, args.output, args.until),
    ),
    "audit": (
        "audit tasks, assignees and the tables' integrity",
        ("--task-ids", "--assignee-ids"),
        lambda source, args: audit.audit_board(
            source, args.output, args.task_ids, args.assignee_ids
        ),
    ),
    "date-imports": (
        "parse the dates of spreadsheet rows",
        (),
        lambda source, args: imports.compute_import_durations(
            source.read("task_imports"), args.output
        ),
    ),
    "train-basic": (
        "train and publish the basic delay model",
        ("--no-days-to-due",),
        lambda source, args: train.publish_basic_model(
            source, args.output, use_days_to_due=not args.no_days_to_due
        ),
    ),
    "train-extended": (
        "train and publish the risk and effort models",
        ("--history-from-train", "--until"),
        lambda source, args: train.publish_bundle(
            source,
            args.output,
            history_from_train=args.history_from_train,
            until=args.until,
        ),
    ),
    "score-basic": (
        "answer the table of basic requests",
        ("--model",),
        lambda source, args: score.score_basic_requests(
            args.model, source.read_checked("basic_requests"), args.output
        ),
    ),
    "score-extended": (
        "answer the table of extended requests",
        ("--model", "--use-text-length"),
        lambda source, args: score.score_extended_requests(
            args.model,
            source.read_checked("extended_requests"),
            source,
            args.output,
            args.use_text_length,
        ),
    ),
    "diagnose": (
        "replay the bundle on stored tasks",
        ("--model", "--task-ids"),
        lambda source, args: diagnose.replay_predictions(
            args.model, source, args.output, args.task_ids
        ),
    ),
    "diagnose-bundle": (
        "show tasks, spreadsheet rows and assignees as a saved bundle sees them",
        ("--model", "--task-ids", "--with-imports"),
        lambda source, args: diagnose.diagnose_bundle(
            args.model,
            source,
            args.output,
            args.task_ids,
            source.read_checked("task_imports") if args.with_imports else None,
        ),
    ),
    "backtest": (
        "compare an old and a retrained bundle on later tasks",
        ("--trained-at",),
        lambda source, args: backtest.backtest_retraining(
            source, *args.trained_at, args.output
        ),
    ),
    "plan-backlog": (
        "recommend who should take over risky open tasks",
        ("--model",),
        lambda source, args: diagnose.plan_backlog(args.model, source, args.output),
    ),
    "stream-milestones": (
        "keep every card's start and finish current",
        STREAM_OPTIONS,
        _make_stream_handler(moves.track_milestones, "output"),
    ),
    "stream-history": (
        "keep the assignees' serving history current",
        STREAM_OPTIONS,
        _make_stream_handler(moves.track_assignee_history, "output"),
    ),
    "stream-forecasts": (
        "keep each model's daily figures current",
        STREAM_OPTIONS,
        _make_stream_handler(forecasts.monitor_forecasts, "output"),
    ),
    "stream-intake": (
        "validate, route and count arriving requests",
        STREAM_OPTIONS,
        _make_stream_handler(intake.take_in_requests, "output"),
    ),
    "serve-basic": (
        "answer basic requests as they arrive",
        ("--model", *STREAM_OPTIONS),
        _make_stream_handler(scoring.serve_basic, "model", "output"),
    ),
    "serve-extended": (
        "answer extended requests as they arrive",
        ("--model", "--history", *STREAM_OPTIONS),
        _make_stream_handler(scoring.serve_extended, "model", "output", "history"),
    ),
    "serve-live": (
        "answer extended requests with the history of their moment, while moves arrive too",
        ("--model", *STREAM_OPTIONS),
        _make_stream_handler(scoring.serve_extended_live, "model", "output"),
    ),
    "query": (
        "run a ready-made query and write its result as Parquet",
        ("name",),
        _publish_query,
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="boardcast", description="Kanban delivery analytics."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, (description, options, job) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for option in (*COMMON_OPTIONS, *options):
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(job=job)
    return parser


def open_source(
    spark: SparkSession, location: str, jdbc_options: Path | None = None
) -> Source:
    """Return a source for the JDBC database, snapshot or Parquet folder at ``location``."""
    if location.startswith("jdbc:"):
        options = json.loads(jdbc_options.read_text()) if jdbc_options else {}
        return JdbcSource(spark, location, options)
    return FolderSource(spark, resolve_current_folder(spark, location))


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"boardcast {args.command}")
    try:
        args.job(open_source(spark, args.source, args.jdbc_options), args)
    except BoardcastError as exc:
        log.error("%s", exc)
        return 1
    log.info("published %s", resolve_current_folder(spark, args.output))
    return 0
