"""Streaming versions of the two scoring services, which score each request exactly once."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.errors import SourceError
from boardcast.models.basic import BasicModel
from boardcast.models.bundle import ModelBundle
from boardcast.models.scoring import answer_basic, score_slots
from boardcast.operators import history
from boardcast.operators.candidates import RESPONSE_SCHEMA, build_responses
from boardcast.operators.extended_features import build_request_slots
from boardcast.operators.joins import lookup_join
from boardcast.operators.lifecycle import LIFECYCLE_TABLES
from boardcast.operators.requests import accepted
from boardcast.sources.folder import FolderSource
from boardcast.sources.scratch import materialize_to_parquet
from boardcast.streaming.intake import (
    BASIC_SERVICE,
    EXTENDED_SERVICE,
    validate_new_requests,
)
from boardcast.streaming.moves import (
    COUNTED_TASKS,
    ASSIGNEE_TOTALS,
    make_transition_batch_handler,
    read_tracked_history,
    read_transition_stream,
)
from boardcast.streaming.runner import StreamSettings, run_stream
from boardcast.streaming.store import Table, BatchUpdate, has_table, read_table

BASIC_RESPONSES = Table.by_id(
    "answers",
    "request_id",
    "received_at timestamp_ntz, assignee_id bigint, days_to_due bigint, risk double, "
    "suggestion string",
)
EXTENDED_RESPONSES = Table.by_id("responses", "request_id", RESPONSE_SCHEMA)
HISTORY_USED = Table.by_id(
    "history_used",
    "request_id",
    "received_at timestamp_ntz, completed_count bigint, late_rate double, avg_actual_days double",
)


def serve_basic(
    source: FolderSource,
    model_path: str,
    path: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Score basic requests, write the results to ``path`` and return the stored responses."""
    model = BasicModel.load(source.spark, model_path)
    source.check(BASIC_SERVICE.deliveries)

    def process_batch(raw_requests: DataFrame, update: BatchUpdate) -> None:
        valid_requests = accepted(
            validate_new_requests(raw_requests, update, BASIC_SERVICE, BASIC_RESPONSES)
        )
        update.append(BASIC_RESPONSES, answer_basic(valid_requests, model))

    run_stream(source.stream(BASIC_SERVICE.deliveries), path, process_batch, settings)
    return read_table(source.spark, path, BASIC_RESPONSES)


def serve_extended(
    source: FolderSource,
    bundle_path: str,
    path: str,
    history_path: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Score extended requests, write the results to ``path`` and return the nested responses.

    Each batch reads its assignees' latest history from a stored table. If ``history_path`` is
    given, another stream maintains that table. Otherwise this stream updates it from the
    transitions that have arrived since its last batch, so no transition is read twice.
    """
    spark = source.spark
    bundle = ModelBundle.load(spark, bundle_path)
    source.check(EXTENDED_SERVICE.deliveries, *LIFECYCLE_TABLES)
    if history_path and not has_table(spark, history_path, ASSIGNEE_TOTALS):
        raise SourceError(f"no assignee history has been tracked at {history_path}")
    resolved_history_path = history_path or f"{path}/history"
    process_transitions = (
        None if history_path else make_transition_batch_handler(source)
    )

    def process_batch(raw_requests: DataFrame, update: BatchUpdate) -> None:
        if process_transitions:
            run_stream(
                read_transition_stream(source),
                resolved_history_path,
                process_transitions,
                replace(settings, interval=None),
            )
        slots = build_request_slots(
            accepted(
                validate_new_requests(
                    raw_requests, update, EXTENDED_SERVICE, EXTENDED_RESPONSES
                )
            )
        )
        current_history = read_tracked_history(spark, resolved_history_path, near=slots)
        update.append(
            EXTENDED_RESPONSES,
            build_responses(score_slots(slots, bundle, current_history), "request_id"),
        )

    run_stream(
        source.stream(EXTENDED_SERVICE.deliveries), path, process_batch, settings
    )
    return read_table(spark, path, EXTENDED_RESPONSES)


def _join_point_in_time_history(slots: DataFrame, update: BatchUpdate) -> DataFrame:
    """Join each request slot to its assignee's history as of the request time.

    For each assignee in ``slots``, only the completions since their earliest request are replayed.
    Earlier completions are aggregated into one baseline row, whose null timestamp sorts first.
    """
    assignees = materialize_to_parquet(
        slots.groupBy("assignee_id").agg(F.min("received_at").alias("since"))
    )
    min_received_at = assignees.agg(F.min("since").cast("string")).first()[0]
    is_recent = F.col("finished_at") >= F.lit(min_received_at).cast("timestamp_ntz")
    completions = history.build_task_counters(
        update.read(COUNTED_TASKS).filter(is_recent)
    )
    assignee_completions = lookup_join(completions, assignees, "assignee_id", "inner")
    recent_completions = materialize_to_parquet(
        assignee_completions.filter(F.col("finished_at") >= F.col("since")).drop(
            "since"
        )
    )
    totals = lookup_join(
        update.read(ASSIGNEE_TOTALS, near=assignees),
        assignees,
        "assignee_id",
        "left_semi",
    )
    baseline_totals = history.sum_counters(
        totals.unionByName(
            history.negate_counters(recent_completions), allowMissingColumns=True
        )
    )
    return history.with_point_in_time_history(
        slots,
        recent_completions.unionByName(baseline_totals, allowMissingColumns=True),
        time="received_at",
        row_id=F.xxhash64("request_id", "slot"),
    )


def serve_extended_live(
    source: FolderSource,
    bundle_path: str,
    path: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Score extended requests with point-in-time history while also streaming transitions.

    The history covers tasks finished strictly before the request time, based on the transitions
    received up to the request's batch. Responses are final: a late transition affects only later
    responses. Returns the responses, each with the history used for its current assignee.
    """
    bundle = ModelBundle.load(source.spark, bundle_path)
    source.check(EXTENDED_SERVICE.deliveries, *LIFECYCLE_TABLES)
    transition_stream = read_transition_stream(source)
    request_stream = source.stream(EXTENDED_SERVICE.deliveries)
    is_request = F.col("request_id").isNotNull()
    process_transitions = make_transition_batch_handler(source)

    def process_batch(events: DataFrame, update: BatchUpdate) -> None:
        process_transitions(
            events.filter(~is_request).select(*transition_stream.columns), update
        )
        raw_requests = events.filter(is_request).select(*request_stream.columns)
        if raw_requests.isEmpty():
            return
        valid_requests = accepted(
            validate_new_requests(
                raw_requests, update, EXTENDED_SERVICE, EXTENDED_RESPONSES
            )
        )
        slots = materialize_to_parquet(
            _join_point_in_time_history(build_request_slots(valid_requests), update)
        )
        # The point-in-time join scatters a request's slots across files that produce skewed tasks.
        # Repartition by request to balance scoring and build each response within a single task.
        scored_slots = score_slots(slots.repartition("request_id"), bundle)
        update.append(EXTENDED_RESPONSES, build_responses(scored_slots, "request_id"))
        history_used_cols = ("request_id", "received_at", *history.HISTORY_COLUMNS)
        update.append(
            HISTORY_USED, slots.filter(F.col("slot") == 0).select(*history_used_cols)
        )

    run_stream(
        transition_stream.unionByName(request_stream, allowMissingColumns=True),
        path,
        process_batch,
        settings,
    )
    history_used = read_table(source.spark, path, HISTORY_USED)
    return history_used.join(
        read_table(source.spark, path, EXTENDED_RESPONSES), "request_id"
    )
