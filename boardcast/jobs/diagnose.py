"""Score stored tasks with a saved bundle for model diagnostics and backlog planning."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from boardcast.models.bundle import ModelBundle
from boardcast.models.scoring import (
    score_audit_rows,
    diagnose_assignees,
    explode_named_inputs,
    recommend_backlog_reassignments,
    replay,
)
from boardcast.operators.audits import filter_by_ids
from boardcast.operators.extended_features import FEATURE_NAMES
from boardcast.operators.lifecycle import LIFECYCLE_TABLES, read_lifecycle
from boardcast.operators.training_sets import prepare_extended_tasks
from boardcast.sources.base import Source
from boardcast.sources.schemas import BOARD_TABLES
from boardcast.sources.scratch import materialize_to_parquet
from boardcast.sources.versions import publishing

log = logging.getLogger(__name__)


def replay_predictions(
    bundle_path: str,
    source: Source,
    output_path: str,
    task_ids: Collection[int] | None = None,
) -> DataFrame:
    """Replay the bundle on the given tasks (all by default) and overwrite ``output_path``.

    The output contains the ``predictions`` and a ``features`` table listing the features and
    assignee ids that the bundle expects.
    """
    bundle = ModelBundle.load(source.spark, bundle_path)
    source.check(*LIFECYCLE_TABLES)
    with publishing(source.spark, output_path) as staging:
        bundle.catalog().write.parquet(f"{staging.folder}/features")
        log.info(
            "the bundle expects %s and one flag per assignee",
            list(FEATURE_NAMES.values()),
        )
        predictions_df = replay(*source.read_all(LIFECYCLE_TABLES), bundle, task_ids)
        return materialize_to_parquet(predictions_df, f"{staging.folder}/predictions")


def diagnose_bundle(
    bundle_path: str,
    source: Source,
    output_path: str,
    task_ids: Collection[int] | None = None,
    loose_rows: DataFrame | None = None,
) -> DataFrame:
    """Run bundle diagnostics on the given tasks (all by default) and optional spreadsheet rows.

    Overwrites ``output_path`` with the bundle's ``features``, each row's ``scores`` (also returned)
    and named ``inputs``, and the ``assignees`` with their mean risk and actual late rate. One-hot
    assignee features come from the bundle, regardless of who has joined or left since training.
    """
    bundle = ModelBundle.load(source.spark, bundle_path)
    tasks_df, transitions_df, board_columns_df, users_df = source.read_all(BOARD_TABLES)
    with publishing(source.spark, output_path) as staging:
        audit_df = score_audit_rows(
            filter_by_ids(tasks_df, "task_id", task_ids), loose_rows, bundle
        )
        scores_df = materialize_to_parquet(audit_df, f"{staging.folder}/scores")
        finished_tasks_df = prepare_extended_tasks(
            tasks_df, transitions_df, board_columns_df
        )
        tables = {
            "features": bundle.catalog(),
            "inputs": explode_named_inputs(scores_df),
            "assignees": diagnose_assignees(finished_tasks_df, users_df, bundle),
        }
        for name, df in tables.items():
            df.write.parquet(f"{staging.folder}/{name}")
    return scores_df


def plan_backlog(bundle_path: str, source: Source, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with reassignment ``recommendations`` for open tasks."""
    bundle = ModelBundle.load(source.spark, bundle_path)
    source.check(*BOARD_TABLES)
    with publishing(source.spark, output_path) as staging:
        recommendations_df = recommend_backlog_reassignments(
            read_lifecycle(source), source.read("users"), bundle
        )
        return materialize_to_parquet(
            recommendations_df, f"{staging.folder}/recommendations"
        )
