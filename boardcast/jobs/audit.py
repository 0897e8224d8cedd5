"""Audit the board tables, the stored tasks and their assignees."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from boardcast.operators import audits
from boardcast.operators.integrity import build_integrity_report
from boardcast.operators.lifecycle import read_lifecycle
from boardcast.sources.base import Source
from boardcast.sources.schemas import BOARD_TABLES
from boardcast.sources.scratch import materialize_to_parquet
from boardcast.sources.versions import publishing


def audit_board(
    source: Source,
    output_path: str,
    task_ids: Collection[int] | None = None,
    assignee_ids: Collection[int] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the audit at ``output_path`` and return its tables keyed by folder name.

    ``task_ids`` filters the ``tasks`` table and ``assignee_ids`` filters ``assignee_tasks``.
    Rates and integrity checks always cover the full dataset.
    """
    source.check(*BOARD_TABLES)
    lifecycle_df = materialize_to_parquet(read_lifecycle(source))
    tables = {
        "tasks": audits.build_task_audit(lifecycle_df, source.read("users"), task_ids),
        "assignee_tasks": audits.get_assignee_task_history(lifecycle_df, assignee_ids),
        "delay_ranking": audits.delay_ranking(lifecycle_df),
        "totals": audits.compute_history_totals(lifecycle_df),
        "integrity": build_integrity_report(*source.read_all(BOARD_TABLES)),
    }
    with publishing(source.spark, output_path) as staging:
        return {
            name: materialize_to_parquet(df, f"{staging.folder}/{name}")
            for name, df in tables.items()
        }
