"""Model training, prediction and evaluation on held-out tasks."""

import logging
from dataclasses import asdict, dataclass, replace
from typing import Any, Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.concurrency import run_concurrently
from boardcast.errors import InsufficientDataError
from boardcast.functions.advice import predicted_late
from boardcast.models.basic import BasicModel, BoostingSettings
from boardcast.models.bundle import ModelBundle
from boardcast.models.effort import EffortModel, NetworkSettings
from boardcast.models.forest import ForestSettings, ForestTrainer
from boardcast.operators import evaluation
from boardcast.operators.extended_features import build_assignee_index, encode
from boardcast.operators.partitioning import ensure_min_partitions
from boardcast.operators.sampling import (
    Split,
    held_out,
    split_train_test,
    stratified_split,
)
from boardcast.operators.training_sets import MIN_EXTENDED_ROWS, build_training_history
from boardcast.sources.scratch import checkpoint_rows, materialize_to_parquet

log = logging.getLogger(__name__)

Model = TypeVar("Model")


@dataclass(frozen=True)
class TrainingResult(Generic[Model]):
    """A fitted model with its train and test inputs, predictions and evaluation report."""

    model: Model
    inputs: DataFrame
    predictions: DataFrame
    report: dict[str, Any]


def _collect_metric_records(metrics: DataFrame) -> list[dict[str, Any]]:
    """Collect one model's small metrics DataFrame as a list of dicts for the report."""
    return [row.asDict() for row in metrics.drop("split").collect()]


def train_basic(
    training_set: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    use_days_to_due: bool = True,
) -> TrainingResult[BasicModel]:
    """Fit and evaluate the basic model on an 80/20 train/test split.

    ``days_to_due`` largely leaks the label, so an F1 score obtained with it only shows that
    training works. If ``use_days_to_due`` is false, it is held constant so no tree can split on it.
    """
    if not use_days_to_due:
        training_set = training_set.withColumn("days_to_due", F.lit(0))
    split = split_train_test(materialize_to_parquet(training_set), seed=settings.seed)
    if not split.balance.has_both:
        raise InsufficientDataError(
            "the basic model needs both late and on-time tasks to learn from"
        )
    split = replace(split, rows=ensure_min_partitions(split.rows))

    model = BasicModel.fit(split.train, split.train_balance, settings)
    predicted = predicted_late(F.col("risk")).alias("predicted")
    predictions = checkpoint_rows(
        model.score(split.rows).select("task_id", "is_late", "split", "risk", predicted)
    )
    [confusion] = _collect_metric_records(
        evaluation.compute_confusion_matrix(held_out(predictions), "split")
    )
    log.info("basic model: F1 %.3f on held-out tasks", confusion["f1"])
    report = {"class_balance": asdict(split.balance), "confusion": confusion}
    return TrainingResult(model, split.rows, predictions, report)


def prepare_extended(
    split: Split, history_from_train: bool = False
) -> tuple[Split, DataFrame]:
    """Add history and encoded features to a split of ``prepare_extended_tasks`` rows.

    Returns the encoded split and its assignee index. By default the history is computed over all
    rows, so it leaks the outcomes of the held-out tasks. ``history_from_train`` excludes them, for
    an unbiased estimate of performance on new tasks.
    """
    split = replace(split, rows=checkpoint_rows(split.rows))
    assignees = materialize_to_parquet(build_assignee_index(split.rows))
    history = build_training_history(split.train if history_from_train else split.rows)
    encoded = encode(split.rows, assignees, history)
    return replace(split, rows=checkpoint_rows(encoded)), assignees


def _predict_extended(bundle: ModelBundle, encoded: DataFrame) -> DataFrame:
    predicted = predicted_late(F.col("risk")).alias("predicted")
    return bundle.score(encoded).select(
        "task_id", "is_late", "actual_days", "split", "risk", predicted, "effort_days"
    )


def _build_extended_report(
    split: Split, bundle: ModelBundle, test_predictions: DataFrame
) -> dict[str, Any]:
    metric_fns = {
        "classes": lambda: evaluation.build_classification_report(
            test_predictions, "split"
        ),
        "confusion": lambda: evaluation.compute_confusion_matrix(
            test_predictions, "split"
        ),
        "risk_distribution": lambda: evaluation.compute_risk_distribution(
            test_predictions, "split"
        ),
        "reliability": lambda: evaluation.compute_reliability_curve(
            test_predictions, "split"
        ).orderBy("risk_bin"),
        "effort_error": lambda: evaluation.effort_error(test_predictions, "split"),
        "top_features": bundle.top_features,
    }
    metric_records = run_concurrently(
        test_predictions.sparkSession,
        [lambda fn=fn: _collect_metric_records(fn()) for fn in metric_fns.values()],
    )
    return {
        "class_balance": asdict(split.balance),
        "calibration_folds": len(bundle.risk.sigmoids or ()),
        "network_passes": bundle.effort.passes,
        **dict(zip(metric_fns, metric_records, strict=True)),
    }


def train_extended(
    tasks: DataFrame,
    forest_settings: ForestSettings = ForestSettings(),
    network_settings: NetworkSettings = NetworkSettings(),
    history_from_train: bool = False,
) -> TrainingResult[ModelBundle]:
    """Fit and evaluate the risk and effort models on one split of ``prepare_extended_tasks`` rows."""
    split = stratified_split(tasks, seed=forest_settings.seed)
    if split.balance.total < MIN_EXTENDED_ROWS:
        raise InsufficientDataError(
            f"the extended models need {MIN_EXTENDED_ROWS} finished tasks with a due date, "
            f"but there are {split.balance.total}"
        )
    split, assignees = prepare_extended(split, history_from_train)

    fit_fns = [
        lambda: ForestTrainer(split, assignees, forest_settings).calibrated(),
        lambda: EffortModel.fit(split.train, network_settings),
    ]
    bundle = ModelBundle(*run_concurrently(tasks.sparkSession, fit_fns), assignees)
    # The report only needs the held-out rows. Repartition them, as the split leaves them in a few
    # partitions. The training rows are scored lazily, when the caller reads them.
    test_predictions = checkpoint_rows(
        _predict_extended(bundle, held_out(split.rows).repartition("task_id"))
    )
    predictions = test_predictions.union(_predict_extended(bundle, split.train))
    report = _build_extended_report(split, bundle, test_predictions)
    for metric, value in report.items():
        log.info("extended models: %s %s", metric, value)
    return TrainingResult(bundle, split.rows, predictions, report)
