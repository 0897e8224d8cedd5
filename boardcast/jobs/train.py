"""Train the models from the source tables and publish them."""

from datetime import datetime

from boardcast.models.basic import BasicModel, BoostingSettings
from boardcast.models.bundle import ModelBundle
from boardcast.models.effort import NetworkSettings
from boardcast.models.forest import ForestSettings
from boardcast.models.training import TrainingResult, train_basic, train_extended
from boardcast.operators.lifecycle import LIFECYCLE_TABLES, logged_before
from boardcast.operators.training_sets import (
    build_basic_training_set,
    prepare_extended_tasks,
)
from boardcast.sources import files
from boardcast.sources.base import Source
from boardcast.sources.schemas import BOARD_TABLES
from boardcast.sources.versions import publishing


def _publish_model(source: Source, result: TrainingResult, path: str) -> None:
    with publishing(source.spark, path) as staging:
        result.model.save(source.spark, staging.folder)
        files.write_json(source.spark, f"{staging.folder}/report.json", result.report)


def publish_basic_model(
    source: Source,
    path: str,
    settings: BoostingSettings = BoostingSettings(),
    use_days_to_due: bool = True,
) -> TrainingResult[BasicModel]:
    """Train the basic model and overwrite ``path`` with the model and its ``report.json``."""
    training_df = build_basic_training_set(*source.read_all(BOARD_TABLES))
    result = train_basic(training_df, settings, use_days_to_due)
    _publish_model(source, result, path)
    return result


def publish_bundle(
    source: Source,
    path: str,
    forest: ForestSettings = ForestSettings(),
    network: NetworkSettings = NetworkSettings(),
    history_from_train: bool = False,
    until: datetime | None = None,
) -> TrainingResult[ModelBundle]:
    """Train the extended models and overwrite ``path`` with the bundle and its ``report.json``.

    If ``until`` is set, training only uses transitions logged before that time.
    """
    tasks_df, transitions_df, board_columns_df = source.read_all(LIFECYCLE_TABLES)
    transitions_df = (
        transitions_df.filter(logged_before(until)) if until else transitions_df
    )
    training_df = prepare_extended_tasks(tasks_df, transitions_df, board_columns_df)
    result = train_extended(training_df, forest, network, history_from_train)
    _publish_model(source, result, path)
    return result
