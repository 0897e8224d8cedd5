"""Validate that a saved model is complete before loading it."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from boardcast.errors import ModelNotFoundError
from boardcast.sources import files


def require_artifacts(
    spark: SparkSession, model_dir: str, artifacts: Iterable[str]
) -> None:
    """Raise ``ModelNotFoundError`` listing any artifacts missing from ``model_dir``."""
    missing = [
        artifact
        for artifact in artifacts
        if not files.exists(spark, f"{model_dir}/{artifact}")
    ]
    if missing:
        raise ModelNotFoundError(
            f"the model in {model_dir} lacks: {', '.join(missing)}"
        )
