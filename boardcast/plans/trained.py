"""Artifact paths for the models trained by the built-in queries.

Training and scoring are separate jobs that share a model path. The built-in queries take no such
path, so they use one in the application's scratch directory, keyed by a fingerprint of the input
tables. A scoring query trains a model only if none has been published at that path yet.
"""

import hashlib

from boardcast.jobs.train import publish_basic_model, publish_bundle
from boardcast.operators.lifecycle import LIFECYCLE_TABLES
from boardcast.sources import files
from boardcast.sources.folder import FolderSource
from boardcast.sources.schemas import BOARD_TABLES
from boardcast.sources.scratch import get_scratch_root
from boardcast.sources.versions import get_current_version


def _build_artifact_path(
    source: FolderSource, prefix: str, tables: tuple[str, ...]
) -> str:
    source.check(*tables)
    fingerprints = [
        (path, files.get_path_fingerprint(source.spark, path))
        for path in map(source.path, tables)
    ]
    digest = hashlib.sha256(repr(fingerprints).encode()).hexdigest()
    return f"{get_scratch_root(source.spark)}/{prefix}-{digest}"


def basic_model_path(source: FolderSource) -> str:
    """Return the path where the basic model for the source tables is published."""
    return _build_artifact_path(source, "basic-model", BOARD_TABLES)


def bundle_path(source: FolderSource) -> str:
    """Return the path where the model bundle for the source tables is published."""
    return _build_artifact_path(source, "bundle", LIFECYCLE_TABLES)


def get_trained_basic_model_path(source: FolderSource) -> str:
    """Return the basic model path for the source tables, training the model first if needed."""
    path = basic_model_path(source)
    if not get_current_version(source.spark, path):
        publish_basic_model(source, path)
    return path


def get_trained_bundle_path(source: FolderSource) -> str:
    """Return the bundle path for the source tables, training the bundle first if needed."""
    path = bundle_path(source)
    if not get_current_version(source.spark, path):
        publish_bundle(source, path)
    return path
