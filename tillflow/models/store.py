"""Atomic, versioned model storage, so scoring jobs never read a partially written model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillflow.sources.files import Location, VersionedDirectory
from tillflow.sources.snapshots import snapshot_path


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save ``model`` as the current version at ``path``. Previous versions are retained."""
    model_dir = Location(spark, path)
    with model_dir.staging() as staging_dir:
        model.write().session(spark).save(staging_dir.path)
        VersionedDirectory(model_dir).replace(staging_dir)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version from ``path``."""
    return PipelineModel.read().session(spark).load(snapshot_path(spark, path))
