"""Ingest task rows from spreadsheets."""

from pyspark.sql import DataFrame

from boardcast.operators.imports import import_durations, find_unparseable_imports
from boardcast.sources.scratch import materialize_to_parquet
from boardcast.sources.versions import publishing


def compute_import_durations(imports_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with task ``durations`` and a ``quarantine`` of unparseable rows."""
    with publishing(imports_df.sparkSession, output_path) as staging:
        find_unparseable_imports(imports_df).write.parquet(
            f"{staging.folder}/quarantine"
        )
        return materialize_to_parquet(
            import_durations(imports_df), f"{staging.folder}/durations"
        )
