"""CSV reader and writer for the task dataset, preserving quotes, newlines and whitespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.sources.schemas import DATASET_COLUMNS, to_ddl

# Quotes are escaped by doubling, so no other character acts as an escape. Setting the line
# separator explicitly stops Spark from normalizing CRLFs inside quoted fields.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd '00:00:00'",
}

# pandas stores integer columns with nulls as floats, so its files contain values such as 1.0.
INTEGERS_AS_FLOATS = (
    "is_late",
    "days_late",
    "is_on_time",
    "completed_count",
    "late_count",
)

# The header row in each language, in column order. The tracker's own tools read the Spanish one.
HEADERS = {
    "en": tuple(DATASET_COLUMNS),
    "es": (
        "tarea_id",
        "titulo",
        "descripcion",
        "asignado_id",
        "prioridad",
        "puntos",
        "creado_en",
        "fecha_inicio",
        "fecha_fin",
        "fecha_limite",
        "dias_estimados",
        "dias_reales",
        "retraso",
        "retraso_dias",
        "completada",
        "en_tiempo",
        "texto_completo",
        "longitud_texto",
        "tiene_descripcion",
        "tareas_completadas",
        "avg_dias_reales",
        "avg_puntos",
        "tasa_retraso",
        "total_retrasos",
        "avg_retraso_dias",
        "diferencia_estimado_real",
        "dias_hasta_inicio",
        "dias_disponibles",
    ),
}


def write_dataset_csv(dataset: DataFrame, folder: str, language: str = "en") -> None:
    """Write the dataset to a new directory. Reading the files in name order preserves row order."""
    renamed_df = dataset.select(*DATASET_COLUMNS).toDF(*HEADERS[language])
    renamed_df.write.options(**CSV_OPTIONS).csv(folder)


def read_dataset_csv(
    spark: SparkSession, folder: str, language: str = "en"
) -> DataFrame:
    """Read the dataset from CSV, failing on a header mismatch or a malformed record.

    CSV cannot distinguish empty strings from nulls, so empty strings are read as null.
    """
    column_types = {**DATASET_COLUMNS, **dict.fromkeys(INTEGERS_AS_FLOATS, "double")}
    return (
        spark.read.schema(
            to_ddl(dict(zip(HEADERS[language], column_types.values(), strict=True)))
        )
        .options(
            **CSV_OPTIONS, multiLine="true", enforceSchema="false", mode="FAILFAST"
        )
        .csv(folder)
        .toDF(*DATASET_COLUMNS)
        .withColumns(
            {
                name: F.col(name).cast(DATASET_COLUMNS[name])
                for name in INTEGERS_AS_FLOATS
            }
        )
    )
