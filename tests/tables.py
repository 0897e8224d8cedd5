"""Builders for small test tables. All names, texts and requests are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from boardcast.sources.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Synthetic strings that exercise quoting, whitespace and Unicode edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    '"',
    '""',
    "\\",
    'barra final \\"',
    "#sin comentario",
    "  con bordes\t",
    "\u3000\xa0Revisión ÑANDÚ\u2003\x85",
    'dijo "hola", y se fue',
    "dos\nlíneas\n",
    "ventana\r\nsegunda\r\n",
    "retorno\rsolo",
    "\r",
    'nulo\x00 "y" comillas',
    "revisio\u0301n an\u0303o m² 3.14 a_b x",
    "🚀 👩\u200d💻 设置页面 ПРОВЕРКА",
    "\ufeffmarca \u200bcero",
    "pago pago PAGO informe " * 400,
]


def add_file(folder: Path | str, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table. Columns missing from a row are written as null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLES[table].items()}
    )
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{uuid4().hex}.parquet")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to a folder and return its path. Omitted tables are empty."""
    for table in TABLES:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    """Read a table's rows with PyArrow, bypassing Spark."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def january_datetime(day: int, hour: int = 0) -> datetime:
    """Return a datetime in January 2025."""
    return datetime(2025, 1, day, hour)


def task(task_id: int, **fields) -> dict:
    """Build a task row, by default in project 1, created on 1 January and due on 3 January."""
    defaults = {
        "project_id": 1,
        "created_at": january_datetime(1),
        "due_date": date(2025, 1, 3),
    }
    return {"task_id": task_id, **defaults, **fields}


def move(
    task_id: int,
    column_id: int | None,
    changed_at: datetime,
    logged_at: datetime | None = None,
) -> dict:
    """Build a row of the transitions table."""
    return {
        "task_id": task_id,
        "to_column_id": column_id,
        "changed_at": changed_at,
        "logged_at": logged_at or changed_at,
    }


def make_request(
    request_id: int,
    body: str | dict | None,
    received_at: datetime = january_datetime(10),
) -> dict:
    """Build a raw request row, serializing a dict body to JSON."""
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return {"request_id": request_id, "received_at": received_at, "body": body_text}


# Project 1's final column is 12. Project 2 has two tied final columns; project 3 has one column.
BOARD_COLUMNS = [
    {"column_id": column_id, "project_id": project_id, "column_order": column_order}
    for column_id, project_id, column_order in [
        (10, 1, 1),
        (11, 1, 2),
        (12, 1, 3),
        (20, 2, 0),
        (21, 2, 20),
        (22, 2, 20),
        (2**40, 3, -5),
    ]
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all tables with nulls, ties, duplicates, huge ids and hot keys (a third of rows)."""
    rng = random.Random(7)
    choice = rng.choice
    assignee_ids = [1, 1, 1, 1, 1, None, None, -1, -7, 0, 2, 10, 99, 2**35]
    priorities = ["Alta", "Media", "Baja", None, "", "alta", "Media ", "Ａ", "🚀"]
    null_or_non_finite = [None, math.nan, math.inf]
    risks = [
        *null_or_non_finite,
        -0.1,
        1.5,
        0.0,
        0.2,
        0.29,
        0.3,
        0.45,
        0.5,
        0.6,
        0.7,
        0.8,
        1.0,
    ]
    efforts = [
        *null_or_non_finite,
        -math.inf,
        1e300,
        3e6,
        -8e5,
        -1.5,
        -0.0,
        0.5,
        2.5,
        2.5,
        3.5,
    ]
    candidate_lists = [None, [], [1], [2, 1, 2, -1, 555], [1, None]]
    task_ids = [-3, *range(1, 120), 2**33, 2**62]

    def random_timestamp() -> datetime:
        base_day = choice(
            [datetime(2024, 12, 29), datetime(2025, 3, 28), datetime(2025, 10, 24)]
        )
        offset = timedelta(
            hours=choice([0, 0, 2.5, 17]), microseconds=choice([0, 0, 0, 1, -1])
        )
        return base_day + timedelta(days=rng.randrange(4)) + offset

    def choose_skewed_id(ids: list) -> int:
        return ids[1] if rng.random() < 1 / 3 else choice(ids)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = (
            rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        return rng.sample(all_rows, len(all_rows))

    def random_task_fields() -> dict:
        texts = {
            "title": choice(EDGE_CASE_TEXTS),
            "description": choice(EDGE_CASE_TEXTS),
        }
        return {
            **texts,
            "priority": choice(priorities),
            "assigned_to": choice(assignee_ids),
        }

    def random_body() -> dict:
        fields = {
            "asignado_id": choice([*assignee_ids, 555, "2"]),
            "prioridad": choice(priorities),
            "puntos": choice([1, 2, 3.0, "8", 13, 0, -1, True, 2**63 - 1, 2.5, None]),
            "dias_hasta_vencer": choice([-5, 0, 4, None]),
            "dias_estimados": choice([0, 6, None]),
            "titulo": choice([*EDGE_CASE_TEXTS, "palabra nunca vista"]),
            "descripcion": choice(EDGE_CASE_TEXTS),
        }
        return {key: value for key, value in fields.items() if rng.random() < 0.92}

    def random_timestamp_text() -> str | None:
        valid = [
            "2025-03-04",
            " 2025-03-30 02:30:00 ",
            "2024-02-29T23:59:59",
            "0001-01-01",
        ]
        invalid = [
            "2025-02-30",
            "0000-01-01",
            "2025-03-04 24:00:00",
            "2025-3-4",
            "2025-03-04\n",
        ]
        malformed = [
            "2025-03-04 09:30",
            "2025-03-04 09:30:60",
            "2025-03-04t09:30:00",
            "٢٠٢٥-03-04",
        ]
        accepted = [*valid, "", None, "9999-12-31 23:59:59"]
        return choice(accepted if rng.random() < 0.85 else invalid + malformed)

    points_texts = [
        "3",
        " 2.5 ",
        ".5",
        "5.",
        "+1E1",
        "-1",
        "1e999",
        "3d",
        "2,5",
        "NaN",
        "",
        None,
    ]
    column_ids = [10, 10, 11, 12, 12, 20, 21, 22, 2**40, 404, None]
    return {
        "board_columns": BOARD_COLUMNS,
        "users": [
            {"user_id": user_id, "user_name": choice(["Ana", "Ana", "Beto", None])}
            for user_id in (-7, 0, 1, 2, 10, 77, 2**35)
        ],
        "tasks": [
            {
                "task_id": task_id,
                "project_id": choice([1, 1, 1, 2, 3, 4]),
                "points": choice([None, -1, 0, 1, 3, 8, 100, 2**31 - 1]),
                "due_date": choice(
                    [
                        None,
                        date(2099, 12, 31),
                        *(random_timestamp().date() for _ in range(6)),
                    ]
                ),
                "created_at": random_timestamp(),
                **random_task_fields(),
            }
            for task_id in task_ids
        ],
        "transitions": add_duplicates(
            [
                move(
                    choose_skewed_id([*task_ids, 500]),
                    choice(column_ids),
                    random_timestamp(),
                    random_timestamp(),
                )
                for _ in range(600)
            ]
        ),
        "basic_requests": add_duplicates(
            [
                make_request(request_id, random_body(), random_timestamp())
                for request_id in range(80)
            ]
        ),
        "extended_requests": add_duplicates(
            [
                make_request(
                    request_id,
                    {"t": random_body(), "candidates": choice(candidate_lists)},
                    random_timestamp(),
                )
                for request_id in range(80)
            ]
        ),
        "task_forecasts": [
            {
                "forecast_id": forecast_id,
                "task_id": choose_skewed_id([*task_ids, 500, None]),
                "model_version": (
                    choice(["m1", "m1", "m2", ""])
                    if forecast_id > 3
                    else f"rare{forecast_id}"
                ),
                "scored_at": random_timestamp() - timedelta(days=choice([0, 0, 200])),
                "logged_risk": choice(risks),
                "logged_margin": choice(
                    [None, math.nan, math.inf, -800.0, 0.0, 1.2, 800.0]
                ),
                "logged_effort": choice(efforts),
            }
            for forecast_id in range(700)
        ],
        "candidate_forecasts": add_duplicates(
            [
                {
                    "call_id": call_id,
                    "slot": slot,
                    "scored_at": random_timestamp(),
                    "assignee_id": choice([*assignee_ids, 77, 555]),
                    "logged_risk": choice(risks),
                    "logged_effort": choice(efforts),
                }
                for call_id in range(60)
                for slot in range(150 if call_id == 1 else rng.randrange(1, 9))
            ]
        ),
        "task_imports": [
            {
                "import_id": import_id,
                "assignee_id": choice([*assignee_ids, 555]),
                "points_text": choice([*points_texts, "3\n", "0x10", "1f", "."]),
                **{
                    f"{prefix}_text": random_timestamp_text()
                    for prefix in ("created", "start", "finish", "due")
                },
                **random_task_fields(),
            }
            for import_id in range(200)
        ],
    }
