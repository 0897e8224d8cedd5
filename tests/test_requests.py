"""Test request validation and request features against pure Python reference implementations."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boardcast.functions import json_values
from boardcast.jobs.score import validate_requests
from boardcast.operators.requests import accepted, validate_basic, validate_extended
from boardcast.plans import assignees_sql, features, features_sql, requests, text_sql
from boardcast.sources.folder import FolderSource
from boardcast.sources.versions import resolve_current_folder
from tests.brute_force import PARSERS, count_terms, read_valid_requests
from tests.comparison import (
    assert_same_rows,
    run_duckdb_query,
    get_executed_plan,
    collect_by_key,
    collect_records,
)
from tests.tables import january_datetime, read_rows, make_request, write_tables

# Synthetic JSON values that are deliberately malformed or cover edge cases.
VALUES = [
    *"5 5.0 5e0 50e-1 -0 -0.0 5.5 1e-1 1e400 01 +5 .5 NaN Infinity true false null".split(),
    *"9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809".split(),
    *"9223372036854775807.0 9.3e18 -9.3e18 1e18 9.223372036854775808e18".split(),
    *'"5" "+5" "-007" "5.0" "5e0" "" "true" "5_0" "٥" "9223372036854775808" "[1]"'.split(),
    *'[] [5] [1,"2",3.0,true] [1,null] [1,"x"] [[1]] {} {"a":1,"a":2}'.split(),
    '" 5"',
    '"5\\n"',
    '"\\u00f1\\ud83d\\ude80\\u0000"',
    '"raw\ttab"',
    "'single'",
]
TASK_JSON = '{"prioridad":"Alta","puntos":3}'
REQUEST_JSON = f'{{"t":{TASK_JSON}}}'
REQUEST_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "5",
        '"{}"',
        "{}",
        "{",
        "puntos=3",
        f"[{REQUEST_JSON}]",
        f"\ufeff{REQUEST_JSON}",
    ),
    *(
        f"{REQUEST_JSON}{suffix}"
        for suffix in (" \r\n", " x", "}", "]", ",", ",1", REQUEST_JSON, ',"x"]', "//c")
    ),
    *(
        f'{{"t":{t}}}'
        for t in ("null", "5", f"[{TASK_JSON}]", '"{\\"puntos\\":1}"', '{"puntos":1}')
    ),
    f'{{"t":5,"t":{TASK_JSON}}}',
    f'{{"t":{TASK_JSON},"t":5}}',
    f'{{"T":{TASK_JSON},"PUNTOS":"x"}}',
    f'{{"\\u0074":{TASK_JSON},"otro":{{"puntos":"x","puntos":[]}}}}',
    f'{{"t":{TASK_JSON},}}',
    '{"puntos":"x","puntos":4}',
    '{"puntos":4,"puntos":null}',
    *(f'{{"t":{TASK_JSON},"candidates":{value}}}' for value in VALUES),
    *(
        f'{{"{key}":{value},"t":{{"prioridad":"Baja","puntos":2,"{key}":{value}}}}}'
        for key in (
            "asignado_id",
            "prioridad",
            "puntos",
            "dias_estimados",
            "descripcion",
        )
        for value in VALUES
    ),
]
VALIDATION_QUERIES = {
    "basic": requests.basic_request_validation,
    "extended": requests.extended_request_validation,
}


@pytest.fixture(scope="module")
def borderline(tmp_path_factory):
    rows = [
        make_request(request_id, body) for request_id, body in enumerate(REQUEST_BODIES)
    ] * 2
    folder = tmp_path_factory.mktemp("bodies")
    return write_tables(folder, basic_requests=rows, extended_requests=rows)


@pytest.mark.parametrize("service", VALIDATION_QUERIES)
@pytest.mark.parametrize("tables", ["borderline", "awkward", "medium"])
def test_validation_matches_python_parser(spark, request, service, tables):
    folder = request.getfixturevalue(tables)
    bodies = {
        row["request_id"]: row["body"]
        for row in read_rows(folder, f"{service}_requests")
    }
    actual = collect_by_key(VALIDATION_QUERIES[service](spark, folder), "request_id")
    assert actual.keys() == bodies.keys()
    for row in actual.values():
        body = bodies[row.pop("request_id")]
        is_valid = row.pop("is_valid")
        error = row.pop("error")
        expected = PARSERS[service](body)
        assert row == (expected or dict.fromkeys(row)), body
        assert is_valid is (expected is not None), body
        assert error is None if is_valid else error, body


def test_quarantine_preserves_body_and_lists_all_errors(spark, tmp_path):
    invalid_request = make_request(
        2, {"t": {"puntos": "cinco", "titulo": None}, "candidates": 4}
    )
    folder = write_tables(
        tmp_path,
        extended_requests=[
            make_request(1, REQUEST_JSON),
            invalid_request,
            invalid_request,
        ],
    )
    output_path = str(tmp_path / "checked")
    validate_requests(
        FolderSource(spark, folder).read("extended_requests"),
        validate_extended,
        output_path,
    )

    expected_errors = [
        "t.prioridad is required",
        "t.puntos is not an integer",
        "t.titulo is null",
        "candidates is not an array of integers",
    ]
    quarantine_df = spark.read.parquet(
        f"{resolve_current_folder(spark, output_path)}/quarantine"
    )
    assert collect_records(quarantine_df) == [
        {**invalid_request, "error": "; ".join(expected_errors)}
    ]
    reasons = collect_by_key(
        requests.request_rejection_reasons(spark, folder), "service", "reason"
    )
    assert {key: row["request_count"] for key, row in reasons.items()} == {
        ("extended", error): 1 for error in expected_errors
    }


def test_filtering_valid_requests_does_not_reparse_json(spark, small):
    valid_df = accepted(
        validate_basic(FolderSource(spark, small).read("basic_requests"))
    )
    assert "parseJson" not in get_executed_plan(valid_df)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_rejection_reasons_include_first_and_last_seen_timestamps(spark, tmp_path):
    cases = [
        (1, "{", 5),
        (2, "{", 2),
        (2, "{", 2),
        (3, "[", 9),
        (4, "[]", 7),
        (5, "{}", 1),
    ]
    request_rows = [
        make_request(request_id, body, january_datetime(day))
        for request_id, body, day in cases
    ]
    reasons_df = requests.request_rejection_reasons(
        spark, write_tables(tmp_path, basic_requests=request_rows)
    )
    assert sorted(map(tuple, reasons_df.collect())) == [
        ("basic", "body is not JSON", 3, january_datetime(2), january_datetime(9)),
        (
            "basic",
            "body is not a JSON object",
            1,
            january_datetime(7),
            january_datetime(7),
        ),
    ]


@pytest.mark.parametrize("tables", ["awkward", "small"])
def test_basic_request_features(spark, request, tables):
    folder = request.getfixturevalue(tables)
    idf = {
        row["term"]: row["idf"]
        for row in run_duckdb_query(folder, text_sql.TEXT_VOCABULARY)
    }
    priorities = {
        row["priority"] or "" for row in read_rows(folder, "tasks") if row["due_date"]
    }

    expected = []
    for request_id, payload in read_valid_requests(folder, "basic").items():
        term_counts = count_terms(payload["full_text"])
        tfidf = {
            term: count * idf[term]
            for term, count in term_counts.items()
            if term in idf
        }
        feature_entries = [
            ("priority", payload["priority"], payload["priority"] in priorities),
            *(
                ("number", name, payload[name])
                for name in ("assignee_id", "points", "days_to_due")
            ),
            *(
                ("term", term, w / math.hypot(*tfidf.values()))
                for term, w in tfidf.items()
            ),
        ]
        expected += [
            dict(
                request_id=request_id,
                block=block,
                feature_name=name,
                feature_value=float(value),
            )
            for block, name, value in feature_entries
            if value
        ]
    assert len(Counter(row["block"] for row in expected)) == 3
    assert_same_rows(features.basic_request_features(spark, folder), expected)


@pytest.mark.parametrize("tables", ["awkward", "small"])
def test_extended_request_features(spark, request, tables):
    folder = request.getfixturevalue(tables)
    history_rows = run_duckdb_query(folder, assignees_sql.ASSIGNEE_SERVING_HISTORY)
    history_by_assignee = {
        row.pop("assignee_id"): row for row in history_rows if row["assignee_id"] != -1
    }
    default_history = {"completed_count": 0, "late_rate": 0.0, "avg_actual_days": 0.0}
    one_hot_features = [
        row
        for row in run_duckdb_query(folder, features_sql.FEATURE_CATALOG)
        if row["feature_index"] > 8
    ]
    assignee_index = {
        row["assignee_id"]: row["feature_index"] - 9 for row in one_hot_features
    }

    expected = [
        {
            "request_id": request_id,
            "slot": slot,
            "assignee_id": assignee_id,
            "points": float(payload["points"]),
            "estimated_days": float(payload["estimated_days"]),
            "text_length": 0,
            **history_by_assignee.get(assignee_id, default_history),
            "is_alta": int(payload["priority"] == "Alta"),
            "is_baja": int(payload["priority"] == "Baja"),
            "is_media": int(payload["priority"] not in ("Alta", "Baja")),
            "user_index": assignee_index.get(assignee_id),
            "sent_text_length": len(f"{payload['title']} {payload['description']}"),
        }
        for request_id, payload in read_valid_requests(folder, "extended").items()
        for slot, assignee_id in enumerate(
            [payload["assignee_id"], *(payload["candidates"] or [])]
        )
    ]
    assert_same_rows(features.extended_request_features(spark, folder), expected)


def test_numeric_arrays_skip_per_element_parsing(spark, monkeypatch):
    expected = {
        "[7, -1, 7, 100.0]": [7, -1, 7, 100],
        f"[{2**63 - 1}, {-(2**63)}]": [2**63 - 1, -(2**63)],
        f"[1, {2**63}]": None,
        str(list(range(20_000))): list(range(20_000)),
    }
    monkeypatch.setattr(
        json_values, "as_integer", lambda item: F.raise_error("item").cast("long")
    )
    json_df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed_df = json_df.select("text", json_values.as_integers(F.parse_json("text")))
    assert dict(parsed_df.collect()) == expected
