"""Pure Python reference implementations of logic that cannot be expressed in SQL."""

import json
import re
from collections import Counter
from decimal import Decimal

from tests.tables import read_rows


def _parse_integer(value) -> int:
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
        value = int(value)
    if (
        isinstance(value, int | Decimal)
        and -(2**63) <= value < 2**63
        and value == int(value)
    ):
        return int(value)
    raise ValueError(value)


def _text(value) -> str:
    if not isinstance(value, str):
        raise ValueError(value)
    return value


def _parse_or_default(default, parser, value):
    return default if value is None else parser(value)


def _parse_object(value) -> dict:
    if not isinstance(value, dict):
        raise ValueError(value)
    return value


def _parse_integer_list(value) -> list[int]:
    if not isinstance(value, list):
        raise ValueError(value)
    return [_parse_integer(item) for item in value]


def _parse_json_body(body: str | None) -> dict:
    return _parse_object(
        json.loads(body or "", parse_float=Decimal, parse_constant=_parse_integer)
    )


def parse_basic(body: str | None) -> dict | None:
    """Parse a basic request into its model inputs, or return None if it is invalid."""
    try:
        payload = _parse_json_body(body)
        texts = [
            _parse_or_default("", _text, payload.get(key))
            for key in ("titulo", "descripcion")
        ]
        return {
            "assignee_id": _parse_or_default(
                -1, _parse_integer, payload.get("asignado_id")
            ),
            "priority": _parse_or_default("", _text, payload.get("prioridad")),
            "points": _parse_or_default(0, _parse_integer, payload.get("puntos")),
            "days_to_due": _parse_or_default(
                0, _parse_integer, payload.get("dias_hasta_vencer")
            ),
            "full_text": " ".join(texts),
        }
    except ValueError:
        return None


def parse_extended(body: str | None) -> dict | None:
    """Parse an extended request into its fields, or return None if it is invalid."""
    try:
        payload = _parse_json_body(body)
        task = _parse_object(payload.get("t"))
        points = _parse_integer(task.get("puntos"))
        return {
            "assignee_id": _parse_or_default(
                None, _parse_integer, task.get("asignado_id", -1)
            ),
            "priority": _text(task.get("prioridad")),
            "points": points,
            "estimated_days": _parse_or_default(
                points, _parse_integer, task.get("dias_estimados")
            ),
            "title": _text(task.get("titulo", "")),
            "description": _text(task.get("descripcion", "")),
            "candidates": _parse_or_default(
                None, _parse_integer_list, payload.get("candidates")
            ),
        }
    except ValueError:
        return None


PARSERS = {"basic": parse_basic, "extended": parse_extended}


def read_valid_requests(data_dir: str, service: str) -> dict[int, dict]:
    """Return a service's valid requests keyed by id, with parsed fields and ``received_at``."""
    raw_requests = read_rows(data_dir, f"{service}_requests")
    parsed_requests = ((row, PARSERS[service](row["body"])) for row in raw_requests)
    return {
        row["request_id"]: {**fields, "received_at": row["received_at"]}
        for row, fields in parsed_requests
        if fields
    }


def count_terms(text: str) -> Counter:
    """Return the term frequencies of a text."""
    return Counter(re.findall(r"\w{2,}", text.lower()))


def roc_auc(rows: list[dict], score_col: str = "risk") -> float:
    """Compute ROC AUC as the share of (late, on-time) pairs where the late task scores higher."""
    late_counts, on_time_counts = (
        Counter(row[score_col] for row in rows if row["is_late"] == label)
        for label in (1, 0)
    )
    concordant_pairs, on_time_below = 0.0, 0
    for value in sorted(late_counts.keys() | on_time_counts.keys()):
        concordant_pairs += late_counts[value] * (
            on_time_below + on_time_counts[value] / 2
        )
        on_time_below += on_time_counts[value]
    return concordant_pairs / (late_counts.total() * on_time_counts.total())
