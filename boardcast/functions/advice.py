"""Threshold rules that map a delay risk to a recommended action."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action labels expected by API clients, and the risk threshold above which each is suggested.
OK = "ok"
REVIEW = "revisar"
KEEP = "mantener"
RAISE_PRIORITY = "subir_prioridad"
REASSIGN = "reasignar"
BASIC_ACTIONS = ((0.5, REVIEW), (0.7, RAISE_PRIORITY))
EXTENDED_ACTIONS = ((0.6, RAISE_PRIORITY), (0.8, REASSIGN))

# A task is predicted late above the first threshold and flagged by audits below the second.
LATE_RISK_THRESHOLD = 0.5
LOW_RISK_THRESHOLD = 0.3
# The risk reduction a candidate must exceed to justify reassigning the task.
REASSIGN_MARGIN = 0.15


def _exceeds(risk: Column, threshold: Column | float) -> Column:
    return (risk > threshold) & ~F.isnan(risk)


def _select_action(
    risk: Column, actions: Sequence[tuple[float, str]], default: str
) -> Column:
    action_expr = F.lit(default)
    for threshold, action in sorted(actions):
        action_expr = F.when(_exceeds(risk, threshold), action).otherwise(action_expr)
    return action_expr


def suggest_basic_action(
    risk: Column, actions: Sequence[tuple[float, str]] = BASIC_ACTIONS
) -> Column:
    """Return the basic service's suggested action. A null or NaN risk maps to ``OK``."""
    return _select_action(risk, actions, OK)


def suggest_extended_action(
    risk: Column, actions: Sequence[tuple[float, str]] = EXTENDED_ACTIONS
) -> Column:
    """Return the extended service's suggested action. A null or NaN risk maps to ``KEEP``."""
    return _select_action(risk, actions, KEEP)


def predicted_late(risk: Column) -> Column:
    """Return the predicted label: 1 for late, else 0."""
    return _exceeds(risk, LATE_RISK_THRESHOLD).cast("int")


def is_low_risk(risk: Column, threshold: float = LOW_RISK_THRESHOLD) -> Column:
    """Return the audit's low-risk warning flag; false for a null or NaN risk."""
    return F.coalesce(risk < threshold, F.lit(False))


def suggest_reassignment(
    risk: Column,
    best_risk: Column,
    best_assignee: Column,
    margin: float = REASSIGN_MARGIN,
) -> Column:
    """Return the best candidate if they reduce the risk by more than ``margin``, else null."""
    return F.when(_exceeds(risk, best_risk + margin), best_assignee)
