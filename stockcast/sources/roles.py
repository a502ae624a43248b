"""Binding the date, store, item and sales roles of an upload to its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import ROLE_CANDIDATES, ROLE_OUTPUT_NAMES

ROLE_ORDER = ["date", "store", "item", "sales"]


class MissingRoleError(ValueError):
    """An upload lacks a column for one or more roles."""


def detect_roles(columns: list[str], overrides: dict[str, str] | None = None) -> dict[str, str]:
    """Map each role to a column name.

    Names compare trimmed and lower-cased.  For each role in turn, the first
    candidate equal to a free column name wins, else the first candidate
    contained in a free column name; a column serves one role at most.
    Explicit ``overrides`` (role -> column) take precedence.
    """
    overrides = dict(overrides or {})
    taken = set(overrides.values())
    roles: dict[str, str] = {}
    norm = {c: c.strip().lower() for c in columns}
    for role in ROLE_ORDER:
        if role in overrides:
            roles[role] = overrides[role]
            continue
        free = [c for c in columns if c not in taken]
        found = None
        for cand in ROLE_CANDIDATES[role]:
            found = next((c for c in free if norm[c] == cand), None)
            if found:
                break
        if found is None:
            for cand in ROLE_CANDIDATES[role]:
                found = next((c for c in free if cand in norm[c]), None)
                if found:
                    break
        if found is not None:
            roles[role] = found
            taken.add(found)
    missing = [r for r in ROLE_ORDER if r not in roles]
    if missing:
        raise MissingRoleError(f"no column found for role(s): {', '.join(missing)}")
    return roles


def normalize_columns(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Rename the four role columns to date, store_id, item_id, sales; others pass through.

    A column whose name a role column takes is kept as ``original_<name>``.
    """
    roles = detect_roles(df.columns, overrides)
    by_col = {col: ROLE_OUTPUT_NAMES[role] for role, col in roles.items()}
    role_cols = [F.col(f"`{roles[r]}`").alias(ROLE_OUTPUT_NAMES[r]) for r in ROLE_ORDER]
    kept = {c: f"original_{c}" if c in ROLE_OUTPUT_NAMES.values() else c for c in df.columns if c not in by_col}
    clash = [new for c, new in kept.items() if new != c and new in df.columns]
    if clash:
        raise ValueError(f"column name already in use: {', '.join(clash)}")
    others = [F.col(f"`{c}`").alias(new) for c, new in kept.items()]
    return df.select(*role_cols, *others)
