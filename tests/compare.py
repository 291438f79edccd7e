"""Comparing a Spark result with a DuckDB statement over the same catalogue tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("image_manifest", "url_responses", "image_files", "image_embeddings", "search_queries",
          "train_history", "model_logits", "class_dictionary")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6) if not math.isnan(v) else "nan")
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return ("t", v.replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", "" if v is None else str(v), v is None)


def _close(a, b, tol) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return _norm(a) == _norm(b)
    return a == b


def rows_match(spark_rows, duck_rows, tol: float = 1e-6) -> tuple[bool, str]:
    left = sorted((tuple(r) for r in spark_rows), key=lambda r: tuple(_norm(v) for v in r))
    right = sorted((tuple(r) for r in duck_rows), key=lambda r: tuple(_norm(v) for v in r))
    if len(left) != len(right):
        return False, f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            return False, f"first difference: {a!r:.300} against {b!r:.300}"
    return True, ""
