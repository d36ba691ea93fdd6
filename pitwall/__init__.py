"""pitwall: motorsport analytics on Spark.

Typed ingestion of landed feed payloads, lap and standings analytics,
rolling form features, driver profiles, podium and qualifying models with
per-feature attributions, and championship odds, all as DataFrame jobs over
many series and seasons at once.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """The DuckDB statement stating what query ``name`` returns, if one is written.

    Each statement lives in ``<name>.sql`` beside the code that computes the
    query and reads the stored tables as views under their own names, with
    every parameter at its default.
    """
    for path in _ROOT.rglob(f"{name}.sql"):
        return path.read_text()
    return None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
