"""DuckDB reference SQL of the indicator queries, used to test them.

Each ``<query>.sql`` states what the query returns over the feeds registered
as views under their table names.  Shared CTEs live in fragment files and are
spliced in where a query writes ``{fragment_name}``.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent
_FRAGMENTS = ("kept_cases", "kept_doses", "facility_days")


def _fragment(name: str) -> str:
    path = _DIR / f"{name}.sql"
    if not path.exists():
        return ""
    lines = [ln for ln in path.read_text().splitlines() if not ln.startswith("--")]
    return "\n".join(lines)


def reference_sql(query: str) -> str:
    """The reference SQL of ``query`` with its fragments spliced in."""
    text = (_DIR / f"{query}.sql").read_text()
    for frag in _FRAGMENTS:
        token = "{" + frag + "}"
        if token in text:
            text = text.replace(token, _fragment(frag))
    return text


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in _FRAGMENTS)
