"""Reference SQL (DuckDB dialect) stating what each query returns, used as an independent check.

Each stage lives in `sql/<stage>.sql` and reads either the raw tables or
earlier stages by name (its `-- depends:` line). `composed_sql` inlines the
stages a query needs as common table expressions, so the result runs against
views of the four raw tables only.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
RAW_TABLES = ("permit_filings", "tax_lots", "transit_stops", "property_sales")


@lru_cache(maxsize=None)
def stage_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def stage_dependencies(name: str) -> list[str]:
    for line in stage_sql(name).splitlines():
        if line.startswith("-- depends:"):
            return [d.strip() for d in line.split(":", 1)[1].split(",") if d.strip()]
    return []


def available_stages() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _ordered_stages(name: str, seen: list[str]) -> list[str]:
    for dep in stage_dependencies(name):
        if dep not in RAW_TABLES and dep not in seen:
            _ordered_stages(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def composed_sql(name: str) -> str:
    """A single statement for stage `name` over the raw tables."""
    order = _ordered_stages(name, [])
    ctes = [f"{stage} AS (\n{_body(stage)}\n)" for stage in order[:-1]]
    body = _body(name)
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"


def _body(name: str) -> str:
    lines = [ln for ln in stage_sql(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
