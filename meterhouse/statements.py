"""Reference SQL statements that define the expected result of each query.

Each package stores them in its ``sql`` folder, in DuckDB's dialect. They are written for clarity
rather than scale, and serve as an independent check of the Spark code on small datasets.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent

# CTEs that statements can reference in addition to the source tables. Each may depend on earlier entries.
SHARED_CTES = (
    "deliveries",
    "trip_faults",
    "kept_deliveries",
    "kept_trips",
    "curated_trips",
    "dimension_keys",
    "warehouse_sizes",
)


def statement_names() -> list[str]:
    """List the queries that have a reference SQL statement."""
    return sorted(
        path.stem
        for path in _PACKAGE.glob("*/sql/*.sql")
        if path.stem not in SHARED_CTES
    )


def statement(name: str) -> str:
    """Return a query's reference SQL, ready to run against views of the source tables."""
    return prepend_shared_ctes(_read_sql(name))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on, directly or transitively."""
    ctes: list[str] = []
    for cte_name in reversed(SHARED_CTES):
        if any(re.search(rf"\b{cte_name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{cte_name} AS (\n{_read_sql(cte_name)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
