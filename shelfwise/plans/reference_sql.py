"""Reference SQL statements that state what the queries return.

Each statement is a plain SELECT over the landed tables registered as views under
their own names (shopper_feed, catalog_feed, shop_events, rec_log, ...). The shared
silver and gold definitions in `sql/medallion.sql` are prepended as common table
expressions, so each statement reads like a query over the gold tables. They are
used to test the Spark jobs against an independent SQL engine.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Files holding shared common table expressions rather than a statement.
SHARED = ("medallion", "features")


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def statement_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)


def reference_sql(name: str) -> str:
    """The complete statement for `name`, with the shared table definitions."""
    base = ",\n".join("\n".join(line for line in _text(shared).splitlines() if not line.startswith("--"))
                      for shared in SHARED)
    body = "\n".join(line for line in _text(name).splitlines() if not line.startswith("--"))
    return f"WITH {base}\nSELECT * FROM (\n{body}\n) AS result"
