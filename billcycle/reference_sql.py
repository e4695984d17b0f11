"""SQL statements of what queries return, for checking the Spark jobs.

Each `<query>.sql` file beside a module states, in DuckDB SQL over the
billing tables registered as views under their own names, the result of the
query of that name for the example billing period. They are written
independently of the DataFrame code (subqueries where the jobs use joins),
so the two do not share a mistake.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every `.sql` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
