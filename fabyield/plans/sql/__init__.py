"""Reference SQL (DuckDB) stating what each report returns, for testing the Spark jobs.

``landing_units.sql`` writes the bronze and silver rules as plain SQL common
table expressions; each ``<report>.sql`` adds the final query of one report.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
PRELUDE = "landing_units"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """The full DuckDB query of report ``name`` over the landing tables."""
    body = (_HERE / f"{name}.sql").read_text()
    prelude = (_HERE / f"{PRELUDE}.sql").read_text()
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    body = "\n".join(lines).strip()
    if not body.startswith(","):
        body = "\n" + body
    return prelude.rstrip() + body + "\n"
