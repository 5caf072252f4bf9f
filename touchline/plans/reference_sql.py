"""Reference SQL for DuckDB that states what each query returns.

Each ``sql/<query>.sql`` file defines a CTE named ``answer`` on top of the shared steps in
``sql/base.sql``, which clean the events of a CTE named ``source_events``. By default those are
the rows of ``game_events``; a query file with a header line ``-- source: <name>`` takes them
from ``sql/sources/<name>.sql`` instead (for example the log plus a JSON Lines delivery), and a
header line ``-- uses: <part>, ...`` adds the CTEs of ``sql/parts/<part>.sql`` (the parsed
delivery, the checked request log). With a header line ``-- earlier: <source>`` the daily tables over
that other source are there too, as ``earlier_<table>``. The statement reads the tables ``game_events``, ``country_zones``, ``event_lines`` and
``stat_requests`` as views of the same names. The SQL is written the direct way (ranking and lag
windows over whole groups), so comparing it with the Spark plans checks them independently.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE_FILE = "base.sql"
DEFAULT_SOURCE = "log"
DAILY_TABLES = ("registration_data", "session_data", "match_data")


def _header(body: str, key: str) -> list[str]:
    for line in body.splitlines():
        if not line.startswith("--"):
            break
        if line.startswith(f"-- {key}:"):
            return [v.strip() for v in line.split(":", 1)[1].split(",") if v.strip()]
    return []


def reference_sql(name: str) -> str:
    base = (SQL_DIR / BASE_FILE).read_text().rstrip()
    body = (SQL_DIR / f"{name}.sql").read_text().rstrip()
    source = (_header(body, "source") or [DEFAULT_SOURCE])[0]
    parts = [(SQL_DIR / "parts" / f"{p}.sql").read_text().rstrip() for p in _header(body, "uses")]
    parts.append((SQL_DIR / "sources" / f"{source}.sql").read_text().rstrip())
    for earlier in _header(body, "earlier"):
        steps = (SQL_DIR / "sources" / f"{earlier}.sql").read_text().rstrip()
        parts += [f"earlier_{table} AS (WITH {steps},\n{base} SELECT * FROM {table}_t)" for table in DAILY_TABLES]
    parts += [base, body]
    return "WITH " + ",\n".join(parts) + "\nSELECT * FROM answer"


def reference_queries() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != BASE_FILE)
    return {name: reference_sql(name) for name in names}
