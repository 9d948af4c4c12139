"""SQL statements (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file sits in a ``sql`` folder beside the module whose job it
describes and is named after that job.  The statements read the input tables
as views named after them; they exist to check the Spark jobs, not to run them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = (_ROOT / "operators" / "sql", _ROOT / "plans" / "sql", _ROOT / "streaming" / "sql")


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def read_sql(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)
