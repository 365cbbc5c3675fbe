"""Reference SQL for the jobs, written for DuckDB over the stored tables.

Beside the code of a job lies ``<job>.sql``: plain SQL over views named after
the tables, stating what the job of that name returns.  The tests run it in
DuckDB and compare its rows with the Spark job's, so each file is an
independent second statement of the job's rules.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ["operators", "plans", "streaming", "sources"]


def _files() -> dict[str, Path]:
    found = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            found[path.stem] = path
    return found


def load(name: str) -> str:
    """Text of the reference SQL of job ``name``."""
    return _files()[name].read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all jobs with reference SQL."""
    return sorted(_files())
