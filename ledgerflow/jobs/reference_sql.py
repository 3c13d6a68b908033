"""Reference SQL of the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside the job modules is a DuckDB query over the
source tables registered as views under their own names. Tests run it next to
the Spark job on the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
