"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` reads the input tables as views named after them. A line
``-- include: <fragment>`` is replaced by the fragment's text, which holds
shared CTEs. The test suite compares the jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    """The statement for job ``name`` with its includes expanded."""
    out = []
    for line in (HERE / f"{name}.sql").read_text().splitlines():
        if line.startswith("-- include: "):
            out.append((HERE / "fragments" / f"{line.split(': ', 1)[1].strip()}.sql").read_text().rstrip())
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql"))
