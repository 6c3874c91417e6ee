"""Reference SQL (DuckDB dialect) for queries whose result one SQL statement states.

Each ``sql/<query>.sql`` file computes the same result as the Spark job of
that name over the input tables registered as views under their table
names.  They serve as independent checks of the jobs, not as an execution
path.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("panelwright.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("panelwright.plans").joinpath("sql", f"{name}.sql").read_text()
