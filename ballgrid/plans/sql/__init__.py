"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named after the query it states and reads the raw tables as
views of the same names. The test-suite runs them with DuckDB and compares the
results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
