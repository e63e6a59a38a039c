"""Reference SQL of the queries, one file per query, runnable on DuckDB over the raw tables.

The tests run each file against views named after the raw tables and
compare its rows with the Spark query of the same name.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
