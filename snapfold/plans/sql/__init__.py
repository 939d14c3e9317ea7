"""Expected-result SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file computes, over the tables registered as views
under their own names, what the query of the same name returns. The tests
run these with DuckDB on small tables and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
