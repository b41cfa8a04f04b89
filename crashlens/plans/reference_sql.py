"""Reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside this module is written in a portable SQL
dialect (it runs on DuckDB) over views named after the crash tables. The test
suite runs it over the same tables and compares the rows with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return (resources.files(__package__) / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
