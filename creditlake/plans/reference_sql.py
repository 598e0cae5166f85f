"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of the same name returns, written
for DuckDB over the same Parquet tables registered as views under their table names.
Tests run both and compare. Rounding is done in integer cents there, because DuckDB
divides decimals as doubles.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files("creditlake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("creditlake.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
