"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

Each file is named after the query it describes and reads the raw feeds as
views named ``boletim``, ``caso``, ``caso_full`` and ``obito_cartorio``.  The
test-suite runs it next to the Spark query and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
