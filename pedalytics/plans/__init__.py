"""The queries. Each module holds DataFrame-level builders and, named after
each query, a job function taking ``(spark, root)`` where ``root`` is the
folder holding the raw tables.

Some queries come with a DuckDB statement beside their module
(``<query>.sql``) that states the same result over the raw tables; the tests
compare both.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The DuckDB statement stating what query ``name`` returns."""
    for package in ("pedalytics.plans", "pedalytics.streaming"):
        candidate = resources.files(package) / f"{name}.sql"
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    raise KeyError(name)
