"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes what the job of the same name in
:mod:`audioframe.plans.jobs` returns, over views named after the tables.
Tests run both and compare the rows.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql"))
