"""Job registry and the reference SQL queries that some jobs are tested against."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from shopwright import streaming
from shopwright.plans import (
    analytics,
    audits,
    discovery,
    exports,
    integrity,
    loading,
    migration,
    predictions,
    reports,
    storage,
)
from shopwright.plans.takeover import full_cycle

_JOB_MODULES = (
    storage,
    loading,
    discovery,
    audits,
    integrity,
    migration,
    exports,
    reports,
    analytics,
    predictions,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    full_cycle.__name__: full_cycle,
    **{
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    },
}


def duckdb_statements() -> dict[str, str]:
    """Return the DuckDB reference query for each job that has one, keyed by job name.

    Each query is stored in ``<job>.sql`` next to the job's code and reads tables through views of
    the same name. A ``$name`` placeholder expands to the shared fragment ``<name>.sql``.
    """
    sources = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def render_sql(name: str) -> str:
        template = Template(sources[name])
        return template.safe_substitute(
            {fragment: render_sql(fragment) for fragment in template.get_identifiers()}
        )

    return {name: render_sql(name) for name in JOBS if name in sources}
