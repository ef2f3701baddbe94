"""Reference SQL queries for validating job results with DuckDB.

Each query is stored in ``sql/<job name>.sql`` next to the job's module. It references input tables by
name and can include common table expressions from ``plans/sql/shared`` through ``$name`` placeholders.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from string import Template


def get_job_sql(job: Callable) -> str | None:
    """Return the reference query for a job with default settings, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        _expand_sql_template(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_sql_template(sql: str) -> str:
    template = Template(sql)
    shared_dir = files("tillwise.plans") / "sql" / "shared"
    return template.substitute(
        {
            name: _expand_sql_template(
                (shared_dir / f"{name}.sql").read_text(encoding="utf-8").strip()
            )
            for name in template.get_identifiers()
        }
    )
