"""DuckDB reference queries that compute expected job results independently of Spark."""

from __future__ import annotations

import re
from importlib.resources import files

_FOLDER = files(__package__) / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand_includes(sql: str) -> str:
    return _INCLUDE.sub(
        lambda match: _expand_includes(
            (_FOLDER / "shared" / f"{match[1]}.sql").read_text("utf-8").strip()
        ),
        sql,
    )


def expected_sql(job_name: str, package: str = __package__) -> str | None:
    """Return the reference query for a job in ``package``, or ``None`` if its result is random or approximate.

    A ``{{name}}`` placeholder expands to the common table expressions in ``sql/shared/name.sql``.
    """
    sql_file = files(package) / "sql" / f"{job_name}.sql"
    return _expand_includes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
