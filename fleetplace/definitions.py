"""Load the reference SQL for each job, written for DuckDB with the input tables registered as views.

A job's query is ``sql/<job>.sql`` in its package. An ``-- include <package>/<name>`` directive expands to
the common table expressions in that package's ``sql/<name>.sql``. Jobs never execute these queries; they exist
for documentation and result validation. Queries that only apply to certain options say so in their header.
"""

import inspect
import re
from collections.abc import Callable
from functools import partial
from importlib.resources import files
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)/(\w+)$", re.MULTILINE)


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if it has none (randomized, model-based or approximate results)."""
    job = job.func if isinstance(job, partial) else job
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return expand(sql_path.read_text(encoding="utf-8")) if sql_path.is_file() else None


def expand(sql: str) -> str:
    """Recursively expand the include directives in a SQL statement."""

    def resolve_include(match: re.Match) -> str:
        return expand(
            (files(__package__) / match[1] / "sql" / f"{match[2]}.sql").read_text(
                encoding="utf-8"
            )
        )

    return _INCLUDE_PATTERN.sub(resolve_include, sql)
