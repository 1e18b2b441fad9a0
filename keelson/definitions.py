"""Reference SQL definitions of the jobs.

Each job that can be expressed in SQL has a ``<job>.sql`` file next to its module. These queries
target DuckDB and favor clarity over scalability, and the tests check each job's output against its
query. They build on the common table expressions in ``event_views.sql`` and use ``$as_of`` as a
placeholder for the reporting day.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from keelson.functions.dates import get_reporting_day


def get_reference_sql(job: Callable) -> str | None:
    """Return a standalone query equivalent to ``job`` with default arguments, if one is defined."""
    query_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not query_path.exists():
        return None
    views_path = Path(__file__).with_name("event_views.sql")
    sql = f"{views_path.read_text()}\nSELECT * FROM (\n{query_path.read_text()})"
    return sql.replace("$as_of", f"DATE '{get_reporting_day()}'")
