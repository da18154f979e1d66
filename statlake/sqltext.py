"""Load the DuckDB reference SQL that defines each query's expected result independently of Spark.

Each package has a `sql` folder with one file per query. An `-- include: NAME` directive expands to
the shared common table expressions in `sources/sql/NAME.sql`, and `-- include: PACKAGE.NAME` to
another query's SQL. The tests run both implementations on the same tables and compare the results.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^-- include: (?:(\w+)\.)?(\w+)$", re.MULTILINE)


def load_sql(package: str, name: str) -> str:
    """Read `sql/<name>.sql` from `package` and expand its include directives."""
    sql = files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql(f"statlake.{match[1] or 'sources'}", match[2]), sql
    )


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    has_sql_file = (
        package and files(package).joinpath("sql", f"{query.__name__}.sql").is_file()
    )
    return load_sql(package, query.__name__) if has_sql_file else None
