"""DuckDB reference SQL defining the expected result of each exact query over a snapshot's tables.

The statements are deliberately naive, using unpartitioned windows, cross joins and recursion,
and share no logic with the Spark jobs. The tests compare the two. Timestamps are returned in UTC.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``{{other}}`` include as a subquery."""
    sql = (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", sql)
