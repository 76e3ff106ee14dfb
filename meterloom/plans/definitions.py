"""Loads the reference ``.sql`` files that define each query's expected result.

They are written for DuckDB, for clarity rather than scale, and tests compare the Spark results
against them. A file declares its dependencies with a line like ``-- uses: kept_readings``.
An alias, as in ``-- uses: merged_registry as devices``, shadows that table in all subsequent SQL.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql``, inlining its dependencies as common table expressions."""
    paths = [
        path
        for root in (_PACKAGE_DIR, *extra_dirs)
        for path in root.rglob(f"{name}.sql")
    ]
    if len(paths) != 1:
        raise LookupError(f"expected one file named {name}.sql, found {len(paths)}")
    sql = paths[0].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(sql)
    if uses_match is None:
        return sql
    dependencies = (entry.split(" as ") for entry in uses_match[1].split(", "))
    ctes = (
        f"{names[-1]} AS (\n{load_sql_definition(names[0], *extra_dirs)})"
        for names in dependencies
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"
