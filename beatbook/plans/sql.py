"""Reference implementations of the queries in plain DuckDB SQL.

The statements document the expected results and are used to test the Spark code; they are not designed
to scale. Each is stored next to its query, is named after it, and may reference the views in ``views``.
"""

import re
from pathlib import Path

PLANS_DIR = Path(__file__).parent
VIEWS_DIR = PLANS_DIR / "views"

TIDY_SQL_TEMPLATE = r"""nullif(replace(array_to_string(
    [upper(word[1]) || lower(word[2:])
     FOR word IN regexp_extract_all(replace({column}, '"', ''), '[^\pZ\t-\r\x85]+')],
    ' '), 'Of ', 'of '), '')"""


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for every query that has one, keyed by query name."""
    return {
        path.stem: build_statement(path.read_text())
        for path in sorted(PLANS_DIR.glob("*/*.sql"))
        if path.parent != VIEWS_DIR
    }


def build_statement(query: str) -> str:
    """Prepend the views referenced by ``query`` as CTEs and expand the ``tidy(column)`` macro."""
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})" for name, view_sql in _resolve_views(query).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query
    return re.sub(
        r"\btidy\((\w+)\)",
        lambda match: TIDY_SQL_TEMPLATE.replace("{column}", match[1]),
        statement,
    )


def _resolve_views(query: str) -> dict[str, str]:
    """Recursively collect the views referenced by ``query``, in dependency order."""
    views = {}
    for path in sorted(VIEWS_DIR.glob("*.sql")):
        if re.search(rf"\b(FROM|JOIN) {path.stem}\b", query):
            view_sql = path.read_text()
            views |= _resolve_views(view_sql) | {path.stem: view_sql}
    return views
