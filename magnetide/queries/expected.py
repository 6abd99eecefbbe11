"""Reference DuckDB SQL that produces the expected query results for tests.

Each file in ``sql/`` is one statement, written for clarity rather than scale. It references input tables
by name and other statements as ``{statement_name}``.
"""

import re
from collections.abc import Collection
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_STATEMENT_REFERENCE_PATTERN = re.compile(r"\{([a-z][a-z_]+)\}")


def has_expected_sql(name: str) -> bool:
    """Return whether a reference SQL file exists for ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_expected_sql(name: str, given: Collection[str] = ()) -> str:
    """Load the named statement with its dependencies as CTEs, treating names in ``given`` as existing tables."""
    statements: dict[str, str] = {}

    def add_statement(statement_name: str) -> None:
        if statement_name not in statements and statement_name not in given:
            sql = (_SQL_DIR / f"{statement_name}.sql").read_text(encoding="utf-8")
            for dependency in _STATEMENT_REFERENCE_PATTERN.findall(sql):
                add_statement(dependency)
            statements[statement_name] = _STATEMENT_REFERENCE_PATTERN.sub(r"\1", sql)

    add_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
