"""DuckDB SQL reference implementations of the queries, used by the tests as expected results.

Each file contains one SELECT over the input tables and is named after the result it computes.

- A first line of ``-- uses: a, b`` declares dependencies, which become available as CTEs. Listing
  ``c as a`` first overrides ``a`` with the result of file ``c`` everywhere.
- ``$NAME`` expands to an entry in ``PATTERNS``, and ``$name`` to the full statement of that file.
"""

from importlib.resources import files
from string import Template

DEPENDENCY_PREFIX = "-- uses:"
PATTERNS = {
    "OUTER_SPACE": r"'^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$'",
    "NUMERAL": r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'",
    "TRACK_ID": "'track/([A-Za-z0-9]+)'",
    # replace() arguments for U+0130, the only letter whose full lowercase is longer than DuckDB's.
    "DOTTED_I": "chr(304), 'i' || chr(775)",
}


def names() -> set[str]:
    entries = files(__name__).iterdir()
    return {
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def _collect_ctes(name: str, ctes: dict[str, str]) -> dict[str, str]:
    """Recursively add the dependencies of ``name`` to ``ctes``, followed by its own SELECT."""
    file_stem, _, alias = name.partition(" as ")
    if (alias or file_stem) in ctes:
        return ctes
    sql = files(__name__).joinpath(f"{file_stem}.sql").read_text(encoding="utf-8")
    if sql.startswith(DEPENDENCY_PREFIX):
        first_line, _, sql = sql.partition("\n")
        for dependency in first_line.removeprefix(DEPENDENCY_PREFIX).split(","):
            _collect_ctes(dependency.strip(), ctes)
    template = Template(sql)
    substitutions = {
        key: PATTERNS.get(key) or build_statement(key)
        for key in template.get_identifiers()
    }
    ctes[alias or file_stem] = template.substitute(substitutions)
    return ctes


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    cte_clauses = [
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _collect_ctes(name, {}).items()
    ]
    return "WITH " + ",\n".join(cte_clauses) + f"\nSELECT * FROM {name}"
