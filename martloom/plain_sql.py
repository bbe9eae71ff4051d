"""DuckDB SQL reference implementations used to test the built-in queries.

Each statement is a file in the `sql` folder next to its query. It can reference the input tables
and other statements by name. The statements favour readability over performance.
"""

import re
from functools import cache
from pathlib import Path

# The characters with the Unicode White_Space property.
_WHITESPACE = r"\t-\r\x{85}\p{Z}"

# Macros for the cleaning rules, invoked in a statement as `@name{argument}`.
_MACROS = {
    "strip": rf"regexp_replace(§, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')",
    "squeeze": rf"regexp_replace(@strip{{§}}, '[{_WHITESPACE}]+', ' ', 'g')",
    "code": (
        rf"regexp_replace(regexp_replace(upper(replace(@strip{{§}}, 'ß', 'ss')),"
        rf" '[_.{_WHITESPACE}]+', '-', 'g'), '[^A-Z0-9-]', '', 'g')"
    ),
    "number": r"try_cast(regexp_replace(§, '[^\p{Nd}.-]', '', 'g') AS DOUBLE)",
    "strict_number": (
        r"CASE WHEN regexp_full_match(§, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        r" THEN try_cast(trim(§) AS DOUBLE) END"
    ),
    "timestamp": (
        r"CASE WHEN regexp_full_match(§, '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d)?')"
        r" AND § NOT LIKE '0000%' THEN try_cast(§ AS TIMESTAMP) END"
    ),
    "flag": "coalesce(lower(§) IN ('true', '1', 'yes'), false)",
    "cents": "(round_even((§) * 100, 0) / 100 + 0.0)",
    "plain": r"regexp_replace((§)::DECIMAL(38, 6)::VARCHAR, '(\.\d+?)0*$', '\1')",
    "total": "coalesce(sum(§), 0)",
    "exact": "coalesce(sum((§)::DECIMAL(38, 6)), 0)::DOUBLE",
}

_INNERMOST_MACRO = re.compile(r"@(\w+)\{((?:[^{}@]|\{\w+\})*)\}")
_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies as CTEs.

    The query expects views named after the input tables.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql(cte_name)}\n)"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return `name` and its transitive dependencies in topological order."""
    direct_deps = [
        table
        for table in _TABLE_REFERENCE.findall(_load_sql(name))
        if table in _find_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )


@cache
def _load_sql(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    num_expanded = 1
    while num_expanded:
        sql, num_expanded = _INNERMOST_MACRO.subn(
            lambda match: _MACROS[match[1]].replace("§", match[2]), sql
        )
    return sql


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
