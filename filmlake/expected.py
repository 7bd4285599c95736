"""Reference SQL for validating query results with DuckDB.

The statements are stored as ``.sql`` files next to the code they validate. They are written for
clarity, are structured differently from the Spark plans, and refer to the input tables by name.
A ``-- uses: a, b`` line includes other files as CTEs, and the ``fold(column)`` macro expands to
the column's value in lowercase with accents removed.
"""

import re
from functools import cache
from pathlib import Path

# strip_accents would turn й into и, so it is temporarily replaced with a private-use character.
# strip_accents also leaves stroked letters unchanged, so they are translated explicitly.
_STRIP_ACCENTS_SQL = r"strip_accents(replace(lower(\1), 'й', chr(57344)))"
_NORMALIZE_TEXT_SQL = (
    f"translate({_STRIP_ACCENTS_SQL}, chr(57344) || 'ªðđħŀłøºſґ', 'йaddhlloosг')"
)


def expected_sql(name: str) -> str:
    """Build a self-contained query from ``<name>.sql``, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return re.sub(
        r"\bfold\(([\w.]+)\)", _NORMALIZE_TEXT_SQL, f"WITH {ctes}\nSELECT * FROM {name}"
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.+)$", _text(name), re.MULTILINE)
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")
