"""Assembles each query's reference SQL files into a self-contained DuckDB statement.

A file `name.sql` defines the relation `name`, and may select from the raw tables or from other files.
`early_name` is the same relation over the rows received before 2024. `@rule(column)` expands to the expression
in `rules/rule.sql`. The SQL is deliberately naive, with self-joins and whole-table windows, so that it shares
no optimizations with the Spark code that it validates.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_RELATION_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")
_RULE_PATTERN = re.compile(r"@(\w+)\(([\w.]+)\)")


def load_statements(*folders: Path) -> dict[str, str]:
    """Return one runnable statement per SQL file directly in `folders`, keyed by file stem."""
    paths = [path for folder in folders for path in folder.glob("*.sql")]
    relations = {
        path.stem: _expand_rules(path.read_text())
        for path in [*SQL_FOLDER.glob("shared/*.sql"), *paths]
    }
    relations = {
        f"early_{name}": _rewrite_for_early_rows(sql, relations)
        for name, sql in relations.items()
    } | relations
    return {path.stem: _with_dependencies(path.stem, relations) for path in paths}


def _expand_rules(sql: str) -> str:
    def expand(match: re.Match) -> str:
        rule = (SQL_FOLDER / "rules" / f"{match[1]}.sql").read_text()
        return f"({_expand_rules(rule.replace('$cell', match[2]))})"

    return _RULE_PATTERN.sub(expand, sql)


def _rewrite_for_early_rows(sql: str, relations: dict[str, str]) -> str:
    def rename(match: re.Match) -> str:
        return (
            f"{match[1]} early_{match[2]}"
            if match[2] in relations or match[2].startswith("raw_")
            else match[0]
        )

    return _RELATION_PATTERN.sub(rename, sql)


def _with_dependencies(name: str, relations: dict[str, str]) -> str:
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            {
                ref
                for _, ref in _RELATION_PATTERN.findall(relations[current])
                if ref in relations
            }
        )
        pending += [ref for ref in dependencies[current] if ref not in dependencies]
    ctes = ",\n".join(
        f"{cte} AS (\n{relations[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
