"""Reference SQL implementations of the queries, run in DuckDB over views of the input tables.

The files live in each package's ``sql`` directory. They deliberately favour simplicity over scalability, and the
tests compare the Spark results against them.
"""

import re
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql(name: str) -> str:
    """Return the query in ``<name>.sql`` with its transitive ``-- needs:`` dependencies prepended as CTEs."""
    files, ctes = find_sql_files(), {}

    def add_cte(relation: str) -> None:
        sql = files[relation].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(_DEPENDENCY_PATTERN.findall(sql))
        ):
            add_cte(dependency)
        ctes.setdefault(relation, f"{relation} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
