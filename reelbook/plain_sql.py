"""Reference DuckDB queries that define the expected output of each job.

The `.sql` files live next to the jobs and serve as test oracles; they are not designed to scale.
Each file defines the relation it is named after and may declare dependencies with `-- uses: a, b`.
"""

import re
from pathlib import Path


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map relation names to their SQL files in the package and `extra_dirs`."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }


def plain_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query for relation `name` over views named after the landed tables."""
    files = find_sql_files(*extra_dirs)
    cte_bodies: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation not in cte_bodies:
            body = files[relation].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", body, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            cte_bodies[relation] = body

    add_cte(name)
    ctes = ",\n".join(
        f"{relation} AS (\n{body})" for relation, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
