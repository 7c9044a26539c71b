"""Reference SQL definitions of each job's output.

Each definition is a DuckDB query over the source tables, stored next to the job's code in a `.sql`
file of the same name. It favors clarity over speed and usually takes a different approach from the
job; the tests compare the two results. A `-- uses: a, b` line declares dependencies on other files.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    graph = {name: deps}
    for dep in deps:
        graph.update(_build_dependency_graph(dep))
    return graph


def has_definition(name: str) -> bool:
    """Return whether job `name` has a SQL definition. Approximate and model-based jobs do not."""
    return name in _load_sql_files()


def build_query(name: str) -> str:
    """Build a self-contained query for `name`, including its dependencies as CTEs."""
    cte_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    clauses = ",\n".join(f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in cte_names)
    return f"WITH {clauses}\nSELECT * FROM {name}"
