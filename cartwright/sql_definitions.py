"""Loader for the reference ``.sql`` queries that define each job's output independently of Spark.

The queries run on DuckDB with the input tables as views, and the tests compare job output against
them. A file whose name starts with an underscore is a fragment. Other files include it as
``{{name}}``, or as ``{{name expression}}`` to substitute the fragment's ``$value`` placeholder.
"""

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?(.*?)\}\}")


def load_definitions(sql_dir: Path = PACKAGE_FOLDER) -> dict[str, str]:
    """Load the SQL statements under a directory with includes expanded, keyed by file stem."""
    fragments = {
        path.stem[1:]: _read_sql_without_comments(path)
        for path in PACKAGE_FOLDER.rglob("_*.sql")
    }

    def expand_include(match: re.Match) -> str:
        name, value = match.groups()
        return _INCLUDE_PATTERN.sub(expand_include, fragments[name]).replace(
            "$value", value
        )

    sql_paths = sorted(sql_dir.rglob("[!_]*.sql"))
    return {
        path.stem: _INCLUDE_PATTERN.sub(
            expand_include, _read_sql_without_comments(path)
        )
        for path in sql_paths
    }


def _read_sql_without_comments(path: Path) -> str:
    lines = path.read_text("utf-8").splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))
