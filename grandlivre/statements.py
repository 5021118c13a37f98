"""Reference SQL statements for cross-checking job results with DuckDB.

Each statement is a ``.sql`` file next to the code it describes. It reads the input tables through
views of the same name, and ``{{name}}`` expands to the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_COMMENT_LINE_PATTERN = re.compile(r"^--.*\n", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def read_statement(path: Path) -> str:
    """Read a SQL file, stripping comment lines and expanding includes recursively."""
    sql = _COMMENT_LINE_PATTERN.sub("", path.read_text(encoding="utf-8")).strip()
    return _INCLUDE_PATTERN.sub(lambda match: get_statement(match[1]), sql)


def get_statement(name: str) -> str:
    """Return the packaged SQL statement with the given name."""
    return read_statement(statement_files()[name])
