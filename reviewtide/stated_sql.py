"""Loader for the reference ``.sql`` files stored alongside the jobs.

Each file defines a job's expected result in DuckDB SQL, favoring readability over scalability. Tests compare
job output against these queries; the jobs never run them. ``${name}`` inlines another file as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_reference_sql(name: str) -> str:
    """Load ``<name>.sql`` and expand its placeholders. The query refers to tables by their standard names."""
    (path,) = _PACKAGE.rglob(f"{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_reference_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
