"""DuckDB SQL reference implementations of the tabular queries, used by the tests to verify results."""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load `<name>.sql`, replacing each `{{other}}` placeholder with the statement in `other.sql` as a subquery."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
