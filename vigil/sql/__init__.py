"""SQL statements (DuckDB dialect) that state what some jobs return.

They are independent restatements of the jobs over the same input tables,
registered as views under their table names, and serve as test oracles.  Shared
common table expressions live in ``parts/`` and are inlined where a statement
names them in braces.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _body(name: str) -> str:
    path = _HERE / "parts" / f"{name}.sql"
    text = (path if path.exists() else _HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def load(name: str) -> str:
    """The statement in ``<name>.sql``; ``{other}`` places inline ``other.sql``."""
    text = _body(name)
    while True:
        match = re.search(r"\{([a-z_]+)\}", text)
        if not match:
            return text
        text = text.replace(match.group(0), _body(match.group(1)))


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
