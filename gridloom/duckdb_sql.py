"""What each query returns, stated a second time in DuckDB SQL so that tests can compare the two.

A query's statement is `sql/<name>.sql` in the package that holds the query. Steps that several
statements share are in `gridloom/sql/`, and a `-- uses:` line names the ones that a file needs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _collect_ctes(sql: str, steps: dict[str, str]) -> dict[str, str]:
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            if name not in steps:
                step = (_PACKAGE_DIR / "sql" / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                _collect_ctes(step, steps)[name] = step
    return steps


def prepend_shared_ctes(sql: str) -> str:
    """Make a statement self-contained by putting the shared steps that it uses in front."""
    steps = ",\n".join(
        f"{name} AS (\n{step})" for name, step in _collect_ctes(sql, {}).items()
    )
    return f"WITH {steps}\nSELECT * FROM (\n{sql})" if steps else sql


def load_statements(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """The statements of the packages under a folder, by query name."""
    return {
        file.stem: prepend_shared_ctes(file.read_text(encoding="utf-8"))
        for file in sorted(root.glob("*/sql/*.sql"))
    }
