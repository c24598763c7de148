"""DuckDB SQL that states what some queries return, used to test them.

Each `.sql` file sits beside the operator module that answers the query and is
named for what it computes. The SQL reads the operational tables as views
under their own names and fixes every parameter at its default. It is written
in a different shape from the Spark plans (OR-joins instead of unpivots,
integer arithmetic for rounded rates) so that agreement checks the rewrite.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text(encoding="utf-8")


def oracle_sql(name: str) -> str:
    """The SQL statement named `name`, with `{{other}}` replaced by the SQL of
    `other` as a parenthesised subquery."""
    def expand(m: re.Match) -> str:
        return "(\n" + oracle_sql(m.group(1)).rstrip().rstrip(";") + "\n)"
    return _INCLUDE.sub(expand, _raw(name))
