"""DuckDB SQL reference implementations of selected jobs, used as a specification and in tests.

Each file is one query over the input tables and the common table expressions in ``terms``. DuckDB
parses JSON more leniently than the jobs do (trailing commas, NaN) and stores decimals as doubles,
so results match on realistic input but may differ on edge cases.
"""

from __future__ import annotations

from importlib.resources import files

from formloom.config import AWARD
from formloom.functions.helpers import RESERVED_WORDS

_FOLDER = files(__name__)
_SHARED_CTES = ("documents", "answers", "model")
_WORD_LISTS = {
    "reserved": RESERVED_WORDS,
    "standard_bridges": AWARD.standard_bridges,
    "common_columns": AWARD.common_names,
}

NAMES = sorted(
    entry.name.removesuffix(".sql")
    for entry in _FOLDER.iterdir()
    if entry.name.endswith(".sql")
)


def build_statement(name: str) -> str:
    """Build the full SQL statement for the named job, including the shared CTEs."""
    ctes = [
        f"{table} AS (SELECT unnest({list(words)}) AS word)"
        for table, words in _WORD_LISTS.items()
    ]
    ctes += [
        (_FOLDER / "terms" / f"{cte}.sql").read_text().strip() for cte in _SHARED_CTES
    ]
    query = (_FOLDER / f"{name}.sql").read_text().strip()
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)"
