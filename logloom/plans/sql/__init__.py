"""DuckDB SQL that states, independently of the Spark code, what some jobs return.

Each file is named for the job it describes and runs over views named after the tables.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    """The SQL text of one file."""
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    """Names of the SQL files."""
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))
