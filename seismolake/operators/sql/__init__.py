"""DuckDB statements that state what the event-table, topic and snapshot queries return.

Each file is named for the query it checks and reads the tables as views under their own
names.  The tests compare every query with its statement.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    folder = resources.files(__package__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
