"""Standard-SQL statements over the raw tables, one file per query, named after it.

They state what a query returns in plain SQL (written for DuckDB, with the raw
tables as views named ``business``, ``checkin``, ``review`` and ``reviewer``)
and serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL statement for query ``name``, with the stop-word list filled in."""
    from revlens.functions.stopwords import sql_list

    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return text.replace("{{STOP_WORDS}}", sql_list())


def names() -> list[str]:
    """Queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
