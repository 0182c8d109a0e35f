"""Reference SQL of the named queries, for checking them against DuckDB.

Each ``sql/<query>.sql`` file states what a query returns, written
independently of the Spark plan (for instance the last-seen trips as the
self-join of numbered stops).  The SQL runs over views named after the
tables (``car_sightings``, ``car_status``, ``service_areas``, ...).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None if it has none.

    Expressions that many queries share are in ``sql/shared``; a query names them in braces.
    """
    folder = resources.files(__package__).joinpath("sql")
    res = folder.joinpath(f"{name}.sql")
    if not res.is_file():
        return None
    text = res.read_text()
    for shared in folder.joinpath("shared").iterdir():
        text = text.replace("{" + shared.name.removesuffix(".sql") + "}", shared.read_text())
    return text


def queries_with_sql() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
