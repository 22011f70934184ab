"""Ready-to-run jobs over a data folder.

Each job takes ``(spark, folder)``, reads the tables it needs from ``folder``
(``<folder>/<table>.parquet``) and returns a DataFrame; the DataFrame-level
operators they compose live in :mod:`replaywatch.operators` and
:mod:`replaywatch.sources`. Where a job's result can be stated in plain SQL,
that statement sits beside it as ``<job>.sql`` and the tests compare the job
with it.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The SQL statement that states what job ``name`` returns, over views
    named like the tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
