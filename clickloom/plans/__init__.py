"""Batch jobs: clickstream, ad-log, access-log, sales, user-profile and table-layout reports.

Each job has a pure ``DataFrame -> DataFrame`` core and a ``*_job(spark, data_dir)``
wrapper that reads the input tables from ``data_dir``.  Where a job's result can
be stated in plain SQL, a ``sql/<job>.sql`` file beside the code states it over
the input tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The plain-SQL statement of a job's result, from ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def job_sql_names() -> list[str]:
    """Names of all jobs with a plain-SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
