"""Reference SQL for the jobs, written for DuckDB over the raw tables as views.

Each ``<job>.sql`` file beside the jobs states what the job returns in plain SQL, written
differently where it can be (joins where the job matches inside a row, positional
arithmetic where the job folds), so that the two cross-check each other.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files("pickwise.plans").joinpath(f"{job}.sql").read_text(encoding="utf-8")


def reference_sql_jobs() -> list[str]:
    folder = resources.files("pickwise.plans")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
