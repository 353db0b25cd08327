"""Expected-result SQL for the deterministic jobs, one file per job.

Each file is a DuckDB query over views named after the input tables. The
test suite runs it next to the Spark job and compares the results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
