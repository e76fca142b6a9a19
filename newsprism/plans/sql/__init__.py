"""Reference SQL (DuckDB dialect) for the jobs whose results SQL can state exactly.

Each ``<job>.sql`` file computes what the job of the same name returns, over
the tables registered as views under their own names. The tests run both and
compare them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
