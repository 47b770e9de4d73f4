"""DuckDB SQL that states what several jobs return, used to test them.

Each ``<job>.sql`` file computes the same result as the job of that name over
tables registered as views under their own names.  Some files embed others
through ``{placeholders}``; :func:`reference_sql` expands them.
"""

from __future__ import annotations

from importlib import resources


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "usable_polls")


def reference_sql(name: str) -> str:
    """The expanded SQL text of ``name``."""
    dim_text = _raw("dimension_from_staging")
    parts = {
        "usable_polls": _raw("usable_polls"),
        "stage_landing": _raw("stage_landing"),
        "publish_mart": _raw("publish_mart"),
        "staging": "comic_staging",
        "dimension_from_staging_over_staged": dim_text.replace("{staging}", "staged"),
        "dimension_from_staging_over_all": dim_text.replace("{staging}", "all_staging"),
    }
    text = _raw(name)
    for key, value in parts.items():
        text = text.replace("{" + key + "}", value)
    return text
