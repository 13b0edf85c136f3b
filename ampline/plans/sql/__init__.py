"""DuckDB statements stating what several jobs return, used as their tests.

Each ``<job>.sql`` file computes the job's result from the input tables,
registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources


# Jobs whose final table equals another job's result: a stream after it has
# consumed its whole input, and an export read back.
SAME_RESULT = {
    "incremental_clean_vehicles": "clean_vehicles",
    "stream_station_changes": "apply_station_changes",
    "refresh_stations_on_change": "clean_stations",
    "export_gold_tables": "build_registration_fact",
}


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB statement, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    for job, same in SAME_RESULT.items():
        out[job] = out[same]
    return dict(sorted(out.items()))
