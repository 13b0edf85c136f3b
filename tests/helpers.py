"""Small builders for test tables.

Every vehicle, station, check and quarantine row built here is made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

from ampline.sources.tables import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


BEV = "Battery Electric Vehicle (BEV)"
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"


def record(vin, county, city, state, year, make, model, ev_type, elig, rng, price=0, width=25, **extra):
    """A raw vehicle record as JSON array text; ``vin="absent"`` gives an 8-element array."""
    head = ["row-x", "uuid-x", 0, 1600000000, None, 1600000001, None, "{ }"]
    if vin == "absent":
        return json.dumps(head)
    body = [vin, county, city, state, "98000", str(year) if year is not None else None, make, model,
            ev_type, elig, str(rng), str(price), "7", "dol-1", "POINT (-122.3 47.6)",
            extra.get("utility", "CITY OF SEATTLE"), "53033000100"]
    arr = head + body
    arr += ["EXTRA"] * (width - len(arr))
    return json.dumps(arr[:width] if width >= 9 else arr)


def raw_df(spark, rows):
    """rows: (raw_data, file, row, loaded_at text or None)."""
    data = [(r, f, i, ts(t) if t else None) for r, f, i, t in rows]
    return spark.createDataFrame(data, SCHEMAS["ev_raw_records"])


STATION_DEFAULTS = dict(
    station_name="Station", city="Seattle", county="King", state="WA", zip_code="98101",
    connector_type="CCS", power_level_kw=50, network="net", num_ports=2, status="Active",
    latitude=Decimal("47.600000"), longitude=Decimal("-122.300000"), last_updated=ts("2024-01-01 00:00:00"),
)
PAYLOAD_ORDER = list(STATION_DEFAULTS)


def change(change_id, batch_id, action, is_update, station_id, at="2024-01-01 00:00:00", **payload):
    p = {**STATION_DEFAULTS, **payload}
    return (change_id, batch_id, ts(at), action, is_update, station_id, *[p[k] for k in PAYLOAD_ORDER])


def changes_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["station_changes"])


def snapshot(at, station_id, **payload):
    p = {**STATION_DEFAULTS, **payload}
    return (ts(at), station_id, *[p[k] for k in PAYLOAD_ORDER])


def snapshots_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["station_snapshots"])


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def rows_of(df):
    """Rows of ``df`` as tuples in a stable order (NULLs allowed)."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
