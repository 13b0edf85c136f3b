"""Landing folders loaded into tables that outlive a session. All files and records are made up for the tests."""

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from ampline.operators import vehicles
from ampline.plans import lasting
from ampline.sources import landing
from ampline.sources.home import Home, KeyedTable
from ampline.sources.tables import SCHEMAS
from tests.helpers import BEV, record

NOW = dt.datetime(2024, 6, 1)


def put(folder, name, content: bytes, at: str):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(gzip.compress(content) if name.endswith(".gz") else content)
    seconds = dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (seconds, seconds))


def one_per_bad_byte(content: bytes) -> str:
    return "".join("�" if 0xDC80 <= ord(c) <= 0xDCFF else c for c in content.decode("utf-8", "surrogateescape"))


# Deliberately corrupted text, made up for the test.
@pytest.mark.parametrize("content", [
    b"plain", "é ✓ 😀".encode(), b"a\xe9b", b"a\xe2\x82b\xe2\x82\xac", b"\xf0\x9f\x98x\xf0\x9f\x98\x80", b"\x80\xbf\xc0\x80\xc3\xa9\xa9",
    b"\xed\xa0\x80\xef\xbf\xbd", b"\xf5\x80\x80\x80\xff", b"\xe0\x80\x80\xf4\x90\x80\x80", ("é" * 50_000).encode() + b"\xff",
])
def test_each_bad_byte_is_replaced_once(spark, content):
    text = spark.createDataFrame([(bytearray(content),)], "b binary").select(landing.decode(F.expr("cast(b as string)")).alias("t"))
    assert text.first().t == one_per_bad_byte(content)


def test_files_load_once_under_their_names(spark, scratch):
    folder, home = os.path.join(scratch, "my landing"), os.path.join(scratch, "home")
    put(folder, "2024/01/02/late drop #1+%20.json.gz", b'{"meta": 1,\n "data": [["a\xe9b"], [1.50, null]]}', "2024-01-02T00:00:00")
    put(folder, "2024/01/03/x.json", b'[{"data": []}, {"data": null}, {}]', "2024-01-03T00:00:00")
    put(folder, "2024/01/03/none.json", b"[]", "2024-01-03T00:00:00")
    found = {(r.source_file_name, r.doc_index): r for r in lasting.load_json_files(spark, folder, home, NOW).collect()}
    first = found["2024/01/02/late drop #1+%20.json.gz", 0]
    assert json.loads(first.data_json) == [["a�b"], [1.5, None]]
    assert (first.record_count, first.replaced_chars, first.loaded_at) == (2, 1, NOW)
    rest = {k[1]: (r.data_json, r.record_count, r.replaced_chars) for k, r in found.items() if k[0].endswith("x.json")}
    assert rest == {0: ("[]", 0, 0), 1: (None, 0, 0), 2: (None, 0, 0)} and len(found) == 4
    put(folder, "2024/01/03/x.json", b'{"data": [[1]]}', "2024-01-05T00:00:00")  # a known name: not loaded again
    put(folder, "2024/01/04/x.json", b'{"data": [[1], [2]]}', "2024-01-04T00:00:00")
    again = lasting.load_json_files(spark, folder, home, dt.datetime(2024, 6, 2)).collect()
    assert len(again) == 5 and [r.source_file_name for r in again if r.loaded_at > NOW] == ["2024/01/04/x.json"]


def vehicle(vin, make, year=2020):
    return json.loads(record(vin, "King", "seattle", "wa", year, make, "one", BEV, "Eligible", 10))


def test_backfill_resumes_and_equals_one_run(spark, scratch):
    folder, home = os.path.join(scratch, "landing"), os.path.join(scratch, "home")
    put(folder, "b/1.json", json.dumps({"data": [vehicle("V1", "old"), vehicle("V2", "two"), [1, 2]]}).encode(), "2024-02-10T00:00:00")
    put(folder, "a/2.json", json.dumps({"data": [vehicle("V1", "new"), vehicle("V1", "other", 2021)]}).encode(), "2024-03-01T00:00:00")
    put(folder, "a/3.json", b"{}", "2024-03-31T23:59:59")
    months = [(str(r.month), *tuple(r)[1:]) for r in lasting.backfill_by_month(spark, folder, home, NOW).collect()]
    assert months == [("2024-02-01", 1, 1, 3, 3, 2), ("2024-03-01", 2, 2, 2, 5, 3)]
    assert lasting.backfill_by_month(spark, folder, home, NOW).count() == 0
    kept = Home(spark, home)
    # A run that died after writing its rows: they are not there, and the next load replaces them.
    kept.write(lasting.RAW, kept.read(lasting.RAW, SCHEMAS["ev_raw_records"]), kept.last_load() + 1)
    assert kept.read(lasting.RAW, SCHEMAS["ev_raw_records"]).count() == 5
    put(folder, "c/4.json", json.dumps({"data": [vehicle("V9", "late")]}).encode(), "2024-02-11T00:00:00")
    late = lasting.backfill_by_month(spark, folder, home, dt.datetime(2024, 6, 2)).collect()
    assert [tuple(r)[1:] for r in late] == [(1, 1, 1, 6, 4)]
    raw = kept.read(lasting.RAW, SCHEMAS["ev_raw_records"])
    silver = lasting.silver_vehicles(kept)
    assert sorted(map(tuple, silver.collect()), key=repr) == sorted(map(tuple, vehicles.clean_vehicles(raw).collect()), key=repr)


def test_merge_touches_only_the_buckets_of_new_rows(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "keyed"), ["k"], "at", buckets=8)
    rows = lambda *r: spark.createDataFrame(r, "k string, at int, v string")
    table.merge(rows(*[(f"k{i}", 1, "first") for i in range(50)], (None, 1, "first")))
    parts = lambda: {os.path.join(d, f) for d, _, names in os.walk(table.path) for f in names if f.startswith("part")}
    before = parts()
    for _ in range(2):  # a repeated merge changes nothing
        table.merge(rows(("k3", 2, "newer"), ("k3", 1, "x"), (None, 0, "older")))
        found = {r.k: r.v for r in table.read(rows(("", 0, "")).schema).collect()}
        assert found.pop("k3") == "newer" and set(found.values()) == {"first"} and len(found) == 50
    assert len(before - parts()) == len({r.b for r in rows(("k3", 1, ""), (None, 1, "")).selectExpr("pmod(xxhash64(k), 8) as b").collect()})
