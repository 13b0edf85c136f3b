"""Streams: results equal the batch jobs, restarts and redeliveries add nothing."""

import glob
import json
import os
import shutil

from pyspark.sql import functions as F

from ampline.operators import stations, vehicles
from ampline.sources.tables import SCHEMAS
from ampline.streaming import changes
from ampline.streaming import vehicles as vstream
from tests.helpers import BEV, changes_df, raw_df, record, rows_of
from tests.test_stations import scenario_rows

_T0 = 1_700_000_000


def land(spark, df, folder, name, order):
    """Write ``df`` as one Parquet file ``name`` in ``folder``, modified at step ``order``."""
    tmp = os.path.join(folder, "_tmp_" + name)
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    target = os.path.join(folder, name + ".parquet")
    shutil.copyfile(part, target)
    os.utime(target, (_T0 + order, _T0 + order))


def test_station_stream_restart_and_redelivery(spark, scratch):
    src, state, silver, chk = (os.path.join(scratch, d) for d in ("src", "state", "silver", "chk"))
    os.makedirs(src)
    rows = scenario_rows()
    feed = changes_df(spark, rows)
    for b in (1, 2):
        land(spark, feed.filter(F.col("batch_id") == b), src, f"b{b}", b)

    def run():
        changes.apply_changes_stream(spark, changes.change_stream(spark, src), state, chk, silver=silver)

    run()
    expected = rows_of(stations.apply_changes(feed))
    assert rows_of(changes.current_state(spark, state)) == expected
    run()  # nothing new
    land(spark, feed.filter(F.col("batch_id") == 2), src, "b2_again", 3)  # redelivered batch
    land(spark, feed.limit(0), src, "empty", 4)
    run()
    assert rows_of(changes.current_state(spark, state)) == expected
    assert rows_of(changes.current_silver(spark, silver)) == rows_of(
        stations.clean_stations(stations.apply_changes(feed)))


def test_station_stream_ignores_how_the_feed_is_split(spark, scratch):
    """Batches split over files, files out of order and repeated rows give the state of the whole feed."""
    src, state, chk = (os.path.join(scratch, d) for d in ("split", "split_state", "split_chk"))
    os.makedirs(src)
    feed = changes_df(spark, scenario_rows())
    for step, part in enumerate((2, 0, 1, 2)):
        land(spark, feed.filter(F.col("change_id") % 3 == part), src, f"part{step}", step)
    changes.apply_changes_stream(spark, changes.change_stream(spark, src), state, chk)
    assert rows_of(changes.current_state(spark, state)) == rows_of(stations.apply_changes(feed))


def _landed(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ev_landing_docs"])


def _doc(n, start=0):
    return {"meta": {"view": {"name": "test"}}, "data": [[f"r{start + i}"] + [None] * 24 for i in range(n)]}


def test_incremental_silver_equals_batch(spark, scratch):
    src, silver = os.path.join(scratch, "raw"), os.path.join(scratch, "silver")
    os.makedirs(src)
    f1 = [(record("V1", "King", "seattle", "wa", 2020, "acme", "one", BEV, "Eligible", 200), "f1", 0, "2024-02-01 00:00:00"),
          (record("V2", "King", "kent", "wa", 2021, "zest", "two", BEV, "Eligible", 10), "f1", 1, "2024-02-01 00:00:00")]
    # A late file: older load time for V1, and a load with no time for V2.
    f2 = [(record("V1", "King", "seattle", "wa", 2020, "acme", "one", BEV, "Eligible", 999), "f0", 0, "2024-01-01 00:00:00"),
          (record("V2", "King", "kent", "wa", 2021, "zest", "two", BEV, "Eligible", 77), "f2", 0, None),
          (record("absent", None, None, None, None, None, None, None, None, None), "f2", 1, None)]
    land(spark, raw_df(spark, f1), src, "f1", 1)
    land(spark, raw_df(spark, f2), src, "f2", 2)
    vstream.incremental_clean_vehicles(spark, vstream.raw_stream(spark, src, 1), silver, os.path.join(scratch, "chk"))
    got = vstream.read_silver(spark, silver)
    assert rows_of(got.select(*vehicles.SILVER_COLUMNS)) == rows_of(
        vehicles.clean_vehicles(raw_df(spark, f1 + f2)))
    ranges = {r.vin: r.electric_range for r in got.collect()}
    assert ranges == {"V1": 200, "V2": 77}
    vstream.compact_silver(spark, silver)
    f3 = [(record("V3", "King", "kent", "wa", 2022, "zest", "two", BEV, "Eligible", 5), "f3", 0, "2024-03-01 00:00:00")]
    land(spark, raw_df(spark, f3), src, "f3", 3)
    vstream.incremental_clean_vehicles(spark, vstream.raw_stream(spark, src, 1), silver, os.path.join(scratch, "chk"))
    assert rows_of(vstream.read_silver(spark, silver).select(*vehicles.SILVER_COLUMNS)) == rows_of(
        vehicles.clean_vehicles(raw_df(spark, f1 + f2 + f3)))


def test_region_counts_do_not_double_count(spark, scratch):
    src, table = os.path.join(scratch, "raw"), os.path.join(scratch, "counts")
    os.makedirs(src)
    rows = [(record("V1", " king ", "seattle", "wa", 2020, "a", "b", BEV, "E", 1), "f", i, "2024-01-01 00:00:00")
            for i in range(3)]
    land(spark, raw_df(spark, rows), src, "f1", 1)
    chk = os.path.join(scratch, "chk")
    vstream.stream_region_counts(spark, vstream.raw_stream(spark, src), table, chk)
    land(spark, raw_df(spark, rows[:1]), src, "f2", 2)
    vstream.stream_region_counts(spark, vstream.raw_stream(spark, src), table, chk)
    vstream.stream_region_counts(spark, vstream.raw_stream(spark, src), table, chk)
    from ampline.streaming import versions

    got = [tuple(r) for r in versions.read_latest(spark, table).select("state", "county", "city", "records").collect()]
    assert got == [("WA", "KING", "Seattle", 4)]
