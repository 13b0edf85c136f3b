"""Jobs defined by purpose: the hourly cycle, the refresh, the streaming gate, redrive."""

import os

from pyspark.sql import functions as F

from ampline.operators import stations
from ampline.plans import jobs, streams
from ampline.sources.tables import SCHEMAS, table_path
from ampline.streaming import vehicles as vstream
from tests.helpers import BEV, raw_df, record, ts
from tests.test_streams import land


def test_streaming_gate_logs_each_batch_once(spark, scratch):
    src, audit_dir, chk = (os.path.join(scratch, d) for d in ("raw", "audit", "chk"))
    os.makedirs(src)
    good = (record("V1", "King", "seattle", "wa", 2020, "acme", "one", BEV, "Eligible", 1), "f", 0, "2024-01-01 00:00:00")
    bad = (record("", "King", "seattle", "wa", 2020, "", "one", BEV, "Eligible", 1), "f", 1, "2024-01-01 00:00:00")
    land(spark, raw_df(spark, [good, bad]), src, "f1", 1)
    vstream.quality_gate_stream(spark, vstream.raw_stream(spark, src, 1), audit_dir, chk, "2024-01-02 00:00:00")
    land(spark, raw_df(spark, [good]), src, "f2", 2)
    vstream.quality_gate_stream(spark, vstream.raw_stream(spark, src, 1), audit_dir, chk, "2024-01-02 00:00:00")
    vstream.quality_gate_stream(spark, vstream.raw_stream(spark, src, 1), audit_dir, chk, "2024-01-02 00:00:00")
    results = spark.read.parquet(os.path.join(audit_dir, "dq_results"))
    assert results.select("run_partition").distinct().count() == 2
    vin = {r.run_partition: (r.rows_checked, r.rows_failed) for r in
           results.filter(F.col("check_name") == "NULL_VIN_CHECK").collect()}
    assert sorted(vin.values()) == [(1, 0), (2, 1)]
    assert spark.read.parquet(os.path.join(audit_dir, "dlq")).count() == 2


def test_hourly_cycle_and_refresh(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    steps = {r.step: (r.status, r.rows) for r in streams.hourly_bronze_cycle(spark, root).collect()}
    assert steps["flatten_staged_documents"][0] == "RAN" and steps["flatten_staged_documents"][1] > 0
    assert steps["merge_station_changes"][0] == "RAN"
    assert steps["bronze_quality_gate"] == ("RAN", 8)
    log = streams.hourly_bronze_cycle(spark, root).collect()
    assert [(r.status, r.rows) for r in log] == [("SKIPPED", 0)] * 3  # nothing new since the first cycle
    assert all(r.duration_seconds is not None and r.duration_seconds >= 0 and r.executed_by for r in log)
    queued = jobs.dead_letters(spark, root, "BRONZE")
    assert queued.count() > 0 and jobs.check_log(spark, root).where("check_name = 'NULL_VIN_CHECK'").count() > 0
    refreshed = jobs.refresh_layers(spark, root).collect()
    tables = {r.table_name: r.row_count for r in refreshed}
    published = jobs.lakehouse(spark, root).dimension_published
    assert {r.table_name: r.status for r in refreshed}["dim_charging_stations"] == ("WRITTEN" if published else "NOT PUBLISHED")
    assert published or tables["dim_charging_stations"] is None
    assert tables["fact_ev_registrations"] == jobs.build_registration_fact(spark, root).count()
    assert tables["agg_ev_yoy_growth"] == jobs.ev_yoy_growth(spark, root).count()
    for name in ("clean_ev_population", "pg_charging_stations", "agg_ev_by_region", "agg_ev_by_make_model",
                 "agg_ev_charging_coverage"):
        assert name in tables


def test_redrive_reports_each_redriven_vehicle(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = jobs.redrive_quarantined_records(spark, root)
    _, redriven = jobs.quarantine.resolve(jobs.lakehouse(spark, root).table("dlq_entries"),
                                          jobs.lakehouse(spark, root).table("dlq_decisions"))
    assert out.count() == redriven.count()
    assert out.select("dlq_id").distinct().count() == out.count()
    assert out.filter(F.col("now_passes").isNull()).count() == 0


def tables_of(spark, scratch, **frames):
    """A folder of made-up input tables; those not given are empty."""
    for name, schema in SCHEMAS.items():
        frames.get(name, spark.createDataFrame([], schema)).write.parquet(table_path(scratch, name))
    return scratch


def test_fixed_vehicles_reenter(spark, scratch):
    car = lambda vin, make: record(vin, "King", "seattle", "wa", 2020, make, "one", BEV, "Eligible", 1)
    raw = raw_df(spark, [(car("V1", "old"), "f", 0, "2024-01-01 00:00:00"), (car("V2", "newest"), "f", 1, "2024-09-01 00:00:00"),
                         (car("", "other"), "f", 2, "2024-01-01 00:00:00")])
    entry = lambda i, text: (i, "BRONZE", "BRONZE.RAW_EV_POPULATION", "NULL_VIN_CHECK", text, "why", ts("2024-02-01"), None, None, "QUARANTINED")
    queue = spark.createDataFrame([entry("passes", car("", "x")), entry("late", car("", "x")), entry("fails", car("", "x")),
                                   entry("station", '{"STATION_ID": 7, "POWER_LEVEL_KW": 50}')], SCHEMAS["dlq_entries"])
    decide = lambda i, fixed: (i, "REDRIVE", fixed, ts("2024-03-01"), "steward")
    decisions = spark.createDataFrame([decide("passes", car("V1", "fixed")), decide("passes", None), decide("late", car("V2", "stale")),
                                       decide("fails", None), decide("station", None)], SCHEMAS["dlq_decisions"])
    root = tables_of(spark, scratch, ev_raw_records=raw, dlq_entries=queue, dlq_decisions=decisions)
    for _ in range(2):  # the same decisions again change nothing
        silver = {r.vin: (r.make, r.source_file_name) for r in jobs.reenter_fixed_vehicles(spark, root).collect()}
        assert silver == {"V1": ("FIXED", "passes"), "V2": ("NEWEST", "f"), "": ("OTHER", "f")}
        log = {r.dlq_id: (r.now_passes, r.in_silver) for r in jobs.redrive_quarantined_records(spark, root).collect()}
        assert log == {"passes": (True, True), "late": (True, False), "fails": (False, False), "station": (True, False)}
        assert [r.raw_record for r in jobs.dead_letters(spark, root, "BRONZE").collect()] == [car("", "x")]


def test_full_quality_run_replaces_its_own_rows(spark, scratch):
    car = lambda vin: record(vin, "King", "seattle", "wa", 2020, "make", "one", BEV, "Eligible", 1)
    bad = raw_df(spark, [(car(""), "f", 0, "2024-01-01 00:00:00"), (car("V"), "f", 1, "2024-01-01 00:00:00")])
    root = tables_of(spark, scratch, ev_raw_records=bad)
    found = {r.check_name: (r.rows_failed, r.quarantined) for r in jobs.full_quality_run(spark, root, "run/1").collect()}
    assert len(found) == 17 and found["NULL_VIN_CHECK"] == (1, 1)
    jobs.full_quality_run(spark, root, "run 2")
    raw_df(spark, [(car("W"), "g", 0, "2024-01-02 00:00:00")]).write.mode("overwrite").parquet(table_path(root, "ev_raw_records"))
    again = {r.check_name: (r.rows_failed, r.quarantined) for r in jobs.full_quality_run(spark, root, "run/1").collect()}
    assert again["NULL_VIN_CHECK"] == (0, 0)
    assert jobs.dead_letters(spark, root, "BRONZE", "run/1").count() == 0  # the clean retry leaves no old failures
    assert jobs.dead_letters(spark, root, "BRONZE", "run 2").count() == 1
    assert jobs.check_log(spark, root, "run/1").count() == 17 and jobs.check_log(spark, root).count() == 34


def test_appends(spark, scratch):
    landed = spark.createDataFrame([("a.json", ts("2024-01-01"), '{"data": [[1], [2]]}')] * 2, SCHEMAS["ev_landing_docs"])
    event = lambda i: (i, "p", "BRONZE", "s", "t", "LOAD", 1, "SUCCESS", None, ts("2024-01-01"), ts("2024-01-02"), "me")
    events = spark.createDataFrame([event(1), event(1), event(2)], SCHEMAS["run_events"])
    root = tables_of(spark, scratch, ev_landing_docs=landed, run_events=events)
    assert jobs.load_file_to_raw(spark, root).count() == 4 and jobs.load_file_to_raw(spark, root).count() == 4
    assert spark.read.parquet(jobs.lakehouse(spark, root).lasting(jobs.RAW_LOADS)).count() == 8
    assert jobs.log_run_events(spark, root).count() == 2
    spark.createDataFrame([event(2), event(3)], SCHEMAS["run_events"]).write.mode("overwrite").parquet(table_path(root, "run_events"))
    assert sorted(r.event_id for r in jobs.log_run_events(spark, root).collect()) == [2, 3]
    assert spark.read.parquet(jobs.lakehouse(spark, root).lasting("audit_pipeline_log")).count() == 3


def test_members_left_out_take_defaults(spark):
    given = ['{"station_id": 1, "station_name": "a", "num_ports": null, "status": null, "power_level_kw": 50, "latitude": 47.123456}',
             '{"station_id": 2, "station_name": " b ", "last_updated": "2024-01-01 00:00:00.000001"}']
    now = ts("2024-05-01")
    rows = stations.read_deliveries(spark.createDataFrame([(g,) for g in given], "delivery string"), now).collect()
    assert [(r.station_id, r.station_name, r.num_ports, r.status, r.last_updated, r.power_level_kw, str(r.latitude)) for r in rows] == [
        (1, "a", None, None, now, 50, "47.123456"), (2, " b ", 1, "Active", ts("2024-01-01 00:00:00.000001"), None, "None")]
