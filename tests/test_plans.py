"""Plan shape: no Python evaluation, pruned scans, aggregated joins."""

import os

from ampline.operators import metrics, vehicles
from ampline.plans import jobs
from ampline.plans.lakehouse import Lakehouse
from ampline.sources.tables import SCHEMAS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_jobs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.clean_vehicles, jobs.ev_by_region, jobs.ev_by_make_model, jobs.ev_yoy_growth,
                jobs.charging_coverage, jobs.apply_station_changes, jobs.run_bronze_vehicle_checks,
                jobs.live_stations_per_batch, jobs.utility_registrations):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_projection_reads_only_needed_columns(spark, data_dir):
    raw = jobs.lakehouse(spark, os.path.join(data_dir, "sf0.001")).table("ev_raw_records")
    plan = _plan(vehicles.city_spellings(raw))
    assert "ReadSchema: struct<raw_data:string>" in plan


def test_coverage_joins_aggregates_not_rows(spark, data_dir):
    lh = jobs.lakehouse(spark, os.path.join(data_dir, "sf0.001"))
    df = metrics.coverage(lh.fact(), lh.dimension(), "joined")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    # Both join inputs are aggregates: the join sits above two Aggregate nodes.
    assert plan[join_at:].count("Aggregate") >= 2


def test_dedup_folds_before_shuffle(spark, data_dir):
    raw = jobs.lakehouse(spark, os.path.join(data_dir, "sf0.001")).table("ev_raw_records")
    plan = _plan(vehicles.clean_vehicles(raw))
    assert "partial_max" in plan


def test_records_are_dealt_out_before_they_are_sorted(spark, data_dir):
    """A large row group is not parsed and sorted whole in the task that reads it."""
    raw = jobs.lakehouse(spark, os.path.join(data_dir, "sf0.001")).table("ev_raw_records")
    for job in (vehicles.clean_vehicles, vehicles.registration_changes):
        above, dealt, below = _plan(job(raw)).partition("Exchange hashpartitioning(source_file_row")
        assert dealt and "partial_max" in above and "Sort" in above
        assert "partial_max" not in below and "Sort" not in below


def test_vehicle_shuffles_grow_with_the_raw_table(spark, scratch, monkeypatch):
    """The memory of a task stays the same when the raw table grows; the setting holds only while the table is built."""
    name, seen = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", []
    monkeypatch.setattr("ampline.plans.lakehouse.materialize", lambda df, path: seen.append(int(spark.conf.get(name))) or (df, 0))
    for size in (1 << 20, 1 << 30, 6 << 30):
        lh = Lakehouse(spark, scratch, scratch)
        lh.inputs = (("ev_raw_records.parquet", 0, size, 1), ("station_changes.parquet", 0, 1 << 40, 1))
        monkeypatch.setattr(lh, "table", lambda _: spark.createDataFrame([], SCHEMAS["ev_raw_records"]))
        lh.silver_vehicles()
    assert seen == [int(spark.conf.get("spark.sql.shuffle.partitions")), 64, 384]
    assert spark.conf.get(name, None) is None
