"""Jobs over a folder of input tables.

Every job takes the Spark session and the folder holding the pipeline's
input tables (``ev_raw_records``, ``ev_landing_docs``, ``station_snapshots``,
``station_changes``, ``dq_results``, ``dlq_entries``, ``dlq_decisions``,
``run_events``) and returns a DataFrame. Jobs that write a table write it
under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.functions import json_array, position, stable_id
from ampline.operators import (
    approx,
    audit,
    metrics,
    quality,
    quarantine,
    reports,
    stations,
    vehicles,
)
from ampline.plans.lakehouse import Lakehouse, lakehouse, rebuild
from ampline.sources import documents
from ampline.sources.home import KeyedTable
from ampline.sources.sinks import export_partitioned, export_table, materialize, read_run_rows, write_run_rows
from ampline.sources.tables import DLQ_COLUMNS, DQ_RESULT_COLUMNS, SCHEMAS
from ampline.streaming.versions import exists

DEFAULT_RUN_ID = "adhoc"
LOG = logging.getLogger(__name__)


def _lh(spark: SparkSession, root: str) -> Lakehouse:
    return lakehouse(spark, root)


def as_of(df: DataFrame, *cols: str):
    """Latest value of the given time columns: a report's default "now"."""
    return df.agg(F.greatest(*[F.max(c) for c in cols]) if len(cols) > 1 else F.max(cols[0])).first()[0]


def _gold(lh: Lakehouse, name: str, build) -> DataFrame:
    return lh._once(name, build)[0]


CHECK_LOG, BRONZE_QUEUE, SILVER_QUEUE = "audit_dq_results", "dlq_bronze", "dlq_silver"
RAW_LOADS = "raw_ev_population"


def _appended(lh: Lakehouse, df: DataFrame, table: str, run_id: str, part: str) -> DataFrame:
    """Append ``df`` to an audit table as step ``part`` of run ``run_id``; return the appended rows."""
    return write_run_rows(df, lh.lasting(table), run_id, part)


def check_log(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The logged check results of all suites, of one run or of all."""
    return read_run_rows(spark, _lh(spark, root).lasting(CHECK_LOG), SCHEMAS["dq_results"], run_id)


def dead_letters(spark: SparkSession, root: str, layer: str, run_id: str | None = None) -> DataFrame:
    """The dead-letter queue of a layer (BRONZE or SILVER), of one run or of all."""
    table = BRONZE_QUEUE if layer == "BRONZE" else SILVER_QUEUE
    return read_run_rows(spark, _lh(spark, root).lasting(table), SCHEMAS["dlq_entries"], run_id)


# ------------------------------------------------------------------ Bronze vehicles


def positional_projection(spark: SparkSession, root: str) -> DataFrame:
    """Typed Bronze view: record positions 8 to 24 as typed columns plus the array width, every raw row kept, nothing cleaned."""
    return vehicles.project_positional(_lh(spark, root).table("ev_raw_records"))


def load_preview(spark: SparkSession, root: str) -> DataFrame:
    """A quick look after a load: five raw records as make, model and model-year text, in no order."""
    return vehicles.preview(_lh(spark, root).table("ev_raw_records"))


def duplicate_vin_year_groups(spark: SparkSession, root: str) -> DataFrame:
    """Raw (VIN, model-year) texts held by two or more raw records, with counts, files and load span."""
    return vehicles.duplicate_key_groups(_lh(spark, root).table("ev_raw_records"))


def late_file_loads(spark: SparkSession, root: str) -> DataFrame:
    """Loads that happened more than 30 days after the date in their landing folder path."""
    return vehicles.late_loads(_lh(spark, root).table("ev_raw_records"))


def records_with_wrong_width(spark: SparkSession, root: str) -> DataFrame:
    """Per file and width, raw records whose array does not have the expected 25 positions."""
    return vehicles.wrong_width_records(_lh(spark, root).table("ev_raw_records"))


def city_name_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Every raw city spelling with its cleaned Silver form and how often it occurs."""
    return vehicles.city_spellings(_lh(spark, root).table("ev_raw_records"))


def vehicle_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles whose raw records differ between loads, and which fields changed."""
    return vehicles.vehicle_revisions(_lh(spark, root).table("ev_raw_records"))


def account_for_raw_records(spark: SparkSession, root: str) -> DataFrame:
    """What became of every raw record, per load: kept, replaced, too short, quarantined."""
    return vehicles.account_for_records(_lh(spark, root).table("ev_raw_records"))


def landed_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """The landing area: per file name its deliveries, pick-up times, compression, size and shape."""
    return documents.file_listing(_lh(spark, root).table("ev_landing_docs"))


def load_file_to_raw(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Append the records of every landed delivery to the raw records, stamped with one load time; returns them.

    Loading again appends them again.
    """
    lh = _lh(spark, root)
    landed = lh.table("ev_landing_docs")
    now = now if now is not None else as_of(landed, "loaded_at")
    rows = documents.load_files(landed, quality.timestamp_value(now))
    return write_run_rows(rows, lh.lasting(RAW_LOADS), f"load-{uuid.uuid4().hex}", "records")


def staged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Staging content for the landed files (batch form of the ingest stream)."""
    return documents.stage_documents(_lh(spark, root).table("ev_landing_docs"))


def reconcile_flatten(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, now=None) -> DataFrame:
    """Records held by staged documents against raw rows, as one logged check with its counts."""
    lh = _lh(spark, root)
    raw = lh.table("ev_raw_records")
    now = now if now is not None else as_of(raw, "loaded_at")
    found = quality.reconcile_flatten(staged_documents(spark, root), raw, run_id, now)
    found = materialize(found, lh.path("flatten_counts"), observe_rows=False)[0]
    logged = found.withColumn("run_id", F.lit(run_id)).withColumn(
        "dq_id", stable_id(F.lit(run_id), F.lit("flatten"), F.col("check_name"))
    )
    _appended(lh, logged.select(*DQ_RESULT_COLUMNS), CHECK_LOG, run_id, "flatten")
    return found


# ------------------------------------------------------------------ Silver and Gold vehicles


def clean_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """The Silver vehicle table: typed, cleaned records, newest load per raw VIN and model year."""
    return _lh(spark, root).silver_vehicles()


def build_registration_fact(spark: SparkSession, root: str) -> DataFrame:
    """The Gold registration fact: Silver vehicles with short EV type, clean-fuel flag and registration time."""
    return _lh(spark, root).fact()


def export_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export the fact and the published station dimension as Parquet, replacing earlier exports; returns the fact read back."""
    lh = _lh(spark, root)
    dimension = lh.dimension()
    if lh.dimension_published:
        export_table(dimension, lh.lasting("export", "dim_charging_stations"))
    return export_table(lh.fact(), lh.lasting("export", "fact_ev_registrations"))


def registration_changes(spark: SparkSession, root: str) -> DataFrame:
    """Publish the registrations that loads have added or changed since the last call; returns all published changes."""
    lh = _lh(spark, root)
    table = lh.lasting("export", "registration_changes")
    changes = vehicles.registration_changes(lh.table("ev_raw_records"))
    fresh = changes
    if exists(spark, table):
        known = read_run_rows(spark, table, changes.schema).select(
            F.col("vin").alias("known_vin"), F.col("model_year").alias("known_year"), F.col("registered_at").alias("known_at")
        )
        same = F.expr("vin <=> known_vin AND model_year <=> known_year AND registered_at <=> known_at")
        fresh = materialize(changes.join(known, same, "left_anti"), lh.path("fresh_changes"), observe_rows=False)[0]
    if fresh is changes or not fresh.isEmpty():
        write_run_rows(fresh, table, f"load-{uuid.uuid4().hex}")
    return read_run_rows(spark, table, changes.schema)


def fact_partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the fact with one folder per state and model year, so that readers open only what they need."""
    lh = _lh(spark, root)
    return export_partitioned(lh.fact(), lh.lasting("export", "fact_by_state_and_year"), ["state", "model_year"])


# ------------------------------------------------------------------ stations


def apply_station_changes(spark: SparkSession, root: str) -> DataFrame:
    """The station current state: the change feed merged in order, with soft deletes."""
    return _lh(spark, root).station_state()


def diff_station_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The net change feed between consecutive snapshots of the station table."""
    return stations.diff_snapshots(_lh(spark, root).table("station_snapshots"))


def rebuild_state_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The station current state rebuilt from the changes between successive snapshots."""
    return stations.rebuild_from_snapshots(_lh(spark, root).table("station_snapshots"))


def clean_stations(spark: SparkSession, root: str) -> DataFrame:
    """Silver stations: live, keyed, power within 1..500 kW, with normalised text."""
    return _lh(spark, root).silver_stations()


def build_station_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The station dimension with charging tiers, published only when the Silver assertions pass."""
    return _lh(spark, root).dimension()


def station_assertions(spark: SparkSession, root: str) -> DataFrame:
    """The eight Silver station assertions with failure counts and warn and error flags."""
    return _lh(spark, root).assertions()


def accepted_state_violations(spark: SparkSession, root: str) -> DataFrame:
    """Silver station states outside the accepted codes, with how many stations carry each."""
    return quality.accepted_state_violations(_lh(spark, root).silver_stations())


def conform_station_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot rows that satisfy the typed station table; rejected rows are written aside."""
    lh = _lh(spark, root)
    accepted, rejected = stations.conform(stations.latest_snapshot(lh.table("station_snapshots")))
    materialize(rejected, lh.path("pg_raw_charging_stations_rejected"), observe_rows=False)
    return materialize(accepted, lh.path("pg_raw_charging_stations"), observe_rows=False)[0]


def load_station_deliveries(spark: SparkSession, root: str, deliveries: DataFrame, now) -> DataFrame:
    """Append JSON station objects to the typed station table, with defaults for members left out; returns the new rows.

    Rows that break a rule of that table are appended to its rejected rows, with the rules.
    """
    lh = _lh(spark, root)
    accepted, rejected = stations.conform(stations.read_deliveries(deliveries, now))
    load = f"load-{uuid.uuid4().hex}"
    write_run_rows(rejected, lh.lasting("station_deliveries_rejected"), load, "stations")
    return write_run_rows(accepted, lh.lasting("station_deliveries"), load, "stations")


def station_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every charging station with the period in which it held."""
    lh = _lh(spark, root)
    return _gold(lh, "station_history", lambda: stations.station_history(lh.table("station_changes")))


def snapshot_duplicate_station_ids(spark: SparkSession, root: str) -> DataFrame:
    """Station ids that occur more than once within one snapshot, with distinct variants."""
    return stations.snapshot_duplicate_ids(_lh(spark, root).table("station_snapshots"))


def reconcile_station_state(spark: SparkSession, root: str) -> DataFrame:
    """Source rows of the latest snapshot against live current-state rows."""
    lh = _lh(spark, root)
    return quality.station_reconciliation(lh.station_state(), stations.latest_snapshot(lh.table("station_snapshots")))


def station_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """The current station picture: state rows, live rows and ports, live stations per tier."""
    return stations.state_summary(_lh(spark, root).station_state())


def station_change_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per change batch: changes by kind, redelivered rows, stations touched and capture span."""
    return stations.change_activity(_lh(spark, root).table("station_changes"))


def live_stations_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Live stations, live ports and soft-deleted stations after each change batch."""
    return stations.live_counts_per_batch(_lh(spark, root).table("station_changes"))


def network_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per charging network: stations, ports, power and reach."""
    return metrics.network_summary(_lh(spark, root).dimension())


# ------------------------------------------------------------------ Gold aggregates


def ev_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Regional adoption per state, county and city (Gold table)."""
    lh = _lh(spark, root)
    return _gold(lh, "agg_ev_by_region", lambda: metrics.by_region(lh.fact()))


def ev_by_make_model(spark: SparkSession, root: str) -> DataFrame:
    """Market share per make, model and short EV type (Gold table)."""
    lh = _lh(spark, root)
    return _gold(lh, "agg_ev_by_make_model", lambda: metrics.by_make_model(lh.fact()))


def ev_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly registrations for model years 2010 to 2025 with growth over the previous present year (Gold table)."""
    lh = _lh(spark, root)
    return _gold(lh, "agg_ev_yoy_growth", lambda: metrics.yoy_growth(lh.fact()))


def charging_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Charging coverage per city with ports counted once per matching registration (Gold table)."""
    lh = _lh(spark, root)
    return _gold(lh, "agg_ev_charging_coverage", lambda: metrics.coverage(lh.fact(), lh.dimension(), "joined"))


def charging_coverage_distinct_ports(spark: SparkSession, root: str) -> DataFrame:
    """Charging coverage per city with each matching station's ports counted once."""
    lh = _lh(spark, root)
    return _gold(
        lh, "agg_ev_charging_coverage_distinct_ports",
        lambda: metrics.coverage(lh.fact(), lh.dimension(), "distinct"),
    )


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline: total EVs, BEV share, peak yearly growth and average range."""
    return reports.headline_kpis(ev_by_region(spark, root), ev_yoy_growth(spark, root))


def registrations_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Registrations per non-null make."""
    return reports.by_make(ev_by_make_model(spark, root))


def growth_series(spark: SparkSession, root: str) -> DataFrame:
    """The yearly growth series for charts, in ascending model year."""
    return reports.growth_series(ev_yoy_growth(spark, root))


def top_regions(spark: SparkSession, root: str) -> DataFrame:
    """The 20 cities with the most registrations."""
    return reports.top_regions(ev_by_region(spark, root))


def top_models(spark: SparkSession, root: str) -> DataFrame:
    """The 15 make, model and type groups with the most registrations."""
    return reports.top_models(ev_by_make_model(spark, root))


def top_makes(spark: SparkSession, root: str) -> DataFrame:
    """The ten makes with the most registrations."""
    return reports.top_makes(registrations_by_make(spark, root))


def coverage_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Cities with at least one station, ranked by EVs per station."""
    return reports.coverage_ranking(charging_coverage(spark, root))


def cities_without_station(spark: SparkSession, root: str) -> DataFrame:
    """EV cities with no station in the dimension, with their EV counts."""
    lh = _lh(spark, root)
    return metrics.cities_without_station(lh.fact(), lh.dimension())


def registrations_with_stations(spark: SparkSession, root: str) -> DataFrame:
    """Each registration with every station of its city and state; unmatched ones kept."""
    lh = _lh(spark, root)
    return metrics.enrich(lh.fact(), lh.dimension())


def coverage_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Per EV city and charging tier: EVs, stations, ports and EVs per port."""
    lh = _lh(spark, root)
    return metrics.coverage_by_tier(lh.fact(), lh.dimension())


def fast_charger_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each city's vehicles to the nearest fast charger, across city limits."""
    lh = _lh(spark, root)
    return metrics.fast_charger_distance(lh.fact(), lh.dimension())


def coverage_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles, stations and ports per county at the end of each month, as known then."""
    candidates = vehicles.silver_candidates(_lh(spark, root).table("ev_raw_records"))
    return metrics.coverage_over_time(candidates, station_history(spark, root))


def fill_unknown_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Registrations with unknown electric ranges filled from like vehicles."""
    return vehicles.fill_unknown_ranges(_lh(spark, root).fact())


def make_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Each make's share of registrations within its state, with its rank."""
    return metrics.make_share_by_state(_lh(spark, root).fact())


def top_models_per_county(spark: SparkSession, root: str) -> DataFrame:
    """The three most registered make and model pairs of each state and county."""
    return metrics.top_models_per_county(_lh(spark, root).fact())


def yoy_growth_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Yearly registrations per state and county with growth over the county's previous present year."""
    return metrics.yoy_growth_by_county(_lh(spark, root).fact())


def range_trend_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Registrations and known electric range per model year and short EV type."""
    return metrics.range_trend_by_type(_lh(spark, root).fact())


def tier_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Stations and ports per charging tier and state, with the DC-fast share of ports."""
    return metrics.tier_mix_by_state(_lh(spark, root).dimension())


def utility_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Registrations per electric utility, splitting the multi-utility text."""
    return metrics.utility_registrations(_lh(spark, root).fact())


def sample_registrations(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of the registration fact (each row kept with probability ``fraction``)."""
    return reports.sample_rows(_lh(spark, root).fact(), ["vin", "model_year"], fraction, seed)


def approx_distinct_vins_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct VINs per state and county, from stored sketches (exact for small counties)."""
    lh, keys = _lh(spark, root), ["state", "county"]
    sketches = _gold(lh, "vin_sketches_by_county", lambda: approx.distinct_sketches(lh.fact(), keys, "vin"))
    est = approx.estimate_distinct(sketches, keys)
    return est.select(
        "state", "county", F.col("approx_distinct").alias("approx_distinct_vins"), F.col("rows").alias("fact_rows")
    )


def approx_range_percentiles_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of known electric range per make."""
    q = approx.approx_percentiles(_lh(spark, root).fact(), "make", "electric_range", [0.5, 0.9], ["p50", "p90"])
    return q.select("make", F.col("n").alias("ranges"), "p50", "p90")


def approx_top_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities holding at least one percent of all registrations, with their counts and shares."""
    fact = _lh(spark, root).fact().select(F.upper("city").alias("city_upper"), "state")
    return approx.heavy_hitters(fact, ["city_upper", "state"], 0.01)


# ------------------------------------------------------------------ quality suites


def run_bronze_vehicle_checks(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, now=None) -> DataFrame:
    """The Bronze vehicle check suite, logged for ``run_id``, with failing rows quarantined."""
    lh = _lh(spark, root)
    raw = lh.table("ev_raw_records")
    now = now if now is not None else as_of(raw, "loaded_at")
    results = quality.bronze_vehicle_checks(raw, staged_documents(spark, root), run_id, now)
    _appended(lh, quarantine.quarantine_vehicles(raw, run_id, now), BRONZE_QUEUE, run_id, "vehicles")
    return _appended(lh, results, CHECK_LOG, run_id, "bronze_vehicles")


def quarantine_bronze_vehicles(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, now=None) -> DataFrame:
    """Raw records missing a VIN or make, copied to the Bronze dead-letter queue for ``run_id``."""
    lh = _lh(spark, root)
    raw = lh.table("ev_raw_records")
    now = now if now is not None else as_of(raw, "loaded_at")
    return _appended(lh, quarantine.quarantine_vehicles(raw, run_id, now), BRONZE_QUEUE, run_id, "vehicles")


def run_bronze_station_checks(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, now=None) -> DataFrame:
    """The Bronze station check suite over live current-state rows, with out-of-range power quarantined."""
    lh = _lh(spark, root)
    state = lh.station_state()
    now = now if now is not None else as_of(state, "merged_at")
    source = stations.latest_snapshot(lh.table("station_snapshots"))
    results = quality.bronze_station_checks(state, source, run_id, now)
    _appended(lh, quarantine.quarantine_station_power(state, run_id, now), BRONZE_QUEUE, run_id, "stations")
    return _appended(lh, results, CHECK_LOG, run_id, "bronze_stations")


def quarantine_station_power(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, now=None) -> DataFrame:
    """Live stations with power outside 1..500 kW, copied to the Bronze dead-letter queue."""
    lh = _lh(spark, root)
    state = lh.station_state()
    now = now if now is not None else as_of(state, "merged_at")
    return _appended(lh, quarantine.quarantine_station_power(state, run_id, now), BRONZE_QUEUE, run_id, "stations")


def run_silver_vehicle_checks(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, now=None) -> DataFrame:
    """The Silver vehicle check suite, with failing Silver rows quarantined."""
    lh = _lh(spark, root)
    silver, raw = lh.silver_vehicles(), lh.table("ev_raw_records")
    now = now if now is not None else as_of(raw, "loaded_at")
    results = quality.silver_vehicle_checks(silver, raw, run_id, now)
    _appended(lh, quarantine.quarantine_silver(silver, run_id, now), SILVER_QUEUE, run_id, "vehicles")
    return _appended(lh, results, CHECK_LOG, run_id, "silver_vehicles")


def run_comprehensive_checks(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, now=None) -> DataFrame:
    """Cross-layer checks: record width, EV type domain, freshness and EV cities without a station."""
    lh = _lh(spark, root)
    raw, silver = lh.table("ev_raw_records"), lh.silver_vehicles()
    now = now if now is not None else as_of(raw, "loaded_at")
    refs = metrics.city_reference_counts(lh.fact(), lh.dimension())
    results = quality.comprehensive_checks(raw, silver, refs, run_id, now)
    logged = results.withColumns({c: F.lit(None).cast("string") for c in ("table_name", "details")})
    return _appended(lh, logged.select(*DQ_RESULT_COLUMNS), CHECK_LOG, run_id, "comprehensive").select(results.columns)


def full_quality_run(spark: SparkSession, root: str, run_id: str = "full", now=None) -> DataFrame:
    """All check suites under one run id, with the dead-letter entries that the run leaves for each check.

    Results go to one check log and failing rows to their layer's queue. Repeating a run
    id replaces its results and entries. FAIL and WARN results are logged as alerts.
    """
    now = now if now is not None else as_of(_lh(spark, root).table("ev_raw_records"), "loaded_at")
    suites = (run_bronze_vehicle_checks, run_bronze_station_checks, run_silver_vehicle_checks, run_comprehensive_checks)
    logged = [suite(spark, root, run_id, now) for suite in suites]
    results = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), logged)
    for alert in audit.alerts(results, now).collect():
        LOG.warning("%s: %s failed for %s rows", alert.status, alert.check_name, alert.rows_failed)
    queued = dead_letters(spark, root, "BRONZE", run_id).union(dead_letters(spark, root, "SILVER", run_id))
    counts = queued.groupBy(F.col("failed_check").alias("check_name")).agg(F.count(F.lit(1)).alias("quarantined"))
    return results.join(counts, "check_name", "left").select(
        "run_id", "check_name", "layer", "check_type", "rows_checked", "rows_failed", "pass_rate", "status", "threshold",
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
    )


# ------------------------------------------------------------------ audit history and quarantine


def recent_check_results(
    spark: SparkSession, root: str, k: int = 30, layer: str | None = None, table_like: str | None = None
) -> DataFrame:
    """The latest ``k`` logged check results, optionally for one layer or a table pattern."""
    return reports.recent_results(_lh(spark, root).table("dq_results"), k, layer, table_like)


def check_alerts(spark: SparkSession, root: str, now=None, hours: int = 1) -> DataFrame:
    """FAIL and WARN results logged in the ``hours`` before ``now`` (default: the latest check time)."""
    results = _lh(spark, root).table("dq_results")
    now = now if now is not None else as_of(results, "checked_at")
    return audit.alerts(results, now, hours)


def check_status_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per check and day: runs, PASS, WARN and FAIL counts, failed rows and mean pass rate."""
    return audit.status_trend(_lh(spark, root).table("dq_results"))


def open_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter entries still waiting for a decision."""
    return quarantine.open_entries(_lh(spark, root).table("dlq_entries"))


def quarantine_summary(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Dead-letter backlog per layer, source, check and status, with distinct payloads and age."""
    dlq = _lh(spark, root).table("dlq_entries")
    now = now if now is not None else as_of(dlq, "quarantined_at")
    return quarantine.backlog(dlq, now)


def silver_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Open Silver dead-letter entries per check and offending value."""
    return quarantine.silver_backlog(_lh(spark, root).table("dlq_entries"))


def resolve_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The dead-letter queue after applying steward decisions; redriven payloads are written aside."""
    lh = _lh(spark, root)
    updated, redriven = quarantine.resolve(lh.table("dlq_entries"), lh.table("dlq_decisions"))
    materialize(redriven, lh.path("dlq_redriven_payloads"), observe_rows=False)
    return materialize(updated, lh.path("dlq_entries_resolved"), observe_rows=False)[0].select(*DLQ_COLUMNS)


def _reentered(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Return redriven vehicle payloads to Bronze and Silver; (the Silver table, one row per payload).

    Payloads that still lack a VIN or make go back to the Bronze queue. The others are
    appended to the raw records under their entry's id and merged into Silver, where
    only the buckets that they fall into are rewritten.
    """
    lh = _lh(spark, root)
    _, redriven = quarantine.resolve(lh.table("dlq_entries"), lh.table("dlq_decisions"))
    records = redriven.where(r"payload RLIKE '^\\s*\\['").selectExpr(
        "payload AS raw_data", "dlq_id AS source_file_name", "0L AS source_file_row", "decided_at AS loaded_at"
    )
    records = materialize(records, lh.path("redriven_vehicles"), observe_rows=False)[0]
    failing = quarantine.quarantine_vehicles(records, "redriven")
    failing = _appended(lh, failing, BRONZE_QUEUE, "redriven", "vehicles")
    failed_texts = failing.select(F.col("raw_record").alias("raw_data")).distinct()
    passing = write_run_rows(records.join(failed_texts, "raw_data", "left_anti"), lh.lasting(RAW_LOADS), "redriven")

    table = KeyedTable(spark, lh.path("silver_with_redriven"), vehicles.SILVER_KEYS, vehicles.SILVER_RANK)
    if not exists(spark, table.path):
        table.merge(vehicles.silver_candidates(lh.table("ev_raw_records")))
    rows = materialize(vehicles.silver_candidates(passing), lh.path("redriven_candidates"), observe_rows=False)[0]
    table.merge(rows)
    silver = table.read(rows.schema).select(*vehicles.SILVER_COLUMNS)

    def listed(frame: DataFrame, name: str) -> DataFrame:
        return frame.select("source_file_name", "loaded_at").distinct().withColumn(name, F.lit(True))

    entry = ["source_file_name", "loaded_at"]
    log = records.join(listed(passing, "passed"), entry, "left").join(listed(silver, "in_silver"), entry, "left").selectExpr(
        "source_file_name AS dlq_id", "coalesce(passed, false) AS now_passes", "coalesce(in_silver, false) AS in_silver"
    )
    return silver, write_run_rows(log, lh.lasting("redriven_entries"), "redriven")


def reenter_fixed_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Silver vehicles after steward-fixed records have gone back through Bronze.

    A fixed record counts as loaded when it was decided on: it replaces older loads of
    its vehicle and yields to newer ones. Running again changes nothing.
    """
    return _reentered(spark, root)[0]


def redrive_quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """Send redriven dead-letter payloads back through the checks they failed, and say which now pass.

    Vehicle payloads enter Bronze and Silver if they pass (see ``reenter_fixed_vehicles``);
    ``in_silver`` tells whether the Silver table then holds them or a newer load.
    Station payloads are held to the power range and enter no table.
    """
    lh = _lh(spark, root)
    _, redriven = quarantine.resolve(lh.table("dlq_entries"), lh.table("dlq_decisions"))
    log = _reentered(spark, root)[1]
    vehicle = redriven.join(log, "dlq_id").select(
        "dlq_id", "source_table", "failed_check", position(json_array("payload"), vehicles.VIN_POS).alias("key"),
        "now_passes", "in_silver",
    )
    station = F.from_json("payload", "STATION_ID bigint, POWER_LEVEL_KW bigint")
    others = redriven.where(r"NOT payload RLIKE '^\\s*\\['").withColumn("s", station).select(
        "dlq_id", "source_table", "failed_check", F.col("s.STATION_ID").cast("string").alias("key"),
        F.coalesce(F.col("s.POWER_LEVEL_KW").between(stations.POWER_MIN, stations.POWER_MAX), F.lit(False)).alias("now_passes"),
        F.lit(False).alias("in_silver"),
    )
    return vehicle.unionByName(others)


def log_run_events(spark: SparkSession, root: str) -> DataFrame:
    """The audit run log: one row per distinct pipeline event with its duration in seconds."""
    lh = _lh(spark, root)
    return _gold(lh, "audit_pipeline_log", lambda: _logged(lh, audit.log_runs(lh.table("run_events"))))


def _logged(lh: Lakehouse, entries: DataFrame) -> DataFrame:
    """Append the entries of events that the lasting run log does not have yet; returns its entries for all of them."""
    table = lh.lasting("audit_pipeline_log")
    fresh = entries
    if exists(lh.spark, table):
        fresh = entries.join(read_run_rows(lh.spark, table, entries.schema), "log_id", "left_anti")
    write_run_rows(fresh.select(entries.columns), table, f"load-{uuid.uuid4().hex}")
    return read_run_rows(lh.spark, table, entries.schema).join(entries.select("log_id"), "log_id", "left_semi")


def run_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline and operation: runs, failures, rows affected and durations."""
    return audit.run_duration_stats(log_run_events(spark, root))


def approx_run_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th-percentile run duration per pipeline, with runs over 300 s."""
    log = log_run_events(spark, root).filter(F.col("duration_seconds") >= 0)
    q = approx.approx_percentiles(log, "pipeline_name", "duration_seconds", [0.5, 0.95], ["p50", "p95"])
    over = log.groupBy("pipeline_name").agg(F.count_if(F.col("duration_seconds") > 300).alias("over_limit"))
    return q.join(over, "pipeline_name").select("pipeline_name", F.col("n").alias("runs"), "p50", "p95", "over_limit")


# ------------------------------------------------------------------ scheduled refresh


def refresh_layers(spark: SparkSession, root: str) -> DataFrame:
    """Bring Silver vehicles, fact, station dimension and the four Gold
    aggregates up to date in one run; one row per table with its row count and status.

    A station dimension that failed its assertions is NOT PUBLISHED and has no count.

    Every table is rebuilt from the current inputs into a fresh folder, which
    then serves the session's later jobs.
    """
    lh = rebuild(spark, root)
    lh.silver_vehicles()
    lh.fact()
    lh.dimension()
    for job in (ev_by_region, ev_by_make_model, ev_yoy_growth, charging_coverage):
        job(spark, root)
    held_back = {"dim_charging_stations"} if lh.dimension_published is False else set()
    rows = [
        (name, None, "NOT PUBLISHED") if name in held_back else (name, built[1], "WRITTEN")
        for name, built in lh._built.items()
    ]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, status string")
