"""Data-quality check suites, assertions and check-result rows.

Each suite computes its row-level counts in one fused aggregate per table
(one scan), gathers the scalars into a single row and turns that row into
one result row per check. Results never block later steps; callers may
decide to stop on a FAIL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampline.functions import pass_rate, pass_rate_sql, position, stable_id
from ampline.operators.common import with_scalars
from ampline.operators.stations import POWER_MAX, POWER_MIN
from ampline.operators.vehicles import (
    BEV_TEXT,
    EXPECTED_WIDTH,
    MAKE_POS,
    PHEV_TEXT,
    VIN_POS,
    width,
)

# State codes accepted on Silver stations.
ACCEPTED_STATES = ["AZ", "CA", "CO", "FL", "IL", "KS", "MA", "NV", "NY", "OR", "TX", "WA"]

# Table names written into check results and dead-letter entries.
BRONZE_VEHICLES = "BRONZE.RAW_EV_POPULATION"
BRONZE_STATIONS = "PG_BRONZE.PG_CHARGING_STATIONS"
SILVER_VEHICLES = "SILVER.CLEAN_EV_POPULATION"

RESULT_FIELDS = [
    "check_name",
    "table_name",
    "layer",
    "check_type",
    "rows_checked",
    "rows_failed",
    "pass_rate",
    "status",
    "threshold",
    "details",
]
RESULT_COLUMNS = [
    "dq_id",
    "run_id",
    "check_name",
    "table_name",
    "layer",
    "check_type",
    "rows_checked",
    "rows_failed",
    "pass_rate",
    "status",
    "threshold",
    "checked_at",
    "details",
]


def timestamp_value(now: object | None) -> Column:
    """A fixed check time as ``timestamp_ntz``; the session's local time when None."""
    if now is None:
        return F.localtimestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, _dt.datetime):
        now = now.isoformat(sep=" ")
    return F.lit(str(now)).cast("timestamp_ntz")


def _dec(v: float) -> Column:
    return F.lit(v).cast("decimal(5,2)")


def check_row(
    name: str,
    table: str | None,
    layer: str,
    check_type: str,
    checked: Column,
    failed: Column,
    rate: Column | None,
    status: Column,
    threshold: float,
    details: Column | None,
) -> Column:
    """One check result as a struct of the result fields."""
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(table).cast("string").alias("table_name"),
        F.lit(layer).alias("layer"),
        F.lit(check_type).alias("check_type"),
        checked.cast("bigint").alias("rows_checked"),
        failed.cast("bigint").alias("rows_failed"),
        (rate if rate is not None else F.lit(None)).cast("decimal(5,2)").alias("pass_rate"),
        status.alias("status"),
        _dec(threshold).alias("threshold"),
        (details if details is not None else F.lit(None)).cast("string").alias("details"),
    )


def results_from(scalars: DataFrame, checks: list[Column], run_id: str, now: object | None) -> DataFrame:
    """Turn a one-row frame of counts into result rows, one per check."""
    rows = scalars.select(F.inline(F.array(*checks)))
    return rows.select(
        stable_id(F.lit(run_id), F.col("check_name")).alias("dq_id"),
        F.lit(run_id).alias("run_id"),
        *RESULT_FIELDS[:-1],
        timestamp_value(now).alias("checked_at"),
        "details",
    ).select(*RESULT_COLUMNS)


def pass_if_zero(failed: Column, otherwise: str) -> Column:
    return F.when(failed == 0, F.lit("PASS")).otherwise(F.lit(otherwise))


def graded(rate: Column, pass_at: float, warn_at: float) -> Column:
    """PASS at or above ``pass_at``, WARN at or above ``warn_at``, else FAIL."""
    return (
        F.when(rate >= F.lit(pass_at), F.lit("PASS"))
        .when(rate >= F.lit(warn_at), F.lit("WARN"))
        .otherwise(F.lit("FAIL"))
    )


def _json(**fields: Column) -> Column:
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]))


# SQL-text forms of the same pieces. A suite declares all of its result rows
# as one expression list, which Spark parses in one call instead of building
# every field through a separate client round trip.


def _text(value: str | None) -> str:
    return "CAST(NULL AS STRING)" if value is None else "'" + value + "'"


def json_sql(**fields: str) -> str:
    """``to_json`` of a struct whose fields are SQL expressions, in order."""
    return "to_json(named_struct(" + ", ".join(f"'{k}', {v}" for k, v in fields.items()) + "))"


def pass_if_zero_sql(failed: str, otherwise: str) -> str:
    return f"CASE WHEN ({failed}) = 0 THEN 'PASS' ELSE '{otherwise}' END"


def graded_sql(rate: str, pass_at: float, warn_at: float) -> str:
    return f"CASE WHEN ({rate}) >= {pass_at} THEN 'PASS' WHEN ({rate}) >= {warn_at} THEN 'WARN' ELSE 'FAIL' END"


def check_sql(name: str, table: str | None, layer: str, check_type: str, checked: str, failed: str,
              rate: str | None, status: str, threshold: float, details: str | None) -> str:
    """One check result as SQL text of a struct of the result fields."""
    return (
        "named_struct("
        f"'check_name', '{name}', 'table_name', {_text(table)}, 'layer', '{layer}', "
        f"'check_type', '{check_type}', 'rows_checked', CAST(({checked}) AS BIGINT), "
        f"'rows_failed', CAST(({failed}) AS BIGINT), "
        f"'pass_rate', CAST({rate if rate is not None else 'NULL'} AS DECIMAL(5,2)), "
        f"'status', {status}, 'threshold', CAST({threshold} AS DECIMAL(5,2)), "
        f"'details', CAST({details if details is not None else 'NULL'} AS STRING))"
    )


def results_from_sql(scalars: DataFrame, checks: list[str], run_id: str, now: object | None) -> DataFrame:
    """Result rows, one per check given as SQL text, over a one-row frame of counts."""
    rows = scalars.selectExpr(f"inline(array({', '.join(checks)}))")
    return rows.select(
        stable_id(F.lit(run_id), F.col("check_name")).alias("dq_id"),
        F.lit(run_id).alias("run_id"),
        *RESULT_FIELDS[:-1],
        timestamp_value(now).alias("checked_at"),
        "details",
    ).select(*RESULT_COLUMNS)


# ---------------------------------------------------------------- Bronze vehicles


def missing_text(rec: Column, pos: int) -> Column:
    """Position absent or the empty string; JSON null and blanks do not count."""
    return (width(rec) <= pos) | (position(rec, pos) == F.lit(""))


def missing_text_sql(rec: str, pos: int) -> str:
    """SQL text of :func:`missing_text`."""
    return f"(coalesce(size({rec}), 0) <= {pos} OR get({rec}, {pos}) = '')"


def bronze_vehicle_counts(raw: DataFrame) -> DataFrame:
    """One row: raw rows, rows missing a VIN, rows missing a make, duplicate key groups.

    One scan: records are first counted per raw (VIN, model-year) key with
    map-side partial aggregation, and the per-key counts are then summed, so
    the duplicate-group count costs no second pass over the records.
    """
    keyed = raw.selectExpr("from_json(raw_data, 'array<string>') AS rec").selectExpr(
        f"get(rec, {VIN_POS}) AS vin_key",
        "get(rec, 13) AS year_key",
        f"coalesce(size(rec), 0) > {VIN_POS} AS has_vin",
        f"{missing_text_sql('rec', VIN_POS)} AS no_vin",
        f"{missing_text_sql('rec', MAKE_POS)} AS no_make",
    )
    per_key = keyed.groupBy("vin_key", "year_key", "has_vin").agg(
        F.expr("count(1) AS n"), F.expr("count_if(no_vin) AS no_vin"), F.expr("count_if(no_make) AS no_make")
    )
    return per_key.selectExpr(
        "CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows",
        "CAST(coalesce(sum(no_vin), 0) AS BIGINT) AS vin_failed",
        "CAST(coalesce(sum(no_make), 0) AS BIGINT) AS make_failed",
        "count_if(has_vin AND n > 1) AS duplicate_groups",
    )


def staged_record_total(staged: DataFrame) -> DataFrame:
    """One row: records held by staged documents."""
    return staged.selectExpr("CAST(coalesce(sum(record_count), 0) AS BIGINT) AS staging_expected")


def reconcile_flatten_check(expected: str = "staging_expected", actual: str = "bronze_actual") -> str:
    diff = f"({expected} - {actual})"
    status = f"CASE WHEN {diff} = 0 OR {expected} = 0 THEN 'PASS' ELSE 'WARN' END"
    return check_sql(
        "ROW_COUNT_STAGING_VS_BRONZE", BRONZE_VEHICLES, "BRONZE", "ROW_COUNT_MATCH", actual, f"abs({diff})",
        None, status, 0, json_sql(staging_expected=expected, bronze_actual=actual, difference=diff),
    )


def reconcile_flatten(staged: DataFrame, raw: DataFrame, run_id: str, now: object | None = None) -> DataFrame:
    """Staged records against raw rows, as one result row plus the three counts."""
    scalars = with_scalars(staged_record_total(staged), raw.selectExpr("count(1) AS bronze_actual"))
    res = scalars.selectExpr(
        f"inline(array({reconcile_flatten_check()}))",
        "staging_expected",
        "bronze_actual",
        "staging_expected - bronze_actual AS difference",
    )
    return res.select(
        "check_name", "table_name", "layer", "check_type", "rows_checked", "rows_failed", "pass_rate",
        "status", "threshold", timestamp_value(now).alias("checked_at"),
        "staging_expected", "bronze_actual", "difference", "details",
    )


def bronze_vehicle_checks(raw: DataFrame, staged: DataFrame, run_id: str, now: object | None = None) -> DataFrame:
    """Missing VIN, missing make, duplicate VIN-year groups and staging reconciliation."""
    scalars = with_scalars(bronze_vehicle_counts(raw), staged_record_total(staged))
    make_rate = pass_rate_sql("total_rows", "make_failed")
    checks = [
        check_sql("NULL_VIN_CHECK", BRONZE_VEHICLES, "BRONZE", "NULL_CHECK", "total_rows", "vin_failed",
                  pass_rate_sql("total_rows", "vin_failed"), pass_if_zero_sql("vin_failed", "WARN"), 100,
                  json_sql(column="'VIN'", null_count="vin_failed", total_rows="total_rows")),
        check_sql("NULL_MAKE_CHECK", BRONZE_VEHICLES, "BRONZE", "NULL_CHECK", "total_rows", "make_failed",
                  make_rate, graded_sql(make_rate, 95, 90), 95,
                  json_sql(column="'MAKE'", null_count="make_failed", total_rows="total_rows")),
        check_sql("DUPLICATE_VIN_YEAR", BRONZE_VEHICLES, "BRONZE", "DUPLICATE_CHECK", "total_rows",
                  "duplicate_groups", None, pass_if_zero_sql("duplicate_groups", "WARN"), 0,
                  json_sql(duplicate_groups="duplicate_groups")),
        reconcile_flatten_check("staging_expected", "total_rows"),
    ]
    return results_from_sql(scalars, checks, run_id, now)


# ---------------------------------------------------------------- Bronze stations


def _station_counts(state: DataFrame, source_rows: DataFrame) -> DataFrame:
    counts = state.selectExpr(
        "count_if(NOT is_deleted) AS live_rows",
        "count_if(is_deleted) AS soft_deleted",
        "count_if(NOT is_deleted AND station_id IS NULL) AS null_ids",
        f"count_if(NOT is_deleted AND (power_level_kw < {POWER_MIN} OR power_level_kw > {POWER_MAX})) AS power_out",
    )
    dups = (
        state.filter("NOT is_deleted AND station_id IS NOT NULL")
        .groupBy("station_id")
        .agg(F.expr("count(1) AS n"))
        .selectExpr("count_if(n > 1) AS duplicate_groups")
    )
    raw = source_rows.selectExpr("count(1) AS raw_count")
    return with_scalars(with_scalars(counts, dups), raw)


def bronze_station_checks(
    state: DataFrame, source_rows: DataFrame, run_id: str, now: object | None = None
) -> DataFrame:
    """Null key, duplicate keys, power range and source reconciliation over live rows."""
    scalars = _station_counts(state, source_rows)
    diff = "(raw_count - live_rows)"
    checks = [
        check_sql("NULL_STATION_ID", BRONZE_STATIONS, "BRONZE", "NULL_CHECK", "live_rows", "null_ids", "100",
                  pass_if_zero_sql("null_ids", "FAIL"), 100,
                  json_sql(column="'STATION_ID'", null_count="null_ids")),
        check_sql("DUPLICATE_STATION_ID", BRONZE_STATIONS, "BRONZE", "DUPLICATE_CHECK", "live_rows",
                  "duplicate_groups", None, pass_if_zero_sql("duplicate_groups", "FAIL"), 0,
                  json_sql(duplicate_groups="duplicate_groups")),
        check_sql("RANGE_POWER_LEVEL_KW", BRONZE_STATIONS, "BRONZE", "RANGE_CHECK", "live_rows", "power_out",
                  pass_rate_sql("live_rows", "power_out"), pass_if_zero_sql("power_out", "WARN"), 100,
                  json_sql(column="'POWER_LEVEL_KW'", valid_range=f"'{POWER_MIN}-{POWER_MAX}'",
                           out_of_range="power_out")),
        check_sql("ROW_COUNT_RAW_VS_BRONZE_PG", BRONZE_STATIONS, "BRONZE", "ROW_COUNT_MATCH", "live_rows",
                  f"abs{diff}", None, pass_if_zero_sql(diff, "WARN"), 0,
                  json_sql(raw_count="raw_count", bronze_active="live_rows", soft_deleted="soft_deleted",
                           difference=diff)),
    ]
    return results_from_sql(scalars, checks, run_id, now)


def station_reconciliation(state: DataFrame, source_rows: DataFrame) -> DataFrame:
    """One row: source rows, live and soft-deleted state rows, signed difference."""
    counts = state.selectExpr("count_if(NOT is_deleted) AS bronze_active", "count_if(is_deleted) AS soft_deleted")
    j = with_scalars(source_rows.selectExpr("count(1) AS raw_count"), counts)
    return j.selectExpr(
        "raw_count", "bronze_active", "soft_deleted", "raw_count - bronze_active AS difference",
        f"{pass_if_zero_sql('raw_count - bronze_active', 'WARN')} AS status",
    )


# ---------------------------------------------------------------- Silver vehicles

YEAR_BOUNDS = (1900, 2030)
RANGE_BOUNDS = (0, 1000)


def outside(col: Column, lo: int, hi: int) -> Column:
    """Outside inclusive bounds; NULL does not fail."""
    return F.coalesce((col < lo) | (col > hi), F.lit(False))


def outside_sql(col: str, lo: float, hi: float) -> str:
    return f"coalesce({col} < {lo} OR {col} > {hi}, false)"


SILVER_RULES = [
    # (check name, check type, failing-row predicate as SQL, status on failure, column label)
    ("NULL_VIN_SILVER", "NULL_CHECK", "vin IS NULL", "FAIL", "VIN"),
    ("NULL_STATE_SILVER", "NULL_CHECK", "state IS NULL", "WARN", "STATE"),
    ("RANGE_MODEL_YEAR", "RANGE_CHECK", outside_sql("model_year", *YEAR_BOUNDS), "WARN", "MODEL_YEAR"),
    ("RANGE_ELECTRIC_RANGE", "RANGE_CHECK", outside_sql("electric_range", *RANGE_BOUNDS), "WARN", "ELECTRIC_RANGE"),
]


def silver_vehicle_checks(silver: DataFrame, raw: DataFrame, run_id: str, now: object | None = None) -> DataFrame:
    """Missing VIN and state, model-year and range bounds, Silver not larger than Bronze."""
    counts = silver.selectExpr(
        "count(1) AS silver_rows", *[f"count_if({pred}) AS f{i}" for i, (_, _, pred, _, _) in enumerate(SILVER_RULES)]
    )
    scalars = with_scalars(counts, raw.selectExpr("count(1) AS bronze_rows"))
    checks = [
        check_sql(name, SILVER_VEHICLES, "SILVER", ctype, "silver_rows", f"f{i}", pass_rate_sql("silver_rows", f"f{i}"),
                  pass_if_zero_sql(f"f{i}", on_fail), 100, json_sql(column=f"'{label}'", failed=f"f{i}"))
        for i, (name, ctype, _, on_fail, label) in enumerate(SILVER_RULES)
    ]
    excess = "greatest(silver_rows - bronze_rows, 0)"
    checks.append(check_sql("ROW_COUNT_SILVER_VS_BRONZE", SILVER_VEHICLES, "SILVER", "ROW_COUNT_MATCH",
                            "silver_rows", excess, None, pass_if_zero_sql(excess, "FAIL"), 0,
                            json_sql(silver="silver_rows", bronze="bronze_rows")))
    return results_from_sql(scalars, checks, run_id, now)


# ---------------------------------------------------------------- cross-layer


def comprehensive_checks(
    raw: DataFrame,
    silver: DataFrame,
    city_refs: DataFrame,
    run_id: str,
    now: object | None = None,
    expected_width: int = EXPECTED_WIDTH,
    hours: int = 48,
) -> DataFrame:
    """Record width, EV type domain, freshness and EV cities without a station.

    ``city_refs`` is the one-row frame of checked and failed EV cities.
    """
    widths = raw.selectExpr(
        "count(1) AS raw_rows",
        f"count_if(coalesce(size(from_json(raw_data, 'array<string>')), 0) <> {expected_width}) AS bad_width",
    )
    sil = silver.selectExpr(
        "count(1) AS silver_rows",
        f"count_if(NOT coalesce(ev_type IN ('{BEV_TEXT}', '{PHEV_TEXT}'), false)) AS bad_type",
        "max(loaded_at) AS latest_load",
    )
    scalars = with_scalars(with_scalars(widths, sil), city_refs).withColumn("_now", timestamp_value(now))
    stale = f"CASE WHEN latest_load IS NULL OR latest_load < _now - INTERVAL {int(hours)} HOURS THEN 1 ELSE 0 END"

    def row(name: str, layer: str, ctype: str, checked: str, failed: str, on_fail: str) -> str:
        return check_sql(name, None, layer, ctype, checked, failed, pass_rate_sql(checked, failed),
                         pass_if_zero_sql(failed, on_fail), 100, None)

    checks = [
        row("RECORD_WIDTH", "BRONZE", "SCHEMA_CHECK", "raw_rows", "bad_width", "FAIL"),
        row("EV_TYPE_DOMAIN", "SILVER", "RULE_CHECK", "silver_rows", "bad_type", "WARN"),
        row("FRESHNESS_LOADED_AT", "SILVER", "FRESHNESS_CHECK", "1", stale, "WARN"),
        row("CITY_STATION_REFERENCE", "GOLD", "REFERENCE_CHECK", "checked", "failed", "WARN"),
    ]
    out = results_from_sql(scalars, checks, run_id, now)
    return out.select("dq_id", "run_id", "check_name", "layer", "check_type", "rows_checked", "rows_failed",
                      "pass_rate", "status", "threshold", "checked_at")


# ---------------------------------------------------------------- Silver station assertions

NOT_NULL_COLUMNS = ["station_id", "station_name", "city", "state", "zip_code", "power_level_kw"]


def _accepted_list(accepted: list[str]) -> str:
    return ", ".join(f"'{s}'" for s in accepted)


def accepted_state_violations(silver_stations: DataFrame, accepted: list[str] = ACCEPTED_STATES) -> DataFrame:
    """Each non-null state value outside ``accepted`` (exact), with its station count."""
    return (
        silver_stations.filter(f"state IS NOT NULL AND state NOT IN ({_accepted_list(accepted)})")
        .groupBy("state")
        .agg(F.expr("count(1) AS stations"))
    )


def station_assertions(silver_stations: DataFrame, accepted: list[str] = ACCEPTED_STATES) -> DataFrame:
    """Six not-null, one unique and one accepted-values assertion with flags."""
    nulls = silver_stations.selectExpr(*[f"count_if({c} IS NULL) AS {c}" for c in NOT_NULL_COLUMNS])
    dups = (
        silver_stations.filter("station_id IS NOT NULL")
        .groupBy("station_id").agg(F.expr("count(1) AS n"))
        .selectExpr("count_if(n > 1) AS dup")
    )
    bad = accepted_state_violations(silver_stations, accepted).selectExpr("count(1) AS bad")
    scalars = with_scalars(with_scalars(nulls, dups), bad)
    items = [f"named_struct('assertion', 'not_null_{c}', 'failures', {c})" for c in NOT_NULL_COLUMNS]
    items += [
        "named_struct('assertion', 'unique_station_id', 'failures', dup)",
        "named_struct('assertion', 'accepted_values_state', 'failures', bad)",
    ]
    rows = scalars.selectExpr(f"inline(array({', '.join(items)}))")
    return rows.selectExpr(
        "assertion", "CAST(failures AS BIGINT) AS failures",
        "failures <> 0 AS should_warn", "failures <> 0 AS should_error",
    )


def assertion_summary(assertions: DataFrame) -> DataFrame:
    """One row: failing assertions and whether to warn or stop."""
    return assertions.selectExpr("count_if(failures <> 0) AS failures").selectExpr(
        "failures", "failures <> 0 AS should_warn", "failures <> 0 AS should_error"
    )


# ---------------------------------------------------------------- reusable checks


class Policy:
    """How a check turns failures into a status.

    ``on_failure`` is the status when any row fails; with ``pass_at`` set the
    status is graded on the pass rate instead (PASS at or above ``pass_at``,
    WARN at or above ``warn_at``, else FAIL). ``with_rate`` says whether the
    result reports a pass rate; ``threshold`` is logged with the result.
    """

    def __init__(self, on_failure: str = "WARN", pass_at: float | None = None, warn_at: float | None = None,
                 threshold: float = 100, with_rate: bool = True):
        self.on_failure = on_failure
        self.pass_at = pass_at
        self.warn_at = warn_at if warn_at is not None else pass_at
        self.threshold = threshold
        self.with_rate = with_rate


def grade(checked: Column, failed: Column, policy: Policy) -> tuple[Column | None, Column]:
    """(pass rate or None, status) for ``failed`` of ``checked`` rows under ``policy``."""
    rate = pass_rate(checked, failed)
    if policy.pass_at is not None:
        return rate, graded(rate, policy.pass_at, policy.warn_at)
    return (rate if policy.with_rate else None), pass_if_zero(failed, policy.on_failure)


def _single_check(df: DataFrame, name: str, table: str | None, layer: str, check_type: str, policy: Policy,
                  failing: Column, details: dict[str, Column] | None = None) -> DataFrame:
    counts = df.agg(F.count(F.lit(1)).alias("checked"), F.count_if(failing).alias("failed"))
    rate, status = grade(F.col("checked"), F.col("failed"), policy)
    detail = _json(**(details or {}), failed=F.col("failed"), checked=F.col("checked"))
    row = check_row(name, table, layer, check_type, F.col("checked"), F.col("failed"), rate, status,
                    policy.threshold, detail)
    return counts.select(F.inline(F.array(row)))


def check_missing(df: DataFrame, column: str, name: str, table: str | None = None, layer: str = "BRONZE",
                  policy: Policy = Policy(), empty_is_missing: bool = False) -> DataFrame:
    """One result row: rows whose ``column`` is NULL (or empty text, if asked)."""
    c = F.col(column)
    failing = c.isNull() | (c.cast("string") == F.lit("")) if empty_is_missing else c.isNull()
    return _single_check(df, name, table, layer, "NULL_CHECK", policy, failing, {"column": F.lit(column)})


def check_range(df: DataFrame, column: str, lo: float, hi: float, name: str, table: str | None = None,
                layer: str = "BRONZE", policy: Policy = Policy()) -> DataFrame:
    """One result row: non-null values of ``column`` outside ``lo``..``hi`` inclusive."""
    return _single_check(df, name, table, layer, "RANGE_CHECK", policy, outside(F.col(column), lo, hi),
                         {"column": F.lit(column), "valid_range": F.lit(f"{lo}-{hi}")})


def check_duplicates(df: DataFrame, keys: list[str], name: str, table: str | None = None, layer: str = "BRONZE",
                     policy: Policy = Policy(with_rate=False, threshold=0)) -> DataFrame:
    """One result row: key groups held by more than one row (NULL keys form groups)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    counts = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked"),
                         F.count_if(F.col("n") > 1).alias("failed"))
    rate, status = grade(F.col("checked"), F.col("failed"), policy)
    row = check_row(name, table, layer, "DUPLICATE_CHECK", F.col("checked"), F.col("failed"), rate, status,
                    policy.threshold, _json(duplicate_groups=F.col("failed")))
    return counts.select(F.inline(F.array(row)))


def as_results(checks: list[DataFrame], run_id: str, now: object | None = None) -> DataFrame:
    """Stack single-check rows into logged results with ids, run id and time."""
    rows = checks[0]
    for c in checks[1:]:
        rows = rows.unionByName(c)
    return rows.select(
        stable_id(F.lit(run_id), F.col("check_name")).alias("dq_id"),
        F.lit(run_id).alias("run_id"),
        *RESULT_FIELDS[:-1],
        timestamp_value(now).alias("checked_at"),
        "details",
    ).select(*RESULT_COLUMNS)
