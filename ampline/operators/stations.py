"""Charging stations: change data capture, current state, Silver and dimension.

The current-state table holds one row per station key ever inserted, with a
soft-delete flag. Changes are folded per key with grouped aggregates (min_by
and max_by over the feed position) instead of a replay loop, so the whole feed
is merged in one shuffle by key, with partial aggregation on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampline.functions import normalize_city, trim_spaces
from ampline.sources.tables import SCHEMAS, STATION_PAYLOAD_NAMES

KEY = "station_id"
PAYLOAD = STATION_PAYLOAD_NAMES
STATE_COLUMNS = [KEY] + PAYLOAD + ["merged_at", "is_deleted"]

INSERT, DELETE = "INSERT", "DELETE"

# Charging tiers by rated power, highest cut first: (lower bound kW, tier).
TIER_CUTS = [(150, "DC Fast Charging"), (20, "Level 2 Fast")]
TIER_DEFAULT = "Level 2 Standard"
TIERS = [t for _, t in TIER_CUTS] + [TIER_DEFAULT]

# Valid rated power for Silver stations, inclusive.
POWER_MIN, POWER_MAX = 1, 500

# Maximum text lengths and required columns of the operational station table.
MAX_LENGTHS = {
    "station_name": 200,
    "city": 100,
    "county": 100,
    "state": 2,
    "zip_code": 10,
    "connector_type": 50,
    "network": 100,
    "status": 20,
}
REQUIRED = ["station_name", "city", "county", "state", "zip_code", "connector_type", "power_level_kw"]

SILVER_COLUMNS = [
    "station_id",
    "station_name",
    "city",
    "county",
    "state",
    "zip_code",
    "connector_type",
    "power_level_kw",
    "network",
    "num_ports",
    "station_status",
    "latitude",
    "longitude",
    "last_updated",
    "merged_at",
]
DIM_COLUMNS = SILVER_COLUMNS[:-2] + ["charging_tier", "last_updated_at"]


#: The payload columns as one value.
PAYLOAD_SQL = f"struct({', '.join(PAYLOAD)}) AS payload"


def bucketize(col: Column, cuts: list[tuple[int, str]], default: str) -> Column:
    """Label from the first cut whose lower bound ``col`` reaches; else ``default``."""
    expr = None
    for bound, label in cuts:
        expr = F.when(col >= bound, label) if expr is None else expr.when(col >= bound, label)
    return expr.otherwise(default)


def charging_tier(power: Column) -> Column:
    return bucketize(power, TIER_CUTS, TIER_DEFAULT)


def apply_changes(
    changes: DataFrame,
    prior: DataFrame | None = None,
    order: str = "change_id",
    at: str = "captured_at",
    revive: bool = False,
) -> DataFrame:
    """Fold a change feed into the current-state table, with soft deletes.

    Changes apply in ascending ``order`` against the state ``prior`` (empty
    when None). Per key: the first INSERT creates the row; later
    (INSERT, true) replaces the payload and revives it; (DELETE, false) marks
    it deleted and keeps the payload. (DELETE, true) pre-images, DELETEs of
    absent keys and (INSERT, false) on a present key are ignored, so a
    deleted key inserted again stays deleted unless ``revive`` is set.
    ``merged_at`` is the ``at`` time of the last change applied to the key.

    Because the first INSERT is the minimum insert position, every later
    effective change is decided by three per-key aggregates: the first
    insert, the last update image and the last delete. Rows repeated with the
    same position collapse in these aggregates.
    """
    rows = _change_rows(changes, order, at, revive)
    if prior is not None:
        # A prior row is the earliest insert of its key; a deleted one also
        # carries a delete right after it.
        lowest = -(2**63)
        as_insert = prior.selectExpr(
            KEY, f"CAST({lowest} AS BIGINT) AS ord", "merged_at AS ts", PAYLOAD_SQL,
            "true AS is_ins", "false AS is_upd", "false AS is_del",
        )
        as_delete = prior.filter("is_deleted").selectExpr(
            KEY, f"CAST({lowest + 1} AS BIGINT) AS ord", "merged_at AS ts", PAYLOAD_SQL,
            "false AS is_ins", "false AS is_upd", "true AS is_del",
        )
        rows = rows.unionByName(as_insert).unionByName(as_delete)
    return state_of(_fold_rows(rows))


def _change_rows(changes: DataFrame, order: str, at: str, revive: bool) -> DataFrame:
    is_upd = "true" if revive else "is_update"
    return changes.selectExpr(
        KEY,
        f"CAST({order} AS BIGINT) AS ord",
        f"{at} AS ts",
        PAYLOAD_SQL,
        "cdc_action = 'INSERT' AS is_ins",
        f"cdc_action = 'INSERT' AND {is_upd} AS is_upd",
        "cdc_action = 'DELETE' AND NOT is_update AS is_del",
    )


def _fold_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(KEY).agg(
        F.expr("min(CASE WHEN is_ins THEN ord END) AS f_ord"),
        F.expr("min_by(struct(payload, ts), CASE WHEN is_ins THEN ord END) AS f_img"),
        F.expr("max(CASE WHEN is_upd THEN ord END) AS u_ord"),
        F.expr("max_by(struct(payload, ts), CASE WHEN is_upd THEN ord END) AS u_img"),
        F.expr("max(CASE WHEN is_del THEN ord END) AS d_ord"),
        F.expr("max_by(ts, CASE WHEN is_del THEN ord END) AS d_ts"),
    )


def fold_changes(changes: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Per key the first insert, the last update and the last delete of a feed, each with its position.

    ``prior`` is the fold of other parts of the feed. Folds are minima and
    maxima over feed positions, so parts may come in any order, overlap or
    repeat. Keys whose insert has not arrived keep what is known of them.
    """
    fold = _fold_rows(_change_rows(changes, "change_id", "captured_at", revive=False))
    if prior is None:
        return fold
    return fold.unionByName(prior).groupBy(KEY).agg(
        F.min("f_ord").alias("f_ord"),
        F.min_by("f_img", "f_ord").alias("f_img"),
        F.max("u_ord").alias("u_ord"),
        F.max_by("u_img", "u_ord").alias("u_img"),
        F.max("d_ord").alias("d_ord"),
        F.max_by("d_ts", "d_ord").alias("d_ts"),
    )


def state_of(fold: DataFrame) -> DataFrame:
    """The current-state table of a folded feed: keys without an insert have no row."""
    # Every update image lies after the first insert, so the last insert-like
    # image is the last update when there is one, else the first insert.
    chosen = fold.filter("f_ord IS NOT NULL").selectExpr(
        KEY,
        "coalesce(u_img, f_img) AS img",
        "coalesce(d_ord > coalesce(u_ord, f_ord), false) AS is_deleted",
        "d_ts",
    )
    return chosen.selectExpr(
        KEY,
        *[f"img.payload.{c} AS {c}" for c in PAYLOAD],
        "CASE WHEN is_deleted THEN d_ts ELSE img.ts END AS merged_at",
        "is_deleted",
    )


def effective_changes(changes: DataFrame, order: str = "change_id") -> DataFrame:
    """Change rows that alter the state when the feed is replayed in order.

    The first insert of each key is found with a grouped minimum and joined
    back (one row per key), so a hot key never forces its rows into one
    window partition.
    """
    firsts = (
        changes.filter(F.col("cdc_action") == INSERT)
        .groupBy(KEY)
        .agg(F.min(order).alias("first_ins"))
    )
    joined = changes.join(firsts, KEY)
    ord_ = F.col(order)
    is_first = (F.col("cdc_action") == INSERT) & (ord_ == F.col("first_ins"))
    is_upd = (F.col("cdc_action") == INSERT) & F.col("is_update") & (ord_ > F.col("first_ins"))
    is_del = (F.col("cdc_action") == DELETE) & ~F.col("is_update") & (ord_ > F.col("first_ins"))
    return joined.filter(is_first | is_upd | is_del).withColumn(
        "live_after", F.col("cdc_action") == INSERT
    )


def live_counts_per_batch(changes: DataFrame) -> DataFrame:
    """Live stations, live ports and soft-deleted stations after each batch.

    Each key's last effective change within a batch gives its state after
    that batch. Differences between a key's consecutive batch states are
    summed per batch and accumulated over the (few) batch ids, so the work is
    proportional to the feed, never to keys times batches.
    """
    eff = effective_changes(changes)
    state = F.struct(
        F.col("live_after").alias("live"),
        F.coalesce(F.col("num_ports"), F.lit(0)).alias("ports"),
    )
    per_batch = eff.groupBy(KEY, "batch_id").agg(F.max_by(state, F.col("change_id")).alias("s"))
    w = Window.partitionBy(KEY).orderBy("batch_id")
    live = F.col("s.live").cast("bigint")
    ports = F.when(F.col("s.live"), F.col("s.ports")).otherwise(F.lit(0)).cast("bigint")
    dead = (~F.col("s.live")).cast("bigint")
    deltas = per_batch.select(
        "batch_id",
        (live - F.coalesce(F.lag(live).over(w), F.lit(0))).alias("d_live"),
        (ports - F.coalesce(F.lag(ports).over(w), F.lit(0))).alias("d_ports"),
        (dead - F.coalesce(F.lag(dead).over(w), F.lit(0))).alias("d_dead"),
    )
    summed = deltas.groupBy("batch_id").agg(
        F.sum("d_live").alias("d_live"), F.sum("d_ports").alias("d_ports"), F.sum("d_dead").alias("d_dead")
    )
    batches = changes.select("batch_id").distinct()
    # One row per batch id: bounded by the number of deliveries, not by data size.
    run = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = batches.join(summed, "batch_id", "left").na.fill(0, ["d_live", "d_ports", "d_dead"])
    return filled.select(
        "batch_id",
        F.sum("d_live").over(run).cast("bigint").alias("live_stations"),
        F.sum("d_ports").over(run).cast("bigint").alias("live_ports"),
        F.sum("d_dead").over(run).cast("bigint").alias("deleted_stations"),
    )


def change_activity(changes: DataFrame) -> DataFrame:
    """Per batch: distinct changes by kind, redelivered rows, stations touched."""
    per_change = changes.groupBy("batch_id", "change_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("cdc_action").alias("cdc_action"),
        F.first("is_update").alias("is_update"),
        F.first(KEY).alias(KEY),
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
    )
    a, u = F.col("cdc_action"), F.col("is_update")
    return per_change.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("replayed_rows"),
        F.count_if((a == INSERT) & ~u).alias("inserts"),
        F.count_if((a == INSERT) & u).alias("updates"),
        F.count_if((a == DELETE) & u).alias("update_preimages"),
        F.count_if((a == DELETE) & ~u).alias("deletes"),
        F.count_distinct(KEY).alias("stations"),
        F.min("first_at").alias("first_captured_at"),
        F.max("last_at").alias("last_captured_at"),
    )


def resolve_snapshot_duplicates(snapshots: DataFrame) -> DataFrame:
    """One row per (snapshot_at, station_id): the greatest
    (last_updated, num_ports, station_name), NULL ranking lowest."""
    payload = ", ".join(PAYLOAD)
    best = snapshots.groupBy("snapshot_at", KEY).agg(
        F.expr(f"max(struct(last_updated AS k1, num_ports AS k2, station_name AS k3, struct({payload}) AS payload)) AS c")
    )
    return best.selectExpr("snapshot_at", KEY, *[f"c.payload.{c} AS {c}" for c in PAYLOAD])


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Net change feed between consecutive snapshots.

    Only in the later copy: (INSERT, false). Only in the earlier:
    (DELETE, false) with its image. In both with any payload column different
    (NULL equal to NULL): (DELETE, true) old image and (INSERT, true) new
    image. The first snapshot inserts every station.
    """
    resolved = resolve_snapshot_duplicates(snapshots)
    # The snapshot times: one row per copy of the source table.
    times = snapshots.select("snapshot_at").distinct()
    nxt = times.select(
        "snapshot_at", F.lead("snapshot_at").over(Window.orderBy("snapshot_at")).alias("next_at")
    )
    payload = f"struct({', '.join(PAYLOAD)})"
    new = resolved.selectExpr("snapshot_at AS at", KEY, f"{payload} AS new_img")
    old = resolved.join(nxt, "snapshot_at").filter("next_at IS NOT NULL").selectExpr(
        "next_at AS at", KEY, f"{payload} AS old_img"
    )
    pair = new.join(old, ["at", KEY], "full_outer")

    def event(cond: str, action: str, is_update: bool, img: str) -> str:
        flag = "true" if is_update else "false"
        return f"CASE WHEN {cond} THEN named_struct('a', '{action}', 'u', {flag}, 'img', {img}) END"

    changed = "new_img IS NOT NULL AND old_img IS NOT NULL AND NOT (new_img <=> old_img)"
    events = F.expr(
        "filter(array("
        + ", ".join([
            event("old_img IS NULL", INSERT, False, "new_img"),
            event("new_img IS NULL", DELETE, False, "old_img"),
            event(changed, DELETE, True, "old_img"),
            event(changed, INSERT, True, "new_img"),
        ])
        + "), e -> e IS NOT NULL)"
    )
    out = pair.select("at", KEY, F.explode(events).alias("e"))
    return out.selectExpr(
        "at AS snapshot_at", "e.a AS cdc_action", "e.u AS is_update", KEY, *[f"e.img.{c} AS {c}" for c in PAYLOAD]
    )


def station_history(changes: DataFrame, slice_changes: int = 1_000_000) -> DataFrame:
    """Every version of every station: one row per applied change, with the period in which it held.

    Which changes apply follows :func:`apply_changes`; repeated rows count once. A
    delete keeps the payload of the version before it. Versions are numbered by feed
    position within slices of ``slice_changes`` positions, and only one row per station
    and slice is ordered across slices, so no station's whole history meets in one task.
    """
    feed = _change_rows(changes, "change_id", "captured_at", revive=False).where("is_ins OR is_del")
    feed = feed.dropDuplicates(["ord"]).withColumn("slice", F.expr(f"ord DIV {slice_changes}"))
    same = F.expr(f"{KEY} <=> other_key AND slice = other_slice")
    inserts = feed.groupBy(KEY, "slice").agg(F.expr("min(CASE WHEN is_ins THEN ord END) AS first_ord"))
    inserts = inserts.selectExpr(
        f"{KEY} AS other_key", "slice AS other_slice", f"min(first_ord) OVER (PARTITION BY {KEY}) AS first_ord"
    )
    applied = feed.join(inserts, same).where("ord = first_ord OR (ord > first_ord AND (is_upd OR is_del))")
    applied = applied.selectExpr(KEY, "slice", "ord", "ts", "is_del", "CASE WHEN is_ins THEN payload END AS image")
    slices = applied.groupBy(KEY, "slice").agg(
        F.count(F.lit(1)).alias("versions"),
        F.expr("max_by(image, CASE WHEN image IS NOT NULL THEN ord END) AS last_image"),
        F.min_by("ts", "ord").alias("first_ts"),
    )
    across = f"OVER (PARTITION BY {KEY} ORDER BY slice"
    before = f"{across} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carried = slices.selectExpr(
        f"{KEY} AS other_key", "slice AS other_slice", f"coalesce(sum(versions) {before}, 0) AS versions_before",
        f"last(last_image, true) {before} AS image_before", f"struct(lead(first_ts) {across}) AS ts) AS next_start",
        f"lead(slice) {across}) IS NULL AS is_last_slice",
    )
    within = f"OVER (PARTITION BY {KEY}, slice ORDER BY ord"
    numbered = applied.selectExpr(
        "*", f"row_number() {within}) AS place", f"last(image, true) {within}) AS image_here",
        f"lead(ts) {within}) AS next_ts", f"lead(ord) {within}) IS NULL AS is_last_here",
    )
    joined = numbered.join(carried, same)
    return joined.selectExpr(
        KEY, "place + versions_before AS version", "ord AS change_id",
        "coalesce(image_here, image_before) AS payload", "is_del AS is_deleted", "ts AS valid_from",
        "CASE WHEN is_last_here THEN next_start.ts ELSE next_ts END AS valid_to",
        "is_last_here AND is_last_slice AS is_current",
    ).selectExpr(
        KEY, "version", "change_id", *[f"payload.{c} AS {c}" for c in PAYLOAD],
        "is_deleted", "valid_from", "valid_to", "is_current",
    )


#: What a column of the typed station table holds when a delivery leaves it out.
DEFAULTS = {"num_ports": "1", "status": "'Active'", "last_updated": "now"}


def read_deliveries(deliveries: DataFrame, now: object, column: str = "delivery") -> DataFrame:
    """Station rows from JSON objects: members that an object leaves out take their column's default.

    A member that is JSON null stays NULL. ``now`` is the load time, the default of
    ``last_updated``. Values are kept as delivered.
    """
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS["station_snapshots"].fields if f.name in (KEY, *PAYLOAD)}
    texts = ", ".join(f"{c} string" for c in types)
    parsed = deliveries.select(
        F.from_json(column, texts).alias("given"), F.json_object_keys(column).alias("members"),
        F.lit(now).cast("timestamp_ntz").alias("now"),
    )

    def value(name: str, kind: str) -> str:
        given = f"CAST(given.{name} AS {kind})"
        if name in DEFAULTS:
            given = f"CASE WHEN array_contains(members, '{name}') THEN {given} ELSE {DEFAULTS[name]} END"
        return f"CAST({given} AS {kind}) AS {name}"

    return parsed.selectExpr(*[value(c, types[c]) for c in (KEY, *PAYLOAD)])


def snapshot_changes_in_order(diff: DataFrame) -> DataFrame:
    """Give snapshot-derived changes a feed position: by snapshot, then
    pre-images, deletes, inserts and post-images."""
    phase = (
        F.when((F.col("cdc_action") == DELETE) & F.col("is_update"), 0)
        .when(F.col("cdc_action") == DELETE, 1)
        .otherwise(2)
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("snapshot_at"))
    return diff.withColumn("seq", micros * 4 + phase).withColumn("captured_at", F.col("snapshot_at"))


def rebuild_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Current state rebuilt by applying the changes between successive snapshots."""
    ordered = snapshot_changes_in_order(diff_snapshots(snapshots))
    return apply_changes(ordered, order="seq", at="captured_at")


def clean_stations(state: DataFrame) -> DataFrame:
    """Silver stations: live, keyed, power within 1..500 kW, text normalised.

    Name, ZIP and network are trimmed; city title-cased; county upper-cased
    and trimmed; state and connector upper-cased without trimming; ``status``
    becomes ``station_status``, upper-cased. Status is not a filter.
    """
    kept = state.filter(
        f"NOT is_deleted AND {KEY} IS NOT NULL AND power_level_kw BETWEEN {POWER_MIN} AND {POWER_MAX}"
    )
    silver = kept.selectExpr(
        KEY,
        "trim(station_name) AS station_name",
        "city",
        "trim(upper(county)) AS county",
        "upper(state) AS state",
        "trim(zip_code) AS zip_code",
        "upper(connector_type) AS connector_type",
        "power_level_kw",
        "trim(network) AS network",
        "num_ports",
        "upper(status) AS station_status",
        "latitude",
        "longitude",
        "last_updated",
        "merged_at",
    )
    return silver.withColumn("city", trim_spaces(normalize_city(F.col("city"))))


def dim_stations(silver: DataFrame) -> DataFrame:
    """Station dimension: Silver columns plus charging tier; ``merged_at``
    becomes ``last_updated_at`` and the source ``last_updated`` is dropped."""
    cases = " ".join(f"WHEN power_level_kw >= {bound} THEN '{label}'" for bound, label in TIER_CUTS)
    return silver.selectExpr(
        *SILVER_COLUMNS[:-2],
        f"CASE {cases} ELSE '{TIER_DEFAULT}' END AS charging_tier",
        "merged_at AS last_updated_at",
    )


def conform(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split source rows into (accepted, rejected) for the typed station table.

    A row is rejected when a required column is NULL or a text is longer
    than its maximum; ``rejected`` carries the violated rules. Accepted rows
    keep their values exactly, explicit NULLs included.
    """
    rules = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in REQUIRED]
    rules += [
        F.when(F.length(c) > n, F.lit(f"{c} longer than {n}")) for c, n in MAX_LENGTHS.items()
    ]
    cols = ["station_id"] + PAYLOAD
    checked = rows.select(*cols, F.filter(F.array(*rules), lambda r: r.isNotNull()).alias("violations"))
    accepted = checked.filter(F.size("violations") == 0).select(*cols)
    rejected = checked.filter(F.size("violations") > 0)
    return accepted, rejected


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the newest copy of the source table."""
    last = snapshots.agg(F.max("snapshot_at").alias("snapshot_at"))
    return snapshots.join(F.broadcast(last), "snapshot_at")


def snapshot_duplicate_ids(snapshots: DataFrame) -> DataFrame:
    """Station ids held by two or more rows of one snapshot, with distinct variants."""
    full = F.struct(*[F.col(c) for c in PAYLOAD])
    return (
        snapshots.groupBy("snapshot_at", KEY)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct(full).alias("variants"))
        .filter(F.col("occurrences") > 1)
    )


def state_summary(state: DataFrame) -> DataFrame:
    """One row: state rows, live rows, live ports and live rows per tier."""
    live = ~F.col("is_deleted")
    p = F.col("power_level_kw")
    return state.agg(
        F.count(F.lit(1)).alias("state_rows"),
        F.count_if(live).alias("live_rows"),
        F.coalesce(F.sum(F.when(live, F.col("num_ports"))), F.lit(0)).cast("bigint").alias("live_ports"),
        F.count_if(live & (p >= 150)).alias("dc_fast"),
        F.count_if(live & (p >= 20) & (p < 150)).alias("level2_fast"),
        F.count_if(live & (p < 20)).alias("level2_standard"),
    )
