"""Vehicle records from Bronze to the Gold registration fact.

A raw record is the text of a JSON array whose positions carry the fields.
The array is parsed once per row; every later step works on typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampline.functions import json_array, normalize_city, position, trim_spaces, whole_number

# Zero-based positions of the vehicle fields inside a raw record, and whether
# each is text or a whole number. Positions 0 to 7 are source-system fields.
VEHICLE_FIELDS = [
    ("vin", 8, "text"),
    ("county", 9, "text"),
    ("city", 10, "text"),
    ("state", 11, "text"),
    ("zip_code", 12, "text"),
    ("model_year", 13, "number"),
    ("make", 14, "text"),
    ("model", 15, "text"),
    ("ev_type", 16, "text"),
    ("cafv_eligibility", 17, "text"),
    ("electric_range", 18, "number"),
    ("base_msrp", 19, "number"),
    ("legislative_district", 20, "number"),
    ("dol_vehicle_id", 21, "text"),
    ("vehicle_location", 22, "text"),
    ("electric_utility", 23, "text"),
    ("census_tract", 24, "text"),
]
FIELD_NAMES = [n for n, _, _ in VEHICLE_FIELDS]
VIN_POS, YEAR_POS, MAKE_POS, MODEL_POS, CITY_POS = 8, 13, 14, 15, 10
EXPECTED_WIDTH = 25

# Exact EV type texts of the source.
BEV_TEXT = "Battery Electric Vehicle (BEV)"
PHEV_TEXT = "Plug-in Hybrid Electric Vehicle (PHEV)"

LINEAGE = ["source_file_name", "source_file_row", "loaded_at"]

SILVER_COLUMNS = FIELD_NAMES + ["source_file_name", "loaded_at"]

FACT_COLUMNS = [
    "vin",
    "dol_vehicle_id",
    "make",
    "model",
    "model_year",
    "ev_type",
    "cafv_eligibility",
    "electric_range",
    "base_msrp",
    "city",
    "county",
    "state",
    "zip_code",
    "legislative_district",
    "electric_utility",
    "census_tract",
    "vehicle_location",
    "ev_type_short",
    "is_cafv_eligible",
    "registered_at",
]


def width(rec: Column) -> Column:
    """Element count of a parsed record; 0 when the text is not a JSON array."""
    return F.coalesce(F.size(rec), F.lit(0)).cast("bigint")


def parse_records(raw: DataFrame, col: str = "raw_data") -> DataFrame:
    """Add ``rec``, the parsed record, next to the raw columns."""
    return raw.withColumn("rec", json_array(col))


def typed_fields(rec: Column) -> list[Column]:
    """Columns for positions 8 to 24, strings verbatim and numbers as bigint."""
    cols = []
    for name, pos, kind in VEHICLE_FIELDS:
        value = position(rec, pos)
        cols.append((whole_number(value) if kind == "number" else value).alias(name))
    return cols


def _field_sql(rec: str, pos: int, kind: str) -> str:
    value = f"get({rec}, {pos})"
    return f"CAST(TRY_CAST({value} AS DECIMAL(38,0)) AS BIGINT)" if kind == "number" else value


def typed_fields_sql(rec: str) -> list[str]:
    """SQL text of :func:`typed_fields`, one expression per field.

    Wide projections are declared as one expression list, which Spark parses
    in a single call instead of one client round trip per column.
    """
    return [f"{_field_sql(rec, pos, kind)} AS {name}" for name, pos, kind in VEHICLE_FIELDS]


def clean_fields_sql(rec: str) -> list[str]:
    """Silver cleaning of every field as SQL text, except the city title case.

    County, make and model are trimmed (U+0020) and upper-cased, state is
    upper-cased only, a range or price of 0 becomes NULL. The city comes out
    verbatim; :func:`clean_vehicle_rows` applies :func:`normalize_city`.
    """
    out = []
    for name, pos, kind in VEHICLE_FIELDS:
        value = _field_sql(rec, pos, kind)
        if name in ("county", "make", "model"):
            value = f"upper(trim({value}))"
        elif name == "state":
            value = f"upper({value})"
        elif name in ("electric_range", "base_msrp"):
            value = f"nullif({value}, 0)"
        out.append(f"{value} AS {name}")
    return out


def clean_vehicle_rows(df: DataFrame, rec: str, source_file_name: str, loaded_at: str,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver columns from a parsed record column ``rec`` (SQL names), plus ``keep``."""
    cleaned = df.selectExpr(
        *keep, *clean_fields_sql(rec), f"{source_file_name} AS source_file_name", f"{loaded_at} AS loaded_at"
    )
    return cleaned.withColumn("city", normalize_city(F.col("city")))


def project_positional(raw: DataFrame) -> DataFrame:
    """Typed Bronze view: one row per raw record, fields bound by position.

    No cleaning and no deduplication; ``width`` is the array's element count.
    """
    parsed = raw.selectExpr("from_json(raw_data, 'array<string>') AS rec", *LINEAGE)
    return parsed.selectExpr(
        *typed_fields_sql("rec"), "CAST(coalesce(size(rec), 0) AS BIGINT) AS width", *LINEAGE
    )


def record_keys(rec: Column) -> list[Column]:
    """Dedup keys: the uncleaned texts at the VIN and model-year positions."""
    return [position(rec, VIN_POS).alias("vin_key"), position(rec, YEAR_POS).alias("year_key")]


def latest_order(prefix: str = "") -> list[Column]:
    """Ordering of loads, newest first when taken as a maximum.

    A NULL load time ranks above every other, then the later load time, the
    greater file name and the greater row index.
    """
    p = prefix
    return [
        F.col(f"{p}loaded_at").isNull().alias("load_unknown"),
        F.col(f"{p}loaded_at").alias("loaded_at"),
        F.col(f"{p}source_file_name").alias("source_file_name"),
        F.col(f"{p}source_file_row").alias("source_file_row"),
    ]


def keyed_candidates(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Every record as (vin_key, year_key, has_vin, candidate struct).

    The candidate struct starts with the load ordering, so the maximum struct
    per key is the survivor; equal orderings fall back to the record itself,
    which makes the choice deterministic. ``has_vin`` is part of the key so
    records without a VIN position never join a real group; they are dropped
    after aggregation (see :func:`survivors`), which keeps the optimizer from
    copying the JSON parse into an early filter and parsing every row twice.
    With ``strict`` a JSON-null or empty VIN counts as missing too.

    Records are dealt out evenly before they are parsed: the maximum sorts the parsed
    records of a task, and a task that reads a file gets all rows of a row group at least.
    """
    dealt = raw.repartition("source_file_row", "raw_data")
    parsed = dealt.select(json_array("raw_data").alias("rec"), *LINEAGE)
    rec = F.col("rec")
    has_vin = width(rec) > VIN_POS
    if strict:
        vin = position(rec, VIN_POS)
        has_vin = has_vin & vin.isNotNull() & (vin != F.lit(""))
    return parsed.select(
        *record_keys(rec),
        has_vin.alias("has_vin"),
        F.struct(*latest_order(), rec.alias("rec"), has_vin.alias("has_vin")).alias("cand"),
    )


def _upper_trimmed(c: Column) -> Column:
    return F.upper(trim_spaces(c))


def clean_columns(rec: Column, source_file_name: Column, loaded_at: Column) -> list[Column]:
    """Silver cleaning rules applied to a parsed survivor record."""
    t = {name: c for name, c in zip(FIELD_NAMES, typed_fields(rec))}
    cleaned = {
        "county": _upper_trimmed(t["county"]),
        "city": normalize_city(t["city"]),
        "state": F.upper(t["state"]),
        "make": _upper_trimmed(t["make"]),
        "model": _upper_trimmed(t["model"]),
        "electric_range": F.nullif(t["electric_range"], F.lit(0)),
        "base_msrp": F.nullif(t["base_msrp"], F.lit(0)),
    }
    cols = [cleaned.get(n, t[n]).alias(n) for n in FIELD_NAMES]
    return cols + [source_file_name.alias("source_file_name"), loaded_at.alias("loaded_at")]


def survivors(candidates: DataFrame) -> DataFrame:
    """Keep the newest candidate per (vin_key, year_key) among records with a VIN position.

    A grouped maximum rather than a ranked window: the partial aggregate runs
    before the shuffle, so a key holding a large share of all rows is folded
    on the map side instead of landing whole in one task.
    """
    best = candidates.groupBy("vin_key", "year_key", "has_vin").agg(F.max("cand").alias("cand"))
    return best.filter(F.col("cand.has_vin")).select("vin_key", "year_key", "cand")


def clean_vehicles(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Silver vehicles: latest load per raw VIN and raw model year, cleaned.

    Records shorter than 9 elements are dropped; JSON-null and empty VINs
    stay unless ``strict`` is set, which drops them as well. County, make and model are trimmed and upper-cased, city trimmed and
    title-cased, state upper-cased without trimming, and a range or price of 0
    (unknown) becomes NULL.
    """
    best = survivors(keyed_candidates(raw, strict))
    return clean_vehicle_rows(best, "cand.rec", "cand.source_file_name", "cand.loaded_at")


#: What tells the rows of the Silver table apart, and which of several loads stays (see :func:`latest_order`).
SILVER_KEYS = ["vin_key", "year_key"]
SILVER_RANK = "struct(loaded_at is null, loaded_at, source_file_name, source_file_row)"


def silver_candidates(raw: DataFrame) -> DataFrame:
    """The Silver row of every raw record with a VIN position, with its keys and row index, for merging into a Silver table."""
    parsed = raw.select(json_array("raw_data").alias("rec"), *LINEAGE).where(width(F.col("rec")) > VIN_POS)
    keyed = parsed.select("rec", *LINEAGE, *record_keys(F.col("rec")))
    return clean_vehicle_rows(
        keyed, "rec", "source_file_name", "loaded_at", keep=(*SILVER_KEYS, "source_file_row")
    )


def fact_registrations(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Gold registration fact: short EV type, clean-fuel flag, registration time.

    Any type other than the exact BEV text, NULL included, is PHEV; the
    eligibility flag is a case-sensitive search for ``Eligible``. Columns in ``keep`` come first.
    """
    short = F.when(F.col("ev_type") == F.lit(BEV_TEXT), F.lit("BEV")).otherwise(F.lit("PHEV"))
    eligible = F.coalesce(F.col("cafv_eligibility").contains("Eligible"), F.lit(False))
    return silver.select(
        *keep,
        *[c for c in FACT_COLUMNS[:-3]],
        short.alias("ev_type_short"),
        eligible.alias("is_cafv_eligible"),
        F.col("loaded_at").alias("registered_at"),
    )


def duplicate_key_groups(raw: DataFrame) -> DataFrame:
    """Raw (VIN, model-year) text pairs held by two or more raw records.

    Records without a VIN position are grouped apart and dropped after the
    aggregate, on an aggregated flag, so each record is parsed once.
    """
    parsed = raw.select(json_array("raw_data").alias("rec"), "source_file_name", "loaded_at")
    rec = F.col("rec")
    keyed = parsed.select(
        *record_keys(rec), (width(rec) > VIN_POS).alias("has_vin"), "source_file_name", "loaded_at"
    )
    return (
        keyed.groupBy("vin_key", "year_key", "has_vin")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("source_file_name").alias("files"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.bool_and("has_vin").alias("keep"),
        )
        .filter(F.col("keep") & (F.col("records") > 1))
        .select(
            F.col("vin_key").alias("vin"),
            F.col("year_key").alias("model_year"),
            "records",
            "files",
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def city_spellings(raw: DataFrame) -> DataFrame:
    """Every raw city text with its cleaned Silver form and its frequency."""
    parsed = raw.select(json_array("raw_data").alias("rec"))
    raw_city = position(F.col("rec"), CITY_POS)
    counted = (
        parsed.filter(width(F.col("rec")) > CITY_POS)
        .select(raw_city.alias("raw_city"))
        .filter(F.col("raw_city").isNotNull())
        .groupBy("raw_city")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return counted.select("raw_city", normalize_city(F.col("raw_city")).alias("clean_city"), "records")


def wrong_width_records(raw: DataFrame, expected: int = EXPECTED_WIDTH) -> DataFrame:
    """Per file and actual width, raw records whose array width is not ``expected``."""
    parsed = raw.select(
        F.size(json_array("raw_data")).cast("bigint").alias("width"),
        "source_file_name",
        "source_file_row",
    )
    return (
        parsed.filter(F.col("width").isNotNull() & (F.col("width") != expected))
        .groupBy("source_file_name", "width")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("source_file_row").alias("first_row"),
            F.max("source_file_row").alias("last_row"),
        )
    )


FOLDER_DATE = r"(^|/)(\d{4})/(\d{2})/(\d{2})(/|$)"


def late_loads(raw: DataFrame, days: int = 30) -> DataFrame:
    """Loads that happened more than ``days`` after the date in their folder path."""
    ymd = [F.regexp_extract("source_file_name", FOLDER_DATE, i) for i in (2, 3, 4)]
    # Impossible dates such as 2024/13/45 count as no folder date.
    folder_date = F.try_to_timestamp(F.concat_ws("-", *ymd), F.lit("yyyy-MM-dd")).cast("date")
    loads = (
        raw.filter(F.col("loaded_at").isNotNull())
        .groupBy("source_file_name", "loaded_at")
        .agg(F.count(F.lit(1)).alias("records"))
        .filter(F.col("source_file_name").rlike(FOLDER_DATE))
        .withColumn("folder_date", folder_date)
        .filter(F.col("folder_date").isNotNull())
        .withColumn("lag_days", F.datediff(F.to_date("loaded_at"), F.col("folder_date")).cast("bigint"))
    )
    return loads.filter(F.col("lag_days") > days).select(
        "source_file_name", "folder_date", "loaded_at", "lag_days", "records"
    )


def vehicle_revisions(raw: DataFrame) -> DataFrame:
    """Raw (VIN, model-year) groups whose records differ, and which fields changed.

    Record texts are compared by a 128-bit digest and field values by 64-bit
    hashes (absent and JSON null share one value), so no text travels
    through a shuffle. Rows are first reduced to one per distinct text of a
    key, whose fields are equal by construction; per key, the number of
    those rows is the revision count, and a field changed when its smallest
    and largest hash differ. Distinct loads are counted alongside.
    """
    parsed = raw.select(json_array("raw_data").alias("rec"), "raw_data", "source_file_name", "loaded_at")
    rec = F.col("rec")
    keys = ["vin_key", "year_key", "has_vin"]
    names = [name for name, _, _ in VEHICLE_FIELDS[1:]]
    keyed = parsed.selectExpr(
        f"get(rec, {VIN_POS}) AS vin_key",
        f"get(rec, {YEAR_POS}) AS year_key",
        f"coalesce(size(rec), 0) > {VIN_POS} AS has_vin",
        "md5(raw_data) AS text",
        "xxhash64(source_file_name, loaded_at, loaded_at IS NULL) AS load",
        *[
            f"CASE WHEN get(rec, {pos}) IS NULL THEN 0 ELSE xxhash64(get(rec, {pos})) END AS {name}"
            for name, pos, _ in VEHICLE_FIELDS[1:]
        ],
    )
    texts = keyed.groupBy(*keys, "text").agg(*[F.expr(f"min({n}) AS {n}") for n in names])
    per_key = (
        texts.groupBy(*keys)
        .agg(
            F.expr("count(1) AS revisions"),
            *[F.expr(f"min({n}) AS lo_{n}") for n in names],
            *[F.expr(f"max({n}) AS hi_{n}") for n in names],
        )
        .filter("has_vin AND revisions > 1")
    )
    loads = keyed.select(*keys, "load").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("loads"))
    out = per_key.join(loads, [per_key[k].eqNullSafe(loads[k]) for k in keys])
    flags = ", ".join(f"CASE WHEN lo_{n} <> hi_{n} THEN '{n}' END" for n in sorted(names))
    return out.select(
        per_key["vin_key"].alias("vin"),
        per_key["year_key"].alias("model_year"),
        "revisions",
        "loads",
        F.expr(f"filter(array({flags}), x -> x IS NOT NULL)").alias("changed_fields"),
    )


def registration_changes(raw: DataFrame) -> DataFrame:
    """The fact rows that each load added (``INSERT``) or changed (``UPDATE``), for copies of the fact elsewhere.

    A load is all records with one load time, an unknown one being the last. Applied in
    order, the changes give the fact; a load that repeats what is known gives none.
    Records are reduced to one per vehicle and load before loads are compared.
    """
    per_load = (
        keyed_candidates(raw).groupBy(*SILVER_KEYS, "has_vin", F.col("cand.loaded_at").alias("load_time"))
        .agg(F.max("cand").alias("cand")).where("has_vin")
    )
    rows = clean_vehicle_rows(per_load, "cand.rec", "cand.source_file_name", "cand.loaded_at", keep=tuple(SILVER_KEYS))
    rows = rows.withColumn("content", F.struct(*FIELD_NAMES))
    order = "PARTITION BY vin_key, year_key ORDER BY loaded_at IS NULL, loaded_at"
    rows = rows.withColumn("previous", F.expr(f"lag(content) OVER ({order})")).where("NOT content <=> previous")
    rows = rows.withColumn("change", F.expr("if(previous IS NULL, 'INSERT', 'UPDATE')"))
    return fact_registrations(rows, keep=("change",))


def account_for_records(raw: DataFrame) -> DataFrame:
    """Per load, what became of its records: kept in Silver, replaced by the same or another load, or too short.

    ``quarantined`` counts records without a VIN or make among all of them. Records are
    counted per key and load first, so a vehicle that is delivered very often costs one row per load.
    """
    load = "struct(loaded_at IS NULL, loaded_at, source_file_name)"
    missing = " OR ".join(f"coalesce(size(rec), 0) <= {pos} OR get(rec, {pos}) = ''" for pos in (VIN_POS, MAKE_POS))
    counted = (
        raw.selectExpr("from_json(raw_data, 'array<string>') AS rec", "source_file_name", "loaded_at")
        .selectExpr(
            "source_file_name", "loaded_at", f"coalesce(size(rec), 0) > {VIN_POS} AS has_vin", f"get(rec, {VIN_POS}) AS vin_key",
            f"get(rec, {YEAR_POS}) AS year_key", f"coalesce({missing}, false) AS failed",
        )
        .groupBy("source_file_name", "loaded_at", "has_vin", "vin_key", "year_key")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failed"))
    )
    kept = counted.withColumn(
        "is_kept", F.expr(f"has_vin AND {load} = max({load}) OVER (PARTITION BY has_vin, vin_key, year_key)")
    )
    return kept.groupBy("source_file_name", "loaded_at").agg(
        F.sum("n").alias("records"),
        F.expr("sum(if(has_vin, 0L, n)) AS too_short"),
        F.count_if("is_kept").alias("in_silver"),
        F.expr("sum(if(is_kept, n - 1, 0L)) AS replaced_in_load"),
        F.expr("sum(if(has_vin AND NOT is_kept, n, 0L)) AS replaced_by_other_load"),
        F.sum("failed").alias("quarantined"),
    )


def fill_unknown_ranges(fact: DataFrame) -> DataFrame:
    """Each registration with its electric range, or else the median range of like vehicles.

    Like vehicles have the same make, model and short type; those of the same model year
    come first, then those of the nearest year with a known range, the earlier on a tie.
    """
    like = ["make", "model", "ev_type_short"]
    years = (
        fact.where("electric_range IS NOT NULL AND model_year IS NOT NULL")
        .groupBy(*like, "model_year").agg(F.percentile("electric_range", 0.5).alias("median"))
        .groupBy(*like).agg(F.collect_list(F.struct("model_year", "median")).alias("known_years"))
    )
    nearest = "array_min(transform(known_years, k -> struct(abs(k.model_year - model_year), k.model_year, k.median)))"
    rows = fact.join(years, like, "left").withColumn("nearest", F.expr(f"CASE WHEN model_year IS NOT NULL THEN {nearest} END"))
    return rows.selectExpr(
        "vin", "model_year", "make", "model", "ev_type_short", "electric_range",
        "coalesce(double(electric_range), nearest.median) AS filled_range",
        "CASE WHEN electric_range IS NOT NULL THEN 'KNOWN' WHEN nearest IS NULL THEN 'NONE'"
        " WHEN nearest.col1 = 0 THEN 'SAME_YEAR' ELSE 'OTHER_YEAR' END AS range_source",
    )


def preview(raw: DataFrame, k: int = 5) -> DataFrame:
    """A quick unordered look at ``k`` raw records as make, model and year text."""
    rec = json_array("raw_data")
    return raw.select("raw_data").limit(k).select(
        position(rec, MAKE_POS).alias("make"),
        position(rec, MODEL_POS).alias("model"),
        position(rec, YEAR_POS).alias("model_year"),
    )
