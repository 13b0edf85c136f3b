"""Gold aggregates over the registration fact and the station dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampline.functions import ratio_half_up, ratio_half_up_sql
from ampline.operators.common import with_scalars
from ampline.operators.nearest import nearest_km
from ampline.operators.stations import POWER_MAX, POWER_MIN, TIERS
from ampline.operators.vehicles import SILVER_KEYS, SILVER_RANK

REGION = ["state", "county", "city"]
GROWTH_YEARS = (2010, 2025)


def _bev() -> Column:
    return F.col("ev_type_short") == F.lit("BEV")


def _phev() -> Column:
    return F.col("ev_type_short") == F.lit("PHEV")


def by_region(fact: DataFrame) -> DataFrame:
    """Per state, county and city: counts, BEV and clean-fuel shares, average
    range and distinct makes and models. Shares are of the row count."""
    g = fact.groupBy(*REGION).agg(
        F.count(F.lit(1)).alias("total_evs"),
        F.count_if(_bev()).alias("bev_count"),
        F.count_if(_phev()).alias("phev_count"),
        F.count_if(F.col("is_cafv_eligible")).alias("cafv_eligible_count"),
        F.avg(F.col("electric_range").cast("double")).alias("avg_electric_range"),
        F.count_distinct("make").alias("unique_manufacturers"),
        F.count_distinct("model").alias("unique_models"),
    )
    return g.select(
        *REGION,
        "total_evs",
        "bev_count",
        "phev_count",
        ratio_half_up(F.col("bev_count"), F.col("total_evs"), 1, 100).alias("bev_percentage"),
        "cafv_eligible_count",
        ratio_half_up(F.col("cafv_eligible_count"), F.col("total_evs"), 1, 100).alias("cafv_eligible_pct"),
        "avg_electric_range",
        "unique_manufacturers",
        "unique_models",
    )


def share_of_total(groups: DataFrame, value: str, name: str, places: int = 2) -> DataFrame:
    """Each group's ``value`` as a percentage of the sum over all groups.

    ``groups`` holds aggregated rows, few enough for one task; they are not computed a second time for the sum.
    """
    total = F.sum(value).over(Window.partitionBy(F.lit(1)))
    return groups.withColumn("_total", total).withColumn(
        name, ratio_half_up(F.col(value), F.col("_total"), places, 100)
    ).drop("_total")


def by_make_model(fact: DataFrame) -> DataFrame:
    """Per make, model and short EV type: registrations, geographic spread,
    averages, model-year span and share of all registrations."""
    g = fact.groupBy("make", "model", "ev_type_short").agg(
        F.count(F.lit(1)).alias("total_registrations"),
        F.count_distinct("state").alias("states_present"),
        F.count_distinct("county").alias("counties_present"),
        F.avg(F.col("electric_range").cast("double")).alias("avg_range"),
        F.avg(F.col("base_msrp").cast("double")).alias("avg_msrp"),
        F.min("model_year").alias("earliest_year"),
        F.max("model_year").alias("latest_year"),
    )
    return share_of_total(g, "total_registrations", "market_share_pct", 2)


def period_growth(df: DataFrame, period: str, value: str, partition: list[str] | None = None) -> DataFrame:
    """Previous present period's ``value`` and growth percent to 1 decimal.

    "Previous" is the last period present, not period minus one; growth is
    NULL when the previous value is NULL or 0. Runs on aggregated rows only.
    """
    w = Window.partitionBy(*(partition or [])).orderBy(period)
    prev = F.lag(value).over(w)
    out = df.withColumn("prev_year_registrations", prev)
    growth = ratio_half_up(
        F.col(value) - F.col("prev_year_registrations"), F.col("prev_year_registrations"), 1, 100
    )
    return out.withColumn(
        "yoy_growth_pct",
        F.when(F.col("prev_year_registrations") != 0, growth),
    )


def yoy_growth(fact: DataFrame, years: tuple[int, int] = GROWTH_YEARS) -> DataFrame:
    """Per model year within ``years`` (inclusive): registrations, type split,
    growth over the previous present year, distinct makes and models,
    average range and clean-fuel eligible count."""
    lo, hi = years
    g = (
        fact.filter(F.col("model_year").between(lo, hi))
        .groupBy("model_year")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_if(_bev()).alias("bev_count"),
            F.count_if(_phev()).alias("phev_count"),
            F.count_distinct("make").alias("unique_makes"),
            F.count_distinct("model").alias("unique_models"),
            F.avg(F.col("electric_range").cast("double")).alias("avg_range"),
            F.count_if(F.col("is_cafv_eligible")).alias("cafv_eligible"),
        )
    )
    # At most one row per model year in range: the unpartitioned window is tiny.
    grown = period_growth(g, "model_year", "registrations")
    return grown.select(
        "model_year",
        "registrations",
        "bev_count",
        "phev_count",
        "prev_year_registrations",
        "yoy_growth_pct",
        "unique_makes",
        "unique_models",
        "avg_range",
        "cafv_eligible",
    )


def yoy_growth_by_county(fact: DataFrame, years: tuple[int, int] = GROWTH_YEARS) -> DataFrame:
    """Yearly registrations per state and county with growth over that
    county's previous present model year."""
    lo, hi = years
    g = (
        fact.filter(F.col("model_year").between(lo, hi))
        .groupBy("state", "county", "model_year")
        .agg(F.count(F.lit(1)).alias("registrations"), F.count_if(_bev()).alias("bev_count"))
    )
    return period_growth(g, "model_year", "registrations", ["state", "county"]).select(
        "state", "county", "model_year", "registrations", "bev_count",
        "prev_year_registrations", "yoy_growth_pct",
    )


def _station_side(dim: DataFrame) -> DataFrame:
    """Stations aggregated per join key (case-folded city, exact state)."""
    return (
        dim.filter(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy(F.upper("city").alias("city_key"), F.col("state").alias("state_key"))
        .agg(
            F.count_distinct("station_id").alias("charging_stations"),
            F.sum("num_ports").alias("station_ports"),
            F.max("power_level_kw").alias("max_power_kw"),
            F.array_sort(F.collect_set("network")).alias("networks_available"),
        )
    )


def coverage(fact: DataFrame, dim: DataFrame, ports: str = "joined") -> DataFrame:
    """Charging coverage per state, county and city.

    The fact joins stations on case-folded city and exact state. Every fact
    row of one group shares its city and state, hence its matching stations,
    so both sides are aggregated first and the join runs on aggregates:
    exact, and free of the row multiplication of a row-level join.

    ``ports="joined"`` counts each station's ports once per matching fact
    row (the multiplied figure); ``ports="distinct"`` counts each once.
    """
    if ports not in ("joined", "distinct"):
        raise ValueError("ports must be 'joined' or 'distinct'")
    ev = fact.groupBy(*REGION).agg(
        F.count_distinct("vin").alias("total_evs"), F.count(F.lit(1)).alias("fact_rows")
    )
    st = _station_side(dim)
    j = ev.join(
        st,
        (F.upper(ev["city"]) == st["city_key"]) & (ev["state"] == st["state_key"]),
        "left",
    )
    port_total = "station_ports * fact_rows" if ports == "joined" else "station_ports"
    out = j.select(
        *[ev[c] for c in REGION], "total_evs", "charging_stations", "station_ports", "fact_rows",
        "max_power_kw", "networks_available",
    ).selectExpr(
        *REGION,
        "total_evs",
        "CAST(coalesce(charging_stations, 0) AS BIGINT) AS charging_stations",
        f"CAST({port_total} AS BIGINT) AS total_charging_ports",
        "max_power_kw",
        "coalesce(networks_available, CAST(array() AS ARRAY<STRING>)) AS networks_available",
    )
    per_station = ratio_half_up_sql("total_evs", "greatest(charging_stations, 1)", 1)
    per_port = ratio_half_up_sql("total_evs", "greatest(total_charging_ports, 1)", 1)
    status = (
        "CASE WHEN charging_stations = 0 THEN 'No Coverage' "
        "WHEN total_charging_ports IS NULL THEN 'Well-served' "
        "WHEN total_evs > greatest(total_charging_ports, 1) * 50 THEN 'Under-served' "
        "WHEN total_evs > greatest(total_charging_ports, 1) * 20 THEN 'Moderate' "
        "ELSE 'Well-served' END"
    )
    return out.selectExpr(
        *REGION,
        "total_evs",
        "charging_stations",
        "total_charging_ports",
        f"{per_station} AS evs_per_station",
        f"CASE WHEN total_charging_ports IS NOT NULL THEN {per_port} END AS evs_per_port",
        "max_power_kw",
        "networks_available",
        f"{status} AS coverage_status",
    )


def _fact_cities(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("city").isNotNull() & F.col("state").isNotNull()).groupBy(
        F.upper("city").alias("city_upper"), "state"
    ).agg(F.count(F.lit(1)).alias("total_evs"), F.count_distinct("vin").alias("distinct_vins"))


def _dim_cities(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("city").isNotNull() & F.col("state").isNotNull()).select(
        F.upper("city").alias("city_upper"), "state"
    ).distinct()


def cities_without_station(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """EV cities (case-folded city, exact state) with no station in the dimension."""
    return _fact_cities(fact).join(_dim_cities(dim), ["city_upper", "state"], "left_anti")


def city_reference_counts(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """One row: EV cities checked and those without any station."""
    cities = _fact_cities(fact).join(
        _dim_cities(dim).withColumn("has_station", F.lit(True)), ["city_upper", "state"], "left"
    )
    return cities.agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(F.col("has_station").isNull()).alias("failed")
    )


def coverage_by_tier(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per EV city and charging tier (zero-filled): EVs, stations, ports and
    EVs per port of that tier."""
    cities = (
        fact.filter(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy(F.upper("city").alias("city_upper"), "state")
        .agg(F.count_distinct("vin").alias("total_evs"))
    )
    tiers = F.explode(F.array(*[F.lit(t) for t in TIERS])).alias("charging_tier")
    grid = cities.select("city_upper", "state", "total_evs", tiers)
    per_tier = (
        dim.filter(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy(F.upper("city").alias("city_upper"), "state", "charging_tier")
        .agg(F.count(F.lit(1)).alias("stations"), F.sum("num_ports").alias("ports"))
    )
    j = grid.join(per_tier, ["city_upper", "state", "charging_tier"], "left")
    ports = F.coalesce(F.col("ports"), F.lit(0)).cast("bigint")
    return j.select(
        "city_upper",
        "state",
        "charging_tier",
        "total_evs",
        F.coalesce(F.col("stations"), F.lit(0)).cast("bigint").alias("stations"),
        ports.alias("ports"),
        F.when(ports != 0, ratio_half_up(F.col("total_evs"), ports, 1)).alias("evs_per_port"),
    )


ENRICH_FACT = ["vin", "model_year", "make", "model", "ev_type_short", "city", "county", "state"]
ENRICH_DIM = ["station_id", "station_name", "power_level_kw", "num_ports", "network", "charging_tier"]


def _held_from(versions: DataFrame, key: list[str], rank: str, counted: list[str]) -> DataFrame:
    """Changes per region and month when each key counts where its highest ranked version so far puts it.

    ``versions`` has ``month``, ``held`` (whether the version counts at all), the region
    and the ``counted`` amounts. A key adds its amounts in the month in which a version
    takes over, and takes them back in the month in which the next one does.
    """
    named = ", ".join(["held", "state", "county", *counted])
    best = versions.groupBy(*key, "month").agg(F.expr(f"max(struct({rank} AS rank, {named})) AS best"))
    past = f"PARTITION BY {', '.join(key)} ORDER BY month"
    taking = best.withColumn("before", F.expr(f"max(best) OVER ({past} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"))
    taking = taking.where("before IS NULL OR best.rank > before.rank")
    both = "explode(array(struct(best AS v, 1L AS sign), struct(before AS v, -1L AS sign))) AS e"
    moves = taking.selectExpr("month", both).where("e.v.held")
    return moves.groupBy("month", F.col("e.v.state").alias("state"), F.col("e.v.county").alias("county")).agg(
        *[F.expr(f"sum(e.sign * e.v.{c}) AS {c}") for c in counted]
    )


def coverage_over_time(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Vehicles, stations and ports per county at the end of each month in which vehicles were loaded.

    ``candidates`` are the Silver rows of all raw records (``vehicles.silver_candidates``),
    ``history`` the station history. Only changes are added up per month, so no month
    is computed from all records again. Records without a load time count as loaded last.
    """
    month = "trunc(date({}), 'month')"
    months = candidates.where("loaded_at IS NOT NULL").selectExpr(f"{month.format('loaded_at')} AS month").distinct()
    loaded = with_scalars(candidates, months.agg(F.max("month").alias("last_month"))).selectExpr(
        "*", f"coalesce({month.format('loaded_at')}, last_month) AS month", "true AS held", "1L AS evs"
    )
    evs = _held_from(loaded, SILVER_KEYS, SILVER_RANK, ["evs"]).selectExpr("*", "0L AS stations", "0L AS ports")
    live = f"NOT is_deleted AND station_id IS NOT NULL AND power_level_kw BETWEEN {POWER_MIN} AND {POWER_MAX}"
    versions = history.selectExpr(
        "station_id", "version", f"{month.format('valid_from')} AS month", f"coalesce({live}, false) AS held",
        "upper(state) AS state", "trim(upper(county)) AS county", "1L AS stations", "coalesce(num_ports, 0L) AS ports",
    )
    built = _held_from(versions, ["station_id"], "version", ["stations", "ports"]).selectExpr(
        "month", "state", "county", "0L AS evs", "stations", "ports"
    ).where("state IS NOT NULL AND county IS NOT NULL")
    # Every region gets a row for every month: regions and months are few, however many vehicles there are.
    regions = evs.select("state", "county").distinct()
    every = with_scalars(regions, months.agg(F.collect_set("month").alias("months"))).selectExpr(
        "explode(months) AS month", "state", "county", "0L AS evs", "0L AS stations", "0L AS ports"
    )
    moves = evs.select(built.columns).union(built).withColumn("is_month", F.lit(False)).union(every.withColumn("is_month", F.lit(True)))
    monthly = moves.groupBy("state", "county", "month").agg(*[F.sum(c).alias(c) for c in ("evs", "stations", "ports")], F.max("is_month").alias("is_month"))
    so_far = "OVER (PARTITION BY state, county ORDER BY month)"
    totals = monthly.selectExpr("month", "state", "county", "is_month", *[f"sum({c}) {so_far} AS {c}" for c in ("evs", "stations", "ports")])
    return totals.where("is_month AND evs > 0").selectExpr(
        "month", "state", "county", "evs AS total_evs", "stations", "ports", "CASE WHEN ports > 0 THEN evs / ports END AS evs_per_port"
    )


POINT = r"^\\s*POINT\\s*\\(\\s*([-+]?[0-9]*\\.?[0-9]+)\\s+([-+]?[0-9]*\\.?[0-9]+)\\s*\\)\\s*$"


def fast_charger_distance(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean and greatest distance from the vehicles of each city to their nearest fast charger anywhere.

    Vehicles without a readable location count in ``total_evs`` only. Vehicles at one
    place are counted first and looked up once.
    """
    place = ["state", "county", "city"]
    located = fact.selectExpr(
        *place, f"double(nullif(regexp_extract(vehicle_location, '{POINT}', 2), '')) AS latitude",
        f"double(nullif(regexp_extract(vehicle_location, '{POINT}', 1), '')) AS longitude",
    ).groupBy(*place, "latitude", "longitude").agg(F.count(F.lit(1)).alias("evs"))
    fast = dim.where(F.col("charging_tier") == TIERS[0]).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    near = nearest_km(located.where("latitude IS NOT NULL"), fast)
    return located.join(near, ["latitude", "longitude"], "left").groupBy(*place).agg(
        F.sum("evs").alias("total_evs"),
        F.coalesce(F.sum(F.expr("CASE WHEN latitude IS NOT NULL THEN evs END")), F.lit(0)).cast("bigint").alias("located_evs"),
        F.expr("sum(km * evs) / sum(CASE WHEN km IS NOT NULL THEN evs END) AS avg_distance_km"),
        F.max("km").alias("max_distance_km"),
    )


#: Shares that the registrations of each city are dealt into, and how many of its stations are joined at a time.
CITY_SHARES, STATION_LIST = 64, 500


def enrich(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each registration with every station of its city and state; registrations
    without one keep NULL station columns. County and ZIP are not keys.

    A large city gives as many rows as the product of both sides. Its registrations are
    therefore dealt out over many tasks, each of which gets all stations of the city, as
    lists: going through a list is quicker than matching stations one by one.
    """
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["_city_key", "_state_key", "_share"]
    numbered = dim.where("city IS NOT NULL AND state IS NOT NULL").selectExpr(
        "upper(city) AS _city_key", "state AS _state_key", f"struct({', '.join(ENRICH_DIM)}) AS station",
        "row_number() OVER (PARTITION BY upper(city), state ORDER BY station_id) AS number",
    )
    lists = numbered.groupBy("_city_key", "_state_key", F.expr(f"number div {STATION_LIST}")).agg(F.collect_list("station").alias("stations"))
    d = lists.selectExpr("_city_key", "_state_key", "stations", f"explode(sequence(0, {CITY_SHARES - 1})) AS _share")
    f = fact.selectExpr(
        *ENRICH_FACT, "upper(city) AS _city_key", "state AS _state_key",
        f"CAST(pmod(xxhash64({', '.join(ENRICH_FACT)}), {CITY_SHARES}) AS INT) AS _share",
    )
    # The number of tasks is given, as Spark would otherwise join small partitions whose rows are about to multiply.
    j = f.repartition(tasks, *keys).join(d.hint("merge"), keys, "left")
    return j.selectExpr(*ENRICH_FACT, "inline_outer(stations)")


def make_share_by_state(fact: DataFrame) -> DataFrame:
    """Each make's share of registrations within its state, with its rank."""
    g = fact.groupBy("state", "make").agg(F.count(F.lit(1)).alias("registrations"))
    w = Window.partitionBy("state")
    out = g.withColumn("state_registrations", F.sum("registrations").over(w))
    return out.select(
        "state",
        "make",
        "registrations",
        "state_registrations",
        ratio_half_up(F.col("registrations"), F.col("state_registrations"), 2, 100).alias("share_pct"),
        F.rank().over(w.orderBy(F.desc("registrations"))).cast("int").alias("rank_in_state"),
    )


def top_models_per_county(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most registered make and model pairs of each state and county."""
    g = fact.groupBy("state", "county", "make", "model").agg(F.count(F.lit(1)).alias("registrations"))
    w = Window.partitionBy("state", "county").orderBy(
        F.desc("registrations"), F.asc_nulls_last("make"), F.asc_nulls_last("model")
    )
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("state", "county", "rank", "make", "model", "registrations")


UTILITY_SEPARATOR = r"\|\|"


def utility_registrations(fact: DataFrame) -> DataFrame:
    """Registrations per electric utility, splitting the multi-utility text."""
    pieces = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("electric_utility"), UTILITY_SEPARATOR, -1), lambda p: F.trim(p)),
            lambda p: p != F.lit(""),
        )
    )
    rows = fact.filter(F.col("electric_utility").isNotNull()).select(
        pieces.alias("utilities"), "ev_type_short", "county"
    )
    exploded = rows.select(
        F.explode("utilities").alias("utility"),
        (F.size("utilities") > 1).alias("is_shared"),
        "ev_type_short",
        "county",
    )
    return exploded.groupBy("utility").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_if(_bev()).alias("bev_count"),
        F.count_distinct("county").alias("counties"),
        F.count_if(F.col("is_shared")).alias("shared"),
    )


def network_summary(dim: DataFrame) -> DataFrame:
    """Per charging network (NULL its own group): stations, ports, power, reach."""
    return dim.groupBy("network").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("num_ports").cast("bigint").alias("ports"),
        F.max("power_level_kw").alias("max_power_kw"),
        F.avg(F.col("power_level_kw").cast("double")).alias("avg_power_kw"),
        F.count_if(F.col("charging_tier") == F.lit(TIERS[0])).alias("dc_fast_stations"),
        F.count_distinct("city", "state").alias("cities"),
        F.count_distinct("state").alias("states"),
    )


def range_trend_by_type(fact: DataFrame, years: tuple[int, int] = GROWTH_YEARS) -> DataFrame:
    """Per model year (within ``years``) and short EV type: registrations and
    the mean and largest known electric range, to follow battery progress."""
    lo, hi = years
    return (
        fact.filter(F.col("model_year").between(lo, hi))
        .groupBy("model_year", "ev_type_short")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count("electric_range").alias("known_ranges"),
            F.avg(F.col("electric_range").cast("double")).alias("avg_range"),
            F.max("electric_range").alias("max_range"),
        )
    )


def tier_mix_by_state(dim: DataFrame) -> DataFrame:
    """Per state: published stations and ports of each charging tier, and the
    share of ports that are DC fast, to compare fast-charging build-out."""
    fast = F.col("charging_tier") == F.lit(TIERS[0])
    g = dim.groupBy("state").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(fast).alias("dc_fast_stations"),
        F.count_if(F.col("charging_tier") == F.lit(TIERS[1])).alias("level2_fast_stations"),
        F.count_if(F.col("charging_tier") == F.lit(TIERS[2])).alias("level2_standard_stations"),
        F.coalesce(F.sum("num_ports"), F.lit(0)).cast("bigint").alias("ports"),
        F.coalesce(F.sum(F.when(fast, F.col("num_ports"))), F.lit(0)).cast("bigint").alias("dc_fast_ports"),
    )
    return g.withColumn("dc_fast_port_pct", ratio_half_up(F.col("dc_fast_ports"), F.col("ports"), 1, 100))
