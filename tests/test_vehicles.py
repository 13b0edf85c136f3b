"""The worked vehicle example: two files, the second loaded later."""

import pytest
from pyspark.sql import functions as F

from ampline.operators import metrics, reports, stations, vehicles
from tests.helpers import BEV, change, changes_df, raw_df, record, rows_of

A, B = "ev/2024/01/01/a.json", "ev/2024/02/01/b.json"
TA, TB = "2024-01-01 10:00:00", "2024-02-01 10:00:00"


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (record("V1", "King", "seattle", "wa", 2020, "acme", "one", BEV, "Eligible", 200), A, 0, TA),
        (record("V1", "King", "SEATTLE", "wa", 2021, "Acme", "One", BEV, "Eligibility unknown", 0), A, 1, TA),
        (record("V2", "King", "Seattle", "wa", 2021, "Zest", "Two", "Hybrid", "Not eligible", 20), A, 2, TA),
        (record("V2", "King", "Seattle", "wa", 2021, "Zest", "Two", "Hybrid", "Not eligible", 30), A, 3, TA),
        (record("V3", "Skagit", "sedro-woolley", "wa", 2023, "", "Three", None, None, 100), A, 4, TA),
        (record(None, "King", "Seattle", "wa", 2023, "Acme", "One", BEV, "Eligible", 300), A, 5, TA),
        (record("", "King", "Kent", "wa", 2009, "Acme", "One", BEV, "Eligible", 100), A, 6, TA),
        (record("absent", None, None, None, None, None, None, None, None, None), A, 7, TA),
        (record("V1", "King", "seattle", "wa", 2020, "acme", "one", BEV, "Eligible", 220), B, 0, TB),
    ]
    return raw_df(spark, rows)


@pytest.fixture(scope="module")
def fact(raw):
    return vehicles.fact_registrations(vehicles.clean_vehicles(raw)).cache()


@pytest.fixture(scope="module")
def dim(spark):
    feed = changes_df(spark, [
        change(1, 1, "INSERT", False, 1, city="Seattle", num_ports=3, power_level_kw=150),
        change(2, 1, "INSERT", False, 2, city="Kent", num_ports=8, power_level_kw=20),
    ])
    return stations.dim_stations(stations.clean_stations(stations.apply_changes(feed)))


def test_silver_keeps_latest_load_per_raw_key(raw):
    silver = vehicles.clean_vehicles(raw)
    got = {(r.vin, r.model_year): r for r in silver.collect()}
    assert set(got) == {("V1", 2020), ("V1", 2021), ("V2", 2021), ("V3", 2023), (None, 2023), ("", 2009)}
    assert got[("V1", 2020)].electric_range == 220 and got[("V1", 2020)].source_file_name == B
    assert got[("V2", 2021)].electric_range == 30
    v3 = got[("V3", 2023)]
    assert (v3.city, v3.make, v3.state, v3.county) == ("Sedro-Woolley", "", "WA", "SKAGIT")
    assert got[("V1", 2021)].electric_range is None and got[("V1", 2021)].base_msrp is None
    assert got[("V1", 2021)].make == "ACME" and got[("V1", 2021)].city == "Seattle"


def test_silver_ignores_input_order_and_repeats(raw):
    once = vehicles.clean_vehicles(raw)
    shuffled = vehicles.clean_vehicles(raw.repartition(5).orderBy(F.rand(7)))
    doubled = vehicles.clean_vehicles(raw.unionByName(raw))
    assert rows_of(once) == rows_of(shuffled) == rows_of(doubled)


def test_fact_flags(fact):
    got = {(r.vin, r.model_year): (r.ev_type_short, r.is_cafv_eligible) for r in fact.collect()}
    assert got[("V1", 2021)] == ("BEV", False)
    assert got[("V2", 2021)] == ("PHEV", False)
    assert got[("V3", 2023)] == ("PHEV", False)
    assert got[(None, 2023)] == ("BEV", True)


def test_positional_projection_keeps_every_row(raw):
    proj = vehicles.project_positional(raw).collect()
    assert len(proj) == 9
    assert sorted(r.width for r in proj) == [8] + [25] * 8
    assert [r.vin for r in proj if r.width == 8] == [None]


def test_make_model_share(fact):
    got = {(r.make, r.model, r.ev_type_short): (r.total_registrations, r.market_share_pct)
           for r in metrics.by_make_model(fact).collect()}
    assert got == {("ACME", "ONE", "BEV"): (4, 66.67), ("ZEST", "TWO", "PHEV"): (1, 16.67),
                   ("", "THREE", "PHEV"): (1, 16.67)}


def test_yoy_growth_uses_previous_present_year(fact):
    got = [tuple(r) for r in metrics.yoy_growth(fact).orderBy("model_year").select(
        "model_year", "registrations", "bev_count", "phev_count", "prev_year_registrations",
        "yoy_growth_pct", "avg_range").collect()]
    assert got == [(2020, 1, 1, 0, None, None, 220.0), (2021, 2, 1, 1, 1, 100.0, 30.0),
                   (2023, 2, 1, 1, 2, 0.0, 200.0)]


def test_headline(fact):
    h = reports.headline_kpis(metrics.by_region(fact), metrics.yoy_growth(fact)).first()
    assert (h.total_evs, h.bev_share_pct, h.peak_yoy_growth_pct, h.avg_range) == (6, 60.0, 100.0, 150.0)


def test_region_and_coverage(fact, dim):
    region = {r.city: r for r in metrics.by_region(fact).collect()}
    assert (region["Seattle"].total_evs, region["Seattle"].bev_percentage, region["Seattle"].cafv_eligible_pct) == (4, 75.0, 50.0)
    assert (region["Kent"].bev_percentage, region["Sedro-Woolley"].bev_percentage) == (100.0, 0.0)
    joined = {r.city: r for r in metrics.coverage(fact, dim, "joined").collect()}
    distinct = {r.city: r for r in metrics.coverage(fact, dim, "distinct").collect()}
    s, k, w = joined["Seattle"], joined["Kent"], joined["Sedro-Woolley"]
    assert (s.total_evs, s.total_charging_ports, s.evs_per_station, s.evs_per_port, s.coverage_status) == (2, 12, 2.0, 0.2, "Well-served")
    assert (k.total_evs, k.total_charging_ports, k.evs_per_port) == (1, 8, 0.1)
    assert (w.charging_stations, w.total_charging_ports, w.evs_per_station, w.evs_per_port, w.coverage_status) == (0, None, 1.0, None, "No Coverage")
    assert (distinct["Seattle"].total_charging_ports, distinct["Seattle"].evs_per_port) == (3, 0.7)


def test_coverage_equals_row_level_join(fact, dim):
    """Aggregating both sides first gives what join-then-aggregate gives."""
    rows = metrics.enrich(fact, dim)
    brute = rows.groupBy("state", "county", "city").agg(
        F.count_distinct("vin").alias("total_evs"), F.count_distinct("station_id").alias("charging_stations"),
        F.sum("num_ports").alias("total_charging_ports"), F.max("power_level_kw").alias("max_power_kw"))
    fast = metrics.coverage(fact, dim, "joined").select(*brute.columns)
    assert rows_of(fast) == rows_of(brute)
    assert rows.count() == 6 + 0  # every fact row matches at most one station here


def test_large_city_is_joined_in_many_tasks(spark):
    """The rows of one city come from several tasks, also when its stations are too many to be broadcast."""
    fact = spark.range(300).selectExpr(
        "concat('V', id) AS vin", "2020L AS model_year", "'ACME' AS make", "'ONE' AS model", "'BEV' AS ev_type_short",
        "if(id < 299, 'Seattle', NULL) AS city", "'KING' AS county", "if(id < 299, 'WA', 'OR') AS state",
    )
    dim = spark.range(1100).selectExpr(
        "id AS station_id", "concat('S', id) AS station_name", "50L AS power_level_kw", "2L AS num_ports", "'net' AS network",
        "'Level 2 Fast' AS charging_tier", "if(id < 1099, 'SEATTLE', 'Kent') AS city", "if(id < 1099, 'WA', 'OR') AS state",
    )
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = metrics.enrich(fact, dim).withColumn("task", F.spark_partition_id())
        got = rows.agg(F.count(F.lit(1)), F.count_distinct("vin", "station_id"), F.count_if(F.col("station_id").isNull())).first()
        tasks = rows.where("city = 'Seattle'").select("task").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert tuple(got) == (299 * 1099 + 1, 299 * 1099, 1)
    assert tasks > 1


def test_region_laws(fact):
    region = metrics.by_region(fact)
    tot = region.agg(F.sum("total_evs"), F.sum(F.col("bev_count") + F.col("phev_count"))).first()
    assert tot[0] == tot[1] == fact.count()


def test_duplicate_groups_and_revisions(raw):
    groups = {(r.vin, r.model_year): r.records for r in vehicles.duplicate_key_groups(raw).collect()}
    assert groups == {("V1", "2020"): 2, ("V2", "2021"): 2}
    revs = {(r.vin, r.model_year): r.changed_fields for r in vehicles.vehicle_revisions(raw).collect()}
    assert revs == {("V1", "2020"): ["electric_range"], ("V2", "2021"): ["electric_range"]}


def test_city_spellings(raw):
    got = {r.raw_city: (r.clean_city, r.records) for r in vehicles.city_spellings(raw).collect()}
    assert got["SEATTLE"] == ("Seattle", 1) and got["seattle"] == ("Seattle", 2)
    assert got["sedro-woolley"] == ("Sedro-Woolley", 1)


def test_numbers_and_flags_edge_cases(spark):
    import json as _json

    head = ["r", "u", 0, 1, None, 2, None, "{ }"]
    rows = [
        (_json.dumps(head + ["A1", "c", "x", "WA", "1", 2021.0, "m", "n", "Battery Electric Vehicle (BEV)",
                             "Not Eligible", "12.5", "abc", 7, "d", "p", "u", "t"]), "f", 0, "2024-01-01 00:00:00"),
        (_json.dumps(head + ["A2", "c", "x", "WA", "1", "2022", "m", "n", "battery electric vehicle (bev)",
                             None, 0, "0", "7", "d", "p", "u", "t"]), "f", 1, "2024-01-01 00:00:00"),
    ]
    fact = {r.vin: r for r in vehicles.fact_registrations(vehicles.clean_vehicles(raw_df(spark, rows))).collect()}
    a1, a2 = fact["A1"], fact["A2"]
    # A fraction rounds like a SQL number; text that is not a number becomes NULL.
    assert (a1.electric_range, a1.base_msrp, a1.model_year, a1.legislative_district) == (13, None, 2021, 7)
    assert (a1.ev_type_short, a1.is_cafv_eligible) == ("BEV", True)  # "Not Eligible" contains "Eligible"
    assert (a2.ev_type_short, a2.is_cafv_eligible) == ("PHEV", False)  # case matters; NULL is not eligible
    assert (a2.electric_range, a2.base_msrp) == (None, None)


def test_strict_drops_null_and_empty_vins(raw):
    keys = {(r.vin, r.model_year) for r in vehicles.clean_vehicles(raw, strict=True).collect()}
    assert keys == {("V1", 2020), ("V1", 2021), ("V2", 2021), ("V3", 2023)}
