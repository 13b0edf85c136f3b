import json

from pyspark.sql import functions as F

from ampline.operators import metrics, quality, reports, stations
from ampline.plans import jobs
from ampline.sources.tables import SCHEMAS

NOW = "2024-06-01 12:00:00"


def _dlq(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["dlq_entries"])


def test_approximate_jobs_meet_their_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fact = jobs.build_registration_fact(spark, root)
    exact = {(r.state, r.county): r.n for r in
             fact.groupBy("state", "county").agg(F.count_distinct("vin").alias("n")).collect()}
    for r in jobs.approx_distinct_vins_by_county(spark, root).collect():
        n = exact[(r.state, r.county)]
        assert r.approx_distinct_vins == n if n < 100 else abs(r.approx_distinct_vins - n) <= 0.05 * n
    ranges = fact.filter(F.col("make").isNotNull() & F.col("electric_range").isNotNull())
    values = {}
    for r in ranges.select("make", "electric_range").collect():
        values.setdefault(r.make, []).append(r.electric_range)
    for r in jobs.approx_range_percentiles_by_make(spark, root).collect():
        vs = values[r.make]
        assert r.ranges == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vs
            assert sum(x <= v for x in vs) / len(vs) >= q - 0.01
            assert sum(x < v for x in vs) / len(vs) <= q + 0.01
    n = fact.count()
    counts = {(r.c, r.state): r.n for r in fact.groupBy(F.upper("city").alias("c"), "state")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    top = {(r.city_upper, r.state): r.approx_registrations for r in jobs.approx_top_cities(spark, root).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(top)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in top.items())


def test_sample_is_reproducible_and_sized(spark, data_dir):
    fact = jobs.build_registration_fact(spark, f"{data_dir}/sf0.01")
    a = reports.sample_rows(fact, ["vin", "model_year"], 0.01, 7)
    b = reports.sample_rows(fact.repartition(3), ["vin", "model_year"], 0.01, 7)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    n, k = fact.count(), a.count()
    assert abs(k - n * 0.01) <= 4 * (n * 0.01 * 0.99) ** 0.5 + 1


def test_top_k_breaks_ties_and_numbers_rows(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", 9)], "make string, total_registrations bigint")
    got = [tuple(r) for r in reports.top_makes(df, 3).collect()]
    assert got == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]


def test_make_share_rank_counts_strictly_larger(spark):
    df = spark.createDataFrame([("WA", m) for m in ["A", "A", "B", "B", "C"]], "state string, make string")
    got = {r.make: (r.share_pct, r.rank_in_state) for r in metrics.make_share_by_state(df).collect()}
    assert got == {"A": (40.0, 1), "B": (40.0, 1), "C": (20.0, 3)}


def test_reusable_checks(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "", 600), (2, None, None), (None, "b", 10)],
                               "id bigint, name string, power bigint")
    res = quality.as_results([
        quality.check_missing(df, "name", "NAME_MISSING", "T", policy=quality.Policy("FAIL"), empty_is_missing=True),
        quality.check_range(df, "power", 1, 500, "POWER_RANGE", "T"),
        quality.check_duplicates(df, ["id"], "ID_DUPLICATES", "T"),
        quality.check_missing(df, "id", "ID_MISSING", "T", policy=quality.Policy(pass_at=95, warn_at=70)),
    ], "run", NOW)
    got = {r.check_name: (r.rows_checked, r.rows_failed, None if r.pass_rate is None else str(r.pass_rate), r.status)
           for r in res.collect()}
    assert got == {"NAME_MISSING": (4, 2, "50.00", "FAIL"), "POWER_RANGE": (4, 1, "75.00", "WARN"),
                   "ID_DUPLICATES": (4, 1, None, "WARN"), "ID_MISSING": (4, 1, "75.00", "WARN")}
    assert res.select("dq_id").distinct().count() == 4
