"""Partitioned exports and the coverage status of stations without ports."""

import os

from ampline.operators import metrics
from ampline.plans import jobs
from ampline.sources.sinks import export_partitioned


def test_partitioned_export_keeps_values_apart(spark, scratch):
    path = os.path.join(scratch, "partitioned")
    schema = "vin string, state string, model_year bigint"
    export_partitioned(spark.createDataFrame([("old", "OR", 2001)], schema), path, ["state", "model_year"])
    rows = [("a", None, 2020), ("b", "", 2020), ("c", "WA ", None), ("d", "007", 2021), ("e", "WA", 2021)]
    back = export_partitioned(spark.createDataFrame(rows, schema), path, ["state", "model_year"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])
    one = spark.read.parquet(path).where("state_part = 'is:WA' and model_year_part = 'is:2021'")
    assert len(one.inputFiles()) == 5 and [r.vin for r in one.collect()] == ["e"]


def test_zero_ports_count_as_one(spark):
    fact = spark.createDataFrame(
        [(f"v{i}", "WA", "King", "Kent") for i in range(10)], "vin string, state string, county string, city string"
    )
    dim = spark.createDataFrame(
        [(1, "Kent", "WA", 0, 50, "Net")],
        "station_id bigint, city string, state string, num_ports bigint, power_level_kw bigint, network string",
    )
    for ports in ("joined", "distinct"):
        assert metrics.coverage(fact, dim, ports=ports).first().coverage_status == "Well-served"


def test_changes_are_published_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = sorted(map(repr, jobs.registration_changes(spark, root).collect()))
    again = jobs.registration_changes(spark, root)
    assert sorted(map(repr, again.collect())) == first
    assert again.where("change = 'INSERT'").count() == jobs.build_registration_fact(spark, root).count()
    folder = jobs.lakehouse(spark, root).lasting("export", "registration_changes")
    assert len([f for f in os.listdir(folder) if f.startswith("run_partition=")]) == 1
