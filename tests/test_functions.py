from pyspark.sql import functions as F

from ampline.functions import normalize_city, pass_rate, ratio_half_up, title_case


def test_title_case_restarts_after_breaks(spark):
    rows = [("sedro-woolley",), ("  O'DELL  ",), ("st. john",), ("a\tb",), ("",), (None,), ("mt 2nd",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(normalize_city(F.col("c"))).collect()]
    assert got == ["Sedro-Woolley", "O'dell", "St. John", "A\tB", "", None, "Mt 2nd"]


def test_title_case_does_not_trim(spark):
    df = spark.createDataFrame([(" seattle",)], "c string")
    assert df.select(title_case(F.col("c"))).first()[0] == " Seattle"


def test_ratio_rounds_half_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (2, 3), (1, 0), (None, 3), (5, 2), (-5, 2), (1005, 1000)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    one = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 1)).collect()]
    assert one == [0.1, -0.1, 0.7, None, None, 2.5, -2.5, 1.0]
    two = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    assert two[-1] == 1.01  # 1.005 exactly, rounded up


def test_pass_rate(spark):
    df = spark.createDataFrame([(9, 2), (0, 0), (3, 1), (200, 1)], "t bigint, f bigint")
    got = [str(r[0]) for r in df.select(pass_rate(F.col("t"), F.col("f"))).collect()]
    assert got == ["77.78", "100.00", "66.67", "99.50"]
