"""Mixing works whatever the session did before. Texts and labels are made up for the test."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ampline.llm import soft_mixing


def test_mix_after_observed_metrics(spark):
    seen = Observation("rows")
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 5}
    docs = spark.createDataFrame([(i, ("calm river stone " if i % 2 else "loud engine smoke ") * 20) for i in range(60)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, "calm" if i % 2 else "loud") for i in range(40)], "doc_id bigint, domain string")
    mixed = soft_mixing.mix(docs, labels, {"calm": 0.75, "loud": 0.25}).collect()
    words = {d: sum(r.rate * r.n_words * r.domains[d] for r in mixed) for d in ("calm", "loud")}
    assert abs(words["calm"] / sum(words.values()) - 0.75) < 0.01
