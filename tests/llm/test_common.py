import glob
import time

from ampline.llm.common import settle


def test_settled_tables_leave_no_shuffle_files(spark):
    """Shuffle files go when the table is written, not when the driver next collects its garbage."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}
    name, before = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", files()
    setting = spark.conf.get(name)
    table = settle(spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count(), "counted")
    for _ in range(50):
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 10
    assert spark.conf.get(name) == setting
