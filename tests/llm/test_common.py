import time

from window_metrics.llm.common import written


def test_shuffle_files_go_once_the_table_is_written(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set:
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, files = spark.conf.get(setting, None), shuffles()
    table = written(spark.range(1000).repartition(4, "id"), "numbers")
    deadline = time.time() + 10
    while (left := shuffles() - files) and time.time() < deadline:
        time.sleep(0.2)
    assert not left
    assert table.count() == 1000
    assert spark.conf.get(setting, None) == before
