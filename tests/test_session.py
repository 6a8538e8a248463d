import time
from pathlib import Path

from pyspark.sql import functions as F

from tickerpulse.session import SHUFFLE_CLEANUP, materialize


def _shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in manager.localDirsString() for f in Path(folder).rglob("shuffle_*")}


def test_a_written_step_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    rows = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    for _ in range(50):  # the files go in the background
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert rows.count() == 7
