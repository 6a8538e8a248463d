"""Tables that an operator writes between its steps, and removes when a later step has taken them in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.session import new_folder, ready_workers, write_parquet


class Scratch:
    """Written tables of one run below the shared folder of ``spark.checkpoint.dir``.

    They cut the lineage and survive lost executors. ``drop`` removes only folders
    that this object made.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.folders: dict[int, str] = {}
        ready_workers(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the stored rows."""
        folder = new_folder(self.spark, self.name)
        write_parquet(df, folder)
        stored = self.spark.read.schema(df.schema).parquet(folder)
        self.folders[id(stored)] = folder
        stored._scratch = self  # the id stays taken as long as the table is in use
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Remove stored tables that nothing reads any more."""
        for table in tables:
            if folder := self.folders.pop(id(table), None):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
