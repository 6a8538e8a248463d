"""A folder of Parquet tables with the write modes the jobs need.

* ``create_if_absent``  an empty typed table when none exists yet
* ``overwrite``         replace a table with a query result (serving tables)
* ``append``            bulk append, columns bound by name, no conflict handling
* ``append_if_absent``  insert rows whose key is not stored yet; the first row
  per key wins, within the batch too, and replaying a batch adds nothing
* ``append_new``        append rows that a job has already found to be new

Plain Parquet has no primary key and no MERGE, so ``append_if_absent`` is an
anti-join against the stored keys followed by an append. A batch for a table that
exists is written to a staging folder first, so that an empty one writes nothing. All this is safe
for one writer per table, which is how the hourly jobs run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.session import write_parquet


class TableStore:
    """Tables kept as Parquet folders below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The stored rows, or an empty typed table when nothing is stored."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """True once the table has been written (its folder exists)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return bool(path.getFileSystem(conf).exists(path))

    def newest_version(self, name: str) -> int | None:
        """The greatest number among tables named ``name/<number>``; None when there is none."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(path):
            return None
        return max((int(found.getPath().getName()) for found in files.listStatus(path)), default=None)

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("error").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
        """Replace the table with ``df`` (typed by ``schema`` when given); returns it read back.

        A table that exists stays readable while ``df`` is computed, and whole if that
        fails; ``df`` may read it. Only copying the finished rows takes its place.
        """
        out = _typed(df, schema) if schema is not None else df
        if self.exists(name):
            with self.staged(out) as (rows, _):
                rows.write.mode("overwrite").parquet(self.path(name))
        else:
            out.write.parquet(self.path(name))
        return self.read(name, schema or out.schema)

    def append(self, name: str, df: DataFrame, columns: list[str]) -> int:
        """Bulk-append the named columns; an empty batch writes nothing. Returns rows written."""
        with self.staged(df.select(*columns)) as (batch, rows):
            if rows:
                batch.write.mode("append").parquet(self.path(name))
        return rows

    def append_new(self, name: str, rows: DataFrame, key: list[str], schema: T.StructType, redo: bool) -> DataFrame:
        """Append rows with new keys, one for each; returns the stored ones.

        With ``redo``, a run that stopped may have stored some of them; these are not
        appended again. Otherwise the stored keys are not read.
        """
        # The files to read are listed here, before the append adds its own.
        before = self.read(name, schema)
        new = rows.join(before.select(*key), key, "left_anti") if redo else rows
        write_parquet(_typed(new, schema), self.path(name), "append", compression="zstd")
        stored = self.read(name, schema)
        if redo:
            return stored.join(rows.select(*key), key, "left_semi")
        added = set(stored.inputFiles()) - set(before.inputFiles())
        return self.spark.read.schema(schema).parquet(*[unquote(path) for path in sorted(added)])

    def append_if_absent(self, name: str, batch: DataFrame, key: list[str],
                         order: list[Column] | None, schema: T.StructType) -> int:
        """Append the rows of ``batch`` whose key is new; returns rows written.

        Within the batch the first row per key in ``order`` wins; keys already
        stored are never changed. Without ``order``, the batch has one row per key.
        The first batch of a table is written once, straight to its place.
        """
        first = batch
        if order is not None:
            w = Window.partitionBy(*key).orderBy(*order)
            first = (batch.withColumn("_batch_rank", F.row_number().over(w))
                     .where(F.col("_batch_rank") == 1).drop("_batch_rank"))
        if not self.exists(name):
            write_parquet(_typed(first, schema), self.path(name))
            return self.read(name, schema).count()
        stored = self.read(name, schema).select(*key)
        new_rows = first.join(stored, key, "left_anti").select(*[f.name for f in schema.fields])
        with self.staged(_typed(new_rows, schema)) as (added, rows):
            if rows:
                added.write.mode("append").parquet(self.path(name))
            else:
                self.create_if_absent(name, schema)
        return rows

    def stage(self, df: DataFrame) -> DataFrame | None:
        """Materialize ``df`` once (cutting its lineage), for as long as the store lasts; None when it is empty."""
        staged = self._write_staged(df)[1]
        return None if staged.isEmpty() else staged

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[tuple[DataFrame, int]]:
        """``df`` written once, and its number of rows, for the steps of one write; removed after them."""
        path, rows = self._write_staged(df)
        try:
            yield rows, rows.count()
        finally:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def _write_staged(self, df: DataFrame) -> tuple[str, DataFrame]:
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        write_parquet(df, path)
        return path, self.spark.read.schema(df.schema).parquet(path)


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
