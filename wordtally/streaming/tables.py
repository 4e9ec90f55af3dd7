"""What jobs keep in folders: batches of output, stores updated in place, and ids given out once.

Every write goes to a new folder and counts once it is complete, so a write
that was cut short leaves no trace in what readers see, and no file is ever
removed or replaced.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


class Batches:
    """The output of micro-batches, each kept once however often it is written."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def write(self, rows: DataFrame, batch: int) -> None:
        """Keep ``rows`` as the output of ``batch``, unless it has been kept already."""
        if not _matching(self.spark, f"{self.root}/batch={batch}/*/_SUCCESS"):
            rows.write.parquet(f"{self.root}/batch={batch}/{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """The rows of all batches."""
        complete = [p.removesuffix("/_SUCCESS") for p in _matching(self.spark, f"{self.root}/batch=*/*/_SUCCESS")]
        one_each = {p.rpartition("/")[0]: p for p in complete}.values()
        if not one_each:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*one_each)


class BucketedTable:
    """A table cut into buckets by key, where an update rewrites only the buckets it touches.

    Each version of the table is a small list of buckets and the folders that
    hold them; untouched buckets stay where they are.  The first version is a
    copy of ``initial``.  A bucket is written by one task, so ``buckets`` should
    grow with the size of the table.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], initial: DataFrame, buckets: int = 32) -> None:
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), list(keys), buckets
        self.schema = initial.schema
        if not self._versions():
            self._commit(0, {}, self._write(initial))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _versions(self) -> list[str]:
        return _matching(self.spark, f"{self.root}/versions/v=*/_SUCCESS")

    def version(self) -> int:
        """The number of the newest version."""
        return int(re.search(r"/v=(\d+)-", self._versions()[-1])[1])

    def _folders(self) -> dict[int, str]:
        newest = self._versions()[-1].removesuffix("/_SUCCESS")
        return {r["bucket"]: r["folder"] for r in self.spark.read.schema("bucket int, folder string").parquet(newest).collect()}

    def _write(self, rows: DataFrame) -> dict[int, str]:
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.withColumn("_bucket", self._bucket()).repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
        return {int(p.rpartition("=")[2]): p for p in _matching(self.spark, f"{folder}/_bucket=*")}

    def _commit(self, version: int, kept: dict[int, str], written: dict[int, str]) -> None:
        folders = self.spark.createDataFrame(list((kept | written).items()), "bucket int, folder string")
        folders.coalesce(1).write.parquet(f"{self.root}/versions/v={version:012d}-{uuid.uuid4().hex}")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _buckets_of(self, keys: DataFrame) -> set[int]:
        return {r[0] for r in keys.select(self._bucket()).distinct().collect()}

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """The newest version; with ``near``, only the buckets that may hold its keys."""
        folders = self._folders()
        buckets = folders if near is None else self._buckets_of(near) & set(folders)
        return self._read([folders[b] for b in buckets])

    def update(self, touched: DataFrame, change: Callable[[DataFrame], DataFrame], version: int | None = None) -> None:
        """Replace every bucket that may hold a key of ``touched`` by ``change`` of it.

        ``change`` gets the rows of these buckets and may alter, add or leave out rows with such keys.
        An update with the number of a version that exists has been made before and is skipped; without
        a number it follows the newest version.
        """
        newest = self.version()
        version = newest + 1 if version is None else version
        buckets = self._buckets_of(touched) if version > newest else set()
        if buckets:
            folders = self._folders()
            written = self._write(change(self._read([folders[b] for b in buckets & set(folders)])))
            self._commit(version, {b: f for b, f in folders.items() if b not in buckets}, written)


class IdRegister:
    """Ids given to names, kept from the first time on: none changes, and none is given twice."""

    def __init__(self, spark: SparkSession, root: str, above: int, buckets: int = 32) -> None:
        self.above = above
        self.table = BucketedTable(spark, root, ["name"], spark.createDataFrame([], "name string, id long"), buckets)

    def ids(self, names: DataFrame) -> DataFrame:
        """The ids of distinct ``names``; new ones get the next free ids, without gaps.

        Names are numbered within each bucket, and buckets one after the other.
        """
        new = names.select("name").join(self.table.read(names), "name", "left_anti").withColumn("b", self.table._bucket())

        def register(known: DataFrame) -> DataFrame:
            top = self.table.read().agg(F.max("id")).first()[0] or self.above
            before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
            starts = new.groupBy("b").agg(F.count("*").alias("n")).select("b", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
            place = F.row_number().over(Window.partitionBy("b").orderBy("name"))
            numbered = new.withColumn("place", place).join(F.broadcast(starts), "b")
            return known.unionByName(numbered.select("name", (F.lit(top) + F.col("start") + F.col("place")).alias("id")))

        self.table.update(new, register)
        return self.table.read(names).join(names.select("name"), "name", "left_semi")
