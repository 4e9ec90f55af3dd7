"""Stores that keep each word's latest count, written batch by batch.

A store takes rows (word, cnt, window_end), one per word.  Values are replaced
and never added to, and a batch that is written again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.upserts import hash_upsert, key_upsert, store_upsert
from wordtally.streaming.tables import BucketedTable, IdRegister


class LatestCounts:
    """A bucketed table together with how counts go into it."""

    def __init__(
        self, table: BucketedTable, keys: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        self.table, self.keys, self.merge = table, keys, merge

    def write(self, latest: DataFrame, batch: int | None = None) -> None:
        """Merge ``latest`` into the buckets of its words. Batches are numbered from 0."""
        version = None if batch is None else batch + 1  # the table as it was at first is version 0
        self.table.update(self.keys(latest), lambda part: self.merge(part, latest), version)

    def read_with(self, latest: DataFrame) -> DataFrame:
        """The store as it would be after ``latest``, which is not written."""
        return self.merge(self.table.read(), latest)


def latest_in_hash(spark: SparkSession, root: str, entries: DataFrame, hash_key: str = "wordcount") -> LatestCounts:
    """Counts as the fields of one hash of a key-value store."""
    table = BucketedTable(spark, root, ["key", "field"], entries)
    return LatestCounts(
        table, lambda latest: latest.select(F.lit(hash_key).alias("key"), F.col("word").alias("field")),
        lambda part, latest: hash_upsert(part, latest, hash_key, table.read()))


def latest_in_keys(spark: SparkSession, root: str, entries: DataFrame, prefix: str = "cnt:", ttl_seconds: int = 3600) -> LatestCounts:
    """Counts as plain keys of a key-value store that expire some time after their window."""
    return LatestCounts(
        BucketedTable(spark, root, ["key", "field"], entries),
        lambda latest: latest.select(F.concat(F.lit(prefix), "word").alias("key"), F.lit(None).cast("string").alias("field")),
        lambda part, latest: key_upsert(part, latest, prefix, ttl_seconds))


def latest_in_table(spark: SparkSession, root: str, results: DataFrame) -> LatestCounts:
    """Counts as rows of a result table (id, name, cnt, update_time), with ids that last.

    Ids are also given to words that ``read_with`` shows before they are written.
    """
    register = IdRegister(spark, f"{root}/ids", results.agg(F.max("id")).first()[0] or 0)
    return LatestCounts(
        BucketedTable(spark, root, ["name"], results), lambda latest: latest.select(F.col("word").alias("name")),
        lambda part, latest: store_upsert(part, latest, register.ids))
