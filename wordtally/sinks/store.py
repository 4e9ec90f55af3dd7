"""Writing counts to a live key-value store, one pipelined round trip per chunk of rows."""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally import _ship


def write_hash(
    counts: DataFrame,
    hash_key: str,
    client_factory: Callable[[], object],
    chunk: int = 1000,
) -> None:
    """Set field ``word`` of hash ``hash_key`` to ``cnt`` (as a string) for every row.

    ``client_factory`` runs on the executors and returns a client with a
    ``pipeline()`` whose object offers ``hset(key, field, value)`` and
    ``execute()`` (the usual Redis client interface).  Rows are sent in
    pipelined chunks from every partition in parallel; setting a value is
    idempotent, so a retried task writes the same values again.
    """
    rows = counts.select(F.col("word"), F.col("cnt").cast("string").alias("value"))

    def send(part: Iterable) -> None:
        client = client_factory()
        pipe = client.pipeline()
        n = 0
        for row in part:
            pipe.hset(hash_key, row["word"], row["value"])
            n += 1
            if n % chunk == 0:
                pipe.execute()
                pipe = client.pipeline()
        pipe.execute()

    rows.foreachPartition(send)


def write_keys(
    latest: DataFrame,
    prefix: str,
    ttl_seconds: int | None,
    client_factory: Callable[[], object],
    chunk: int = 1000,
) -> None:
    """Set plain key ``prefix + word`` to ``cnt`` with an expiry of ``ttl_seconds`` (none when not positive)."""
    rows = latest.select(F.concat(F.lit(prefix), F.col("word")).alias("key"), F.col("cnt").cast("string").alias("value"))

    def send(part: Iterable) -> None:
        client = client_factory()
        pipe = client.pipeline()
        n = 0
        for row in part:
            if ttl_seconds and ttl_seconds > 0:
                pipe.set(row["key"], row["value"], ex=ttl_seconds)
            else:
                pipe.set(row["key"], row["value"])
            n += 1
            if n % chunk == 0:
                pipe.execute()
                pipe = client.pipeline()
        pipe.execute()

    rows.foreachPartition(send)


_ship.by_value(sys.modules[__name__])
