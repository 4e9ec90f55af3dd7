"""Upserts of word counts into stored tables, as set operations.

Each store keeps, per word, the count of the latest window that contained
it: a new value replaces the old one and is never added to it.  Computing
the new table with joins makes a replayed batch a no-op and lets an older
window lose to a newer one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_upsert(entries: DataFrame, counts: DataFrame, hash_key: str, store: DataFrame | None = None) -> DataFrame:
    """Store every ``counts`` row (word, cnt) as field ``word`` of hash ``hash_key``.

    The value becomes ``cnt`` as a decimal string, inserted when missing and
    replacing the old value otherwise; the hash keeps its expiry (null for a
    new hash).  Other entries are unchanged.  ``counts`` must hold one row per
    word.  Where ``entries`` is only a part of a store, ``store`` is all of it.
    """
    new = counts.select(
        F.lit(hash_key).alias("key"), F.col("word").alias("field"), F.col("cnt").cast("string").alias("value")
    )
    expiry = (
        (entries if store is None else store).where(F.col("key") == hash_key)
        .groupBy("key")
        .agg(F.max("expires_at").alias("hash_expires_at"))
    )
    kept = entries.join(new.select("key", "field"), ["key", "field"], "left_anti")
    written = new.join(F.broadcast(expiry), "key", "left").select(
        "key", "field", "value", F.col("hash_expires_at").alias("expires_at")
    )
    return kept.select("key", "field", "value", "expires_at").unionByName(written)


def key_upsert(entries: DataFrame, latest: DataFrame, prefix: str, ttl_seconds: int | None) -> DataFrame:
    """Store every ``latest`` row (word, cnt, window_end) as plain key ``prefix + word``.

    The value is ``cnt`` as a decimal string and the expiry ``window_end +
    ttl_seconds`` (none when ``ttl_seconds`` is None or not positive),
    replacing any earlier value and expiry.  Other entries are unchanged.
    """
    expires = (
        F.timestamp_micros(F.unix_micros("window_end") + F.lit(ttl_seconds * 1_000_000))
        if ttl_seconds and ttl_seconds > 0
        else F.lit(None).cast("timestamp")
    )
    new = latest.select(
        F.concat(F.lit(prefix), F.col("word")).alias("key"),
        F.lit(None).cast("string").alias("field"),
        F.col("cnt").cast("string").alias("value"),
        expires.alias("expires_at"),
    )
    kept = entries.join(new.select("key"), "key", "left_anti")
    return kept.select("key", "field", "value", "expires_at").unionByName(new)


def store_upsert(store: DataFrame, latest: DataFrame, give_ids: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge ``latest`` (word, cnt, window_end) into a result table (id, name, cnt, update_time).

    Every row whose name equals the word gets ``cnt`` and ``update_time =
    window_end``, unless it already holds a newer time, so an older window
    never overwrites a newer one and a replay changes nothing.  A word
    without a row adds one.  Ids never change and repeated names stay repeated.

    ``give_ids`` turns the new names into (name, id), such as the ``ids`` of an
    ``IdRegister``.  Without it new ids lie above every id in ``store``.
    """
    upd = latest.select(
        F.col("word").alias("name"), F.col("cnt").alias("new_cnt"), F.col("window_end").alias("new_time")
    )
    newer = F.col("new_time").isNotNull() & (
        F.col("update_time").isNull() | (F.col("new_time") > F.col("update_time"))
    )
    updated = store.join(upd, "name", "left").select(
        "id",
        "name",
        F.when(newer, F.col("new_cnt")).otherwise(F.col("cnt")).alias("cnt"),
        F.when(newer, F.col("new_time")).otherwise(F.col("update_time")).alias("update_time"),
    )
    new = upd.join(store.select("name"), "name", "left_anti")
    if give_ids is None:
        top = store.agg(F.max("id")).first()[0] or 0
        new = new.withColumn("id", F.lit(top) + 1 + F.monotonically_increasing_id())
    else:
        new = new.join(give_ids(new.select("name")), "name")
    return updated.unionByName(new.select("id", "name", F.col("new_cnt").alias("cnt"), F.col("new_time").alias("update_time")))
