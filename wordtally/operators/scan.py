"""Running aggregates over ordered rows of a key, safe for hot keys.

A plain window ``partitionBy(key).orderBy(...)`` sorts every row of a key in
one task, so a key holding a third of all rows stalls the job.  Here the rows
of hot keys are cut into blocks by the first order column.  Every block is
summed up on its own, the sums of a key's earlier blocks are added up, and a
window per key and block then only has to work within its block.

All of it is Spark's own aggregates, windows and joins.  A key is hot when it
holds more than its share of the rows, so there are never more hot keys than
blocks and their list can be broadcast at any data size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK, _HOT, _EARLIER = "_scan_block", "_scan_hot", "_scan_earlier"
#: Blocks per shuffle partition, so that uneven blocks even out.
_BLOCKS_PER_PARTITION = 4


def _position(df: DataFrame, column: str) -> Column:
    """An order column as a number that rises with it."""
    kind = df.schema[column].dataType.typeName()
    if kind in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    if kind == "date":
        return F.unix_date(column).cast("double")
    if kind in ("byte", "short", "integer", "long", "float", "double", "decimal"):
        return F.col(column).cast("double")
    raise TypeError(f"rows are cut into blocks by their first order column, which can't be of type {kind}")


def _in_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None) -> DataFrame:
    """Number the blocks of hot keys; all rows of another key are in block 0.

    Block numbers never fall as ``order`` rises.  Rows with equal values of
    the first order column stay together.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _BLOCKS_PER_PARTITION * partitions
    at = _position(df, order[0])
    span = df.agg(F.struct(F.min(at).alias("low"), F.max(at).alias("high"), F.count("*").alias("rows")))
    hot = (
        df.groupBy(*keys).agg(F.count("*").alias("_n"))
        .where(F.col("_n") * blocks > span.scalar().rows)
        .select(*keys, F.lit(True).alias(_HOT))
    )
    low, high = span.scalar().low, span.scalar().high
    share = F.when(high > low, (at - low) / (high - low)).otherwise(0)
    # Nulls sort first, so they go before block 1.
    block = F.when(F.col(_HOT), F.coalesce(F.floor(share * (blocks - 1)) + 1, F.lit(0))).otherwise(0)
    return df.join(F.broadcast(hot), list(keys), "left").withColumn(_BLOCK, block)


def _scan(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None, out: str,
    total: Column, merge: Callable[[str], Column], within: Callable[[Window], Column], add: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``out``: ``within`` the row's block, joined by ``add`` to the ``total`` of all earlier blocks of its key."""
    rows = _in_blocks(df, keys, order, partitions)
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        rows.where(_HOT).groupBy(*keys, _BLOCK).agg(total.alias("_total"))
        .select(*keys, _BLOCK, merge("_total").over(earlier).alias(_EARLIER))
        .where(F.col(_EARLIER).isNotNull())
    )
    scanned = rows.withColumn(out, within(Window.partitionBy(*keys, _BLOCK).orderBy(*order)))
    return (
        scanned.join(sums, [*keys, _BLOCK], "left")
        .withColumn(out, add(F.col(out), F.col(_EARLIER)))
        .select(*[c for c in df.columns if c != out], out)
    )


def running_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "cnt", partitions: int | None = None
) -> DataFrame:
    """Add ``out``: rows of the same ``keys`` at or before this row in ``order``.

    Per key the values run 1, 2, ..., n.  Rows tied on every ``order`` column
    take their counts in any order.  Keys must not be null.  The first order
    column must be a number or a time.
    """
    return _scan(
        df, keys, order, partitions, out, F.count("*"), F.sum,
        lambda block: F.row_number().over(block).cast("long"), lambda here, before: here + F.coalesce(before, F.lit(0)))


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str = "total", partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and earlier rows of the same key.

    ``order`` must tell the rows of a key apart.  Keys must not be null.  The
    first order column must be a number or a time.
    """
    return _scan(
        df, keys, order, partitions, out, F.sum(value), F.sum,
        lambda block: F.sum(value).over(block.rowsBetween(Window.unboundedPreceding, 0)),
        lambda here, before: here + F.coalesce(before, F.lit(0)))


def prior_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str = "prior_max", partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same key.

    Null for a key's first row.  Keys must not be null.  The first order
    column must be a number or a time.
    """
    return _scan(
        df, keys, order, partitions, out, F.max(value), F.max,
        lambda block: F.max(value).over(block.rowsBetween(Window.unboundedPreceding, -1)), F.greatest)
