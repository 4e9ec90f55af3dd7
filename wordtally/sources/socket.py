"""Lines received over TCP connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

SOCKET_LINE_SCHEMA = StructType(
    [
        StructField("received_at", TimestampType()),
        StructField("conn_id", LongType()),
        StructField("seq", LongType()),
        StructField("line", StringType()),
    ]
)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from ``host``:``port``, each line stamped on arrival.

    Spark's socket source keeps no offsets, so a restarted query cannot
    replay what it missed; use it for interactive work, not for recovery.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
        .select(F.col("timestamp").alias("received_at"), F.col("value").alias("line"))
    )


def socket_lines_stream(spark: SparkSession, path: str) -> DataFrame:
    """Replay stored received lines (Parquet, SOCKET_LINE_SCHEMA) as a stream."""
    return spark.readStream.schema(SOCKET_LINE_SCHEMA).parquet(path)
