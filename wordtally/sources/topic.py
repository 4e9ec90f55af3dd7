"""Message-bus records: subscribing, replaying, de-duplicating and decoding.

A delivered record may arrive more than once; copies share
(topic, partition, offset) and are identical, so de-duplication keys on
those three columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wordtally.functions.text import decode_utf8, is_utf8

# Spark's schema for records read from a Kafka topic.
BUS_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream of bus records.

    After a stop the query resumes from the offsets committed in its
    checkpoint, so ``starting_offsets`` only matters for a fresh checkpoint.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load()


def records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored bus records (Parquet, bus record schema) as a stream, file by file."""
    reader = spark.readStream.schema(BUS_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# Columns the jobs use after de-duplication.
RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "value")


def distinct_records(
    records: DataFrame,
    topics: Iterable[str] | None = None,
    watermark: str | None = None,
    columns: Iterable[str] = RECORD_COLUMNS,
) -> DataFrame:
    """Keep each (topic, partition, offset) once, optionally only of ``topics``.

    The topic filter runs first so it reaches the scan.  Copies of a record
    are identical, so in batch a ``distinct`` over ``columns`` keeps one: a
    hash aggregate whose keys may be binary, with map-side de-duplication
    before the shuffle (an aggregate keeping the first value per id would
    have to sort every record).  On a stream, ``watermark`` (for example
    ``"1 hour"``) bounds the de-duplication state: copies share their
    timestamp, so it joins the id, and state older than the watermark is
    dropped.  Without it the state keeps every record id seen.
    """
    if topics is not None:
        records = records.where(F.col("topic").isin(list(topics)))
    if records.isStreaming:
        if watermark:
            records = records.withWatermark("timestamp", watermark)
            return records.dropDuplicates(RECORD_ID + ["timestamp"]).select(*columns)
        return records.dropDuplicates(RECORD_ID).select(*columns)
    return records.select(*columns).distinct()


def record_lines(records: DataFrame, *columns: str) -> DataFrame:
    """Text lines of records with a value: topic, partition, offset, timestamp, line, and other ``columns``.

    The value is decoded as UTF-8 with invalid sequences replaced; spaces,
    tabs, newlines and carriage returns stay in the line.
    """
    return records.where(F.col("value").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8(F.col("value")).alias("line"),
        *columns,
    )


def quarantine_records(records: DataFrame, with_value: bool = False) -> DataFrame:
    """Records that cannot give a text line, with the reason.

    ``reason`` is ``null_value`` for deletion markers and ``invalid_utf8``
    for values that are not valid UTF-8; an empty value is valid.  With
    ``with_value`` the raw value is kept for the side table.
    """
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(
        ~is_utf8(F.col("value")), F.lit("invalid_utf8")
    )
    cols = ["topic", "partition", "offset", "timestamp"]
    out = records.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select(*cols, "reason", *(["value"] if with_value else []))


def valid_records(records: DataFrame) -> DataFrame:
    """Records that give a text line, unchanged."""
    return records.where(F.col("value").isNotNull() & is_utf8(F.col("value")))
