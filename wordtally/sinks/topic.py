"""Writing keyed records to a bus topic, or to a folder that stands in for one.

Both sinks offer ``write(records, batch)`` and ``read()``; records have the
columns key, value and window_end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.streaming.tables import Batches

_SENT = "key binary, value binary, headers array<struct<key string, value binary>>"


def as_topic_records(records: DataFrame) -> DataFrame:
    """Records (key, value, window_end) in the shape the Kafka sink takes.

    ``window_end`` travels as a header so readers can drop repeats after a
    replay: delivery is at least once.
    """
    header = F.struct(F.lit("window_end").alias("key"), F.encode(F.col("window_end").cast("string"), "UTF-8").alias("value"))
    return records.select("key", "value", F.array(header).alias("headers"))


def write_to_topic(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None):
    """Send records to ``topic``; batch frames are written once, streams start a query.

    Needs the Spark Kafka connector on the classpath.
    """
    out = as_topic_records(records)
    if records.isStreaming:
        return (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("includeHeaders", "true")
            .option("checkpointLocation", checkpoint)
            .start()
        )
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).option(
        "includeHeaders", "true"
    ).save()
    return None


def read_topic_records(sent: DataFrame) -> DataFrame:
    """Sent records with their window_end again, each (key, window_end) once."""
    header = F.filter("headers", lambda h: h.key == "window_end")[0].value
    return sent.select("key", "value", F.decode(header, "UTF-8").cast("timestamp").alias("window_end")).distinct()


class FolderTopic:
    """Records kept in a folder in the shape of a bus topic; a batch written again changes nothing."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.batches = Batches(spark, root, _SENT)

    def write(self, records: DataFrame, batch: int) -> None:
        self.batches.write(as_topic_records(records), batch)

    def read(self) -> DataFrame:
        return read_topic_records(self.batches.read())


class BusTopic:
    """A topic of a live bus. Batches sent again repeat their records, which ``read`` drops."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, topic: str) -> None:
        self.spark, self.servers, self.topic = spark, bootstrap_servers, topic

    def write(self, records: DataFrame, batch: int) -> None:
        write_to_topic(records, self.servers, self.topic)

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers).option("subscribe", self.topic)
        return read_topic_records(reader.option("includeHeaders", "true").load())
