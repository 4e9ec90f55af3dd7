"""Sinks that talk to outside systems, driven with a recording client."""

import json
import os
import sys

from pyspark import cloudpickle

from pyspark.sql import functions as F

from wordtally.sinks.store import write_hash, write_keys
from wordtally.sinks.topic import as_topic_records


class RecordingClient:
    """A stand-in store client, made up for the test, that appends every command to a file."""

    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return self

    def hset(self, key, field, value):
        self._log(["hset", key, field, value])

    def set(self, key, value, ex=None):
        self._log(["set", key, value, ex])

    def execute(self):
        pass

    def _log(self, cmd):
        with open(self.path, "a") as f:
            f.write(json.dumps(cmd) + "\n")


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _commands(path):
    with open(path) as f:
        return sorted(tuple(json.loads(line)) for line in f)


def test_hash_and_key_writers(spark, scratch):
    counts = spark.createDataFrame([("a", 3), (" ", 1)], "word string, cnt long").repartition(2)
    log = os.path.join(scratch, "log")
    write_hash(counts, "wordcount", lambda: RecordingClient(log))
    assert _commands(log) == [("hset", "wordcount", " ", "1"), ("hset", "wordcount", "a", "3")]
    log2 = os.path.join(scratch, "log2")
    write_keys(counts, "cnt:", 3600, lambda: RecordingClient(log2))
    assert _commands(log2) == [("set", "cnt: ", "1", 3600), ("set", "cnt:a", "3", 3600)]


def test_topic_records_carry_window_end(spark):
    df = spark.createDataFrame([(b"a", b" name:a value:3", "2024-01-01 00:00:08")], "key binary, value binary, w string")
    rec = as_topic_records(df.withColumn("window_end", F.col("w").cast("timestamp"))).first()
    assert rec["headers"][0]["key"] == "window_end"
    assert bytes(rec["headers"][0]["value"]).startswith(b"2024-01-01 00:00:08")
