"""Jobs that write to stores and topics: what they leave behind, stopped and run again."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import assert_same_bag
from tests.test_resuming import EARLY, LATER, T0, add_records
from wordtally.plans import streams
from wordtally.sinks.topic import FolderTopic


def tables(spark, folder, sf):
    os.makedirs(folder)
    for name in ("kv_entries", "word_store"):
        os.symlink(f"{sf}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted(map(str, df.collect()))


def expected(batches):
    """What the sinks hold for each word, from made-up records (offset, seconds, text)."""
    windows = defaultdict(Counter)
    for _, seconds, text in sorted(set(batches)):
        windows[seconds // 8 * 8 + 8].update(text.split())
    held = {}
    for end in sorted(windows):
        for word, n in windows[end].items():
            published, total = held.get(word, (0, 0, 0, 0))[:2]
            held[word] = published + 1, total + n, n, end
    return held


def found(df):
    return {r["word"]: (r["published"], r["total"], r["stored_cnt"], (r["update_time"] - T0).total_seconds())
            for r in df.collect() if int(r["hash_value"]) == r["stored_cnt"]}


class StopsOnce(FolderTopic):
    """A topic that fails after it has taken a batch, so that the batch never reaches the stores."""

    armed = False

    def write(self, records, batch):
        super().write(records, batch)
        if self.armed and not records.isEmpty():
            self.armed = False
            raise RuntimeError("stopped between two sinks")


def test_the_fanout_goes_on_after_a_stop_between_two_sinks(spark, sf, scratch):
    base, run = tables(spark, f"{scratch}/tables", sf), f"{scratch}/run"
    topic = StopsOnce(spark, f"{scratch}/topic")
    late_hour = [(200 + i, 4000 + 8 * i, "a d") for i in range(5)]
    add_records(spark, base, EARLY)
    assert found(streams.window_count_fanout(spark, base, run, topic)) == expected(EARLY)
    add_records(spark, base, LATER + late_hour)
    topic.armed = True
    with pytest.raises(StreamingQueryException, match="stopped between two sinks"):
        streams.window_count_fanout(spark, base, run, topic)
    everything = expected(EARLY + LATER + late_hour)
    assert found(streams.window_count_fanout(spark, base, run, topic)) == everything
    assert found(streams.window_count_fanout(spark, base, run, topic)) == everything


def counted(spark, monkeypatch, name):
    """Count the rows that the step ``name`` of the jobs works out, each time it does."""
    worked_out, step = spark.sparkContext.accumulator(0), getattr(streams, name)

    def count(word):
        worked_out.add(1)
        return word

    seen = F.udf(count, "string").asNondeterministic()
    monkeypatch.setattr(streams, name, lambda *args: step(*args).withColumn("word", seen("word")))
    return worked_out


# Made-up records: a copy, an empty line, a line of spaces and a deletion marker among others; the last closes the windows of the first.
ODD = EARLY + [EARLY[3], (30, 5, ""), (31, 6, "  "), (32, 7, None), (33, 9, " a"), (34, 9000, "a z"), (35, 9008, "")]


def test_the_fanout_works_out_each_count_once(spark, sf, scratch, monkeypatch):
    base = tables(spark, f"{scratch}/tables", sf)
    add_records(spark, base, ODD)
    still_open, latest = (counted(spark, monkeypatch, name) for name in ("open_windows", "_latest"))
    result = found(streams.window_count_fanout(spark, base, f"{scratch}/run"))
    assert result == expected((*r[:2], r[2] or "") for r in ODD)
    assert still_open.value == 3  # a, z and the empty word
    assert latest.value == 2 + 2  # a and b when their windows close, a and z at the end


def test_the_result_table_takes_each_open_window_once(spark, scratch, monkeypatch):
    base = f"{scratch}/tables"
    add_records(spark, base, ODD)
    at = T0 - dt.timedelta(days=1)
    held = [(1, "a", 7, at), (2, "a", 8, at), (3, "other", 9, at), (4, "", 5, at), (5, "z", 6, T0 + dt.timedelta(days=1))]
    spark.createDataFrame(held, "id long, name string, cnt long, update_time timestamp").write.parquet(f"{base}/word_store.parquet")
    still_open = counted(spark, monkeypatch, "open_windows")
    result = streams.latest_count_store_upsert(spark, base, run=f"{scratch}/run")
    latest = {word: (n, T0 + dt.timedelta(seconds=end)) for word, (_, _, n, end) in expected((*r[:2], r[2] or "") for r in ODD).items()}
    assert sorted(map(tuple, result.collect())) == [(1, "a", *latest["a"]), (2, "a", *latest["a"]), *held[2:], (6, "b", *latest["b"])]
    assert still_open.value == 3  # a, z and the empty word


def test_ids_of_the_result_table_last(spark, sf, scratch):
    base, run = tables(spark, f"{scratch}/tables", sf), f"{scratch}/run"
    known = {}
    for n, text in enumerate(["new1 new2", "new3 new1", "new0 new4 new2"]):
        add_records(spark, base, [(n, n * 3600, text)])
        result = streams.latest_count_store_upsert(spark, base, run=run).collect()
        ids = {r["id"]: r["name"] for r in result}
        assert len(ids) == len(result) and known.items() <= ids.items()
        known = ids
    assert {"new0", "new1", "new2", "new3", "new4"} <= set(known.values())


def test_published_records_equal_the_counts(spark, sf, scratch):
    base = tables(spark, f"{scratch}/tables", sf)
    add_records(spark, base, EARLY)
    topic = FolderTopic(spark, f"{scratch}/topic")
    result = streams.window_count_to_topic(spark, base, f"{scratch}/run", topic)
    values = [(bytes(r["key"]), bytes(r["value"])) for r in result.collect()]
    assert_same_bag(values, [(b"a", b" name:a value:4"), (b"b", b" name:b value:2")] * 10)
    assert topic.read().count() == 0  # all windows are still open
    add_records(spark, base, [(99, 9000, "z")])
    streams.window_count_to_topic(spark, base, f"{scratch}/run", topic)
    assert topic.read().count() == 20
