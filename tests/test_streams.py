"""Streaming behaviour: resuming from checkpoints, watermarks, state across micro-batches."""

import datetime as dt
import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.test_resuming import T0 as T1, add_records
from wordtally.operators.counts import window_counts
from wordtally.operators.tokens import tokenize
from wordtally.plans import streams
from wordtally.streaming.proctime import count_in_task
from wordtally.streaming.tables import BucketedTable

T0 = dt.datetime(2024, 1, 1)


def add_file(spark, base, file_id, content):
    row = [(file_id, f"/inbox/{file_id}", T0, content)]
    spark.createDataFrame(row, "file_id long, path string, modified_at timestamp, content string").write.mode("append").parquet(f"{base}/text_files.parquet")


def test_running_count_across_batches_and_restart(spark, scratch):
    count = lambda: sorted((r["word"], r["cnt"]) for r in streams.file_running_count(spark, scratch, run=f"{scratch}/run").collect())
    add_file(spark, scratch, 1, "a b a\n" + "hot " * 5000)
    first = count()
    assert first == sorted([("a", 1), ("a", 2), ("b", 1)] + [("hot", n) for n in range(1, 5001)])
    add_file(spark, scratch, 2, "a\nb c hot")
    assert count() == count() == sorted(first + [("a", 3), ("b", 2), ("c", 1), ("hot", 5001)])


def test_late_rows_are_counted(spark, scratch):
    count = lambda: streams.window_count_stream(spark, f"{scratch}/t", run=f"{scratch}/run").collect()
    for records in ([(0, 0, "a")], [(1, 9000, "b")], [(2, 10, "late"), (3, 9001, "b")]):
        add_records(spark, f"{scratch}/t", records)
        counts = count()
    assert sorted((r["word"], r["cnt"]) for r in counts) == [("a", 1), ("b", 2)]
    assert streams.dropped_rows(spark, f"{scratch}/run") == 1


def test_words_are_counted_within_a_task():
    words = [f"w{n % 7}" for n in range(100)]
    batches = [pa.record_batch({"word": words[i : i + 9], "cnt": [1] * len(words[i : i + 9])}) for i in range(0, 100, 9)]
    for held_rows, most in ((1000, 7), (20, 7), (10, 100)):
        rows = [row for batch in count_in_task(batches, held_rows) for row in batch.to_pylist()]
        totals = Counter()
        for row in rows:
            totals[row["word"]] += row["cnt"]
        assert totals == Counter(words) and len(rows) <= most


def test_heavy_hitters_over_several_batches(spark, scratch):
    rng = random.Random(2)
    records, shares = [], {}
    for n in range(240):  # a record a minute over four hours, with made-up words of known shares
        words = [f"top{n // 10}"] * 3 + ["steady"] * 2 + [f"rare{rng.randrange(10**6)}" for _ in range(95)]
        records.append((n, 60 * n, " ".join(words)))
        shares.setdefault(n // 10, Counter()).update(words)
    for part in range(4):
        add_records(spark, f"{scratch}/t", records[60 * part : 60 * part + 60])
        found = streams.heavy_hitter_stream(spark, f"{scratch}/t", run=f"{scratch}/run").collect()
    words = {(int((r["window_start"] - T1).total_seconds()) // 600, r["word"]) for r in found}
    assert len(found) == len(words) and words == {(w, word) for w in shares for word in (f"top{w}", "steady")}
    held = BucketedTable(spark, f"{scratch}/run/state", ["window_start"], spark.createDataFrame([], "window_start timestamp, word string, est long")).read()
    per_window = {r["window_start"]: r["count"] for r in held.groupBy("window_start").count().collect()}
    assert len(per_window) < 10 and max(per_window.values()) <= 1001
