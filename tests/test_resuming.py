"""Streaming jobs that stop, go on in the same folder with new input, and meet late records."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from wordtally.plans import streams
from wordtally.sources.topic import BUS_RECORD_SCHEMA

T0 = dt.datetime(2025, 3, 3)


def add_records(spark, base, records):
    """Append one file of made-up main-topic records, given as (offset, seconds, text); a text may be None."""
    rows = [(None, None if text is None else bytearray(text.encode()), "feed.main", 0, offset, T0 + dt.timedelta(seconds=s), 0) for offset, s, text in records]
    spark.createDataFrame(rows, BUS_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/topic_records.parquet")


def tables(spark, folder, sf):
    os.makedirs(folder)
    os.symlink(f"{sf}/kv_entries.parquet", f"{folder}/kv_entries.parquet")
    return folder


EARLY = [(i, 4 * i, "a b a") for i in range(20)]
LATER = [(20 + i, 80 + 4 * i, "a c " * 6) for i in range(60)]
# A copy of an earlier record, and one three hours behind the others.
LATE = [(3, 12, "a b a"), (80, -3 * 3600, "late a")]


@pytest.mark.parametrize("job", [
    streams.decode_topic_records, streams.stream_word_totals, streams.window_count_stream, streams.latest_count_hash,
    streams.window_count_to_topic, streams.busy_word_alerts, streams.quarantine_bad_records])
def test_a_stopped_job_goes_on(spark, scratch, sf, job):
    halves, whole = tables(spark, f"{scratch}/halves", sf), tables(spark, f"{scratch}/whole", sf)
    add_records(spark, halves, EARLY)
    job(spark, halves, run=f"{scratch}/run").collect()
    add_records(spark, halves, LATER)
    add_records(spark, whole, EARLY + LATER)
    found = job(spark, halves, run=f"{scratch}/run").collect()
    assert sorted(map(str, found)) == sorted(map(str, job(spark, whole).collect()))
    # Without new input nothing changes.
    assert sorted(map(str, job(spark, halves, run=f"{scratch}/run").collect())) == sorted(map(str, found))


def test_late_records_count_in_jobs_without_windows(spark, scratch, sf):
    base = tables(spark, f"{scratch}/late", sf)
    for records in (EARLY, LATER, LATE):
        add_records(spark, base, records)
        totals = {r["word"]: r["cnt"] for r in streams.stream_word_totals(spark, base, run=f"{scratch}/totals").collect()}
        lines = streams.decode_topic_records(spark, base, run=f"{scratch}/lines").count()
    assert totals == {"a": 40 + 360 + 1, "b": 20, "c": 360, "late": 1}
    assert lines == 81


def test_late_records_count_in_windows_of_arrival_time(spark, scratch, sf):
    base = tables(spark, f"{scratch}/arrival", sf)
    for records in (LATER, LATE):
        add_records(spark, base, records)
        counts = streams.processing_time_window_count(spark, base, run=f"{scratch}/windows")
    assert {r["word"]: r["n"] for r in counts.groupBy("word").agg(F.sum("cnt").alias("n")).collect()} == {"a": 360 + 2 + 1, "b": 1, "c": 360, "late": 1}


def test_alerts_are_written_before_they_are_printed(spark, scratch, monkeypatch):
    printed = []
    monkeypatch.setattr(streams, "print_rows", lambda rows: printed.append((rows.inputFiles(), rows.collect())))
    add_records(spark, scratch, LATER)
    add_records(spark, scratch, [(90, 4 * 3600, "later")])
    alerts = streams.busy_word_alerts(spark, scratch, run=f"{scratch}/run").collect()
    assert alerts and sorted(map(str, alerts)) == sorted(str(row) for _, rows in printed for row in rows)
    assert all(files for files, _ in printed)


def test_every_alert_is_printed(spark, capsys):
    streams.print_rows(spark.createDataFrame([(f"word{i}",) for i in range(50)], "word string"))
    assert capsys.readouterr().out.split() == [f"word{i}" for i in range(50)]
