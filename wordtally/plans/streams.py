"""Streaming jobs over stored tables replayed as streams.

Each job reads its table as a file stream, runs until the available input
is processed (``availableNow``), and returns what its sink wrote.  Windowed
jobs emit a window once the watermark passes it; when the replay ends, the
windows still open are final and are read from the checkpoint's state.
Checkpoints and output go to the folder ``run``, by default a new one under
the session's ``spark.checkpoint.dir``.  A job called again with the folder of
an earlier run takes only the input that arrived since and returns the result
over all of it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.formats import kafka_key, kafka_value
from wordtally.operators.counts import latest_per_key, union_all, window_counts, word_totals
from wordtally.operators.scan import running_sum
from wordtally.operators.sketches import check_counters, frequent_words, heavy_words, merge_frequent
from wordtally.operators.tokens import drop_empty_names, tokenize
from wordtally.plans.inputs import MAIN_TOPIC, THRESHOLD, TIMES
from wordtally.sinks.latest import LatestCounts, latest_in_hash, latest_in_keys, latest_in_table
from wordtally.sinks.text import pair_lines
from wordtally.sinks.topic import BusTopic, FolderTopic
from wordtally.sources.files import file_line_rows, files_stream
from wordtally.sources.socket import socket_lines_stream
from wordtally.sources.tables import read_table, table_stream_path as table_path
from wordtally.sources.topic import BUS_RECORD_SCHEMA, distinct_records, quarantine_records, record_lines, records_stream, valid_records
from wordtally.streaming.alerts import alerts_stream, finish_alerts
from wordtally.streaming.runner import run_available, run_batches, run_counting_dropped, run_folder
from wordtally.streaming.state import use_rocksdb
from wordtally.streaming.tables import Batches, BucketedTable
from wordtally.streaming.windows import open_windows

# Allowed lateness of records in jobs with time windows: a record may arrive up
# to this far behind the latest timestamp seen and still be counted.  Jobs
# without windows count every record, however late.
RECORD_LATENESS = "1 hour"


def _main_lines(spark: SparkSession, base: str, lateness: str | None = RECORD_LATENESS) -> DataFrame:
    """Lines of the main topic; without ``lateness`` the ids of all records are kept, on disk."""
    use_rocksdb(spark)
    records = records_stream(spark, table_path(base, "topic_records"))
    return record_lines(distinct_records(records, (MAIN_TOPIC,), lateness))


def _main_tokens(spark: SparkSession, base: str, lateness: str | None = RECORD_LATENESS) -> DataFrame:
    return tokenize(_main_lines(spark, base, lateness), ["partition", "offset", "timestamp"])


def _file_lines(spark: SparkSession, base: str) -> DataFrame:
    return file_line_rows(files_stream(spark, table_path(base, "text_files")), "modified_at")


def print_rows(rows: DataFrame) -> None:
    """Print every row, fetching one partition at a time."""
    for row in rows.toLocalIterator():
        print(*row, sep="\t")


def _read_batches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop("batch")


def decode_topic_records(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """The main topic's records once each, decoded to lines, through a stream."""
    run = run or run_folder(spark, "decode-records")
    run_available(_main_lines(spark, base, None), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def quarantine_bad_records(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Set aside records that cannot give a line; valid records pass on to their own folder.

    The side table keeps the raw value; the result lists the quarantined
    records without it.
    """
    run = run or run_folder(spark, "quarantine")
    use_rocksdb(spark)
    records = distinct_records(records_stream(spark, table_path(base, "topic_records")), columns=BUS_RECORD_SCHEMA.names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        quarantine_records(batch, with_value=True).write.mode("overwrite").parquet(f"{run}/quarantine/batch={batch_id}")
        valid_records(batch).write.mode("overwrite").parquet(f"{run}/valid/batch={batch_id}")
        batch.unpersist()

    run_batches(records, handle, f"{run}/checkpoint", "append")
    return _read_batches(spark, f"{run}/quarantine").drop("value")


def text_stream_once(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """The inbox files present at start, streamed once as numbered lines."""
    run = run or run_folder(spark, "inbox-once")
    lines = _file_lines(spark, base).select("file_id", "line_no", "line")
    run_available(lines, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def socket_line_stream(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Received lines as a stream of timed lines, unchanged."""
    run = run or run_folder(spark, "socket-lines")
    run_available(socket_lines_stream(spark, table_path(base, "socket_lines")), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def console_sink(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Print the running token totals of the main topic to the console; return the totals."""
    run = run or run_folder(spark, "console")
    totals = word_totals(_main_tokens(spark, base, None))
    query = (
        totals.writeStream.format("console")
        .outputMode("update")
        .option("truncate", False)
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return word_totals(tokenize(record_lines(distinct_records(read_table(spark, base, "topic_records"), (MAIN_TOPIC,)))))


def file_running_count(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Per token of the inbox files, the count of its word so far, as a stream.

    Each batch numbers its tokens from the totals of earlier batches on. The
    totals come first in their word's order, and a very common word is
    numbered in many blocks at once.
    """
    run = run or run_folder(spark, "file-running-count")
    out = Batches(spark, f"{run}/out", "word string, cnt long")
    totals = BucketedTable(spark, f"{run}/totals", ["word"], spark.createDataFrame([], "word string, cnt long"))
    place = ["file_id", "line_no", "pos"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        tokens = batch.withColumn("n", F.lit(1).cast("long")).persist()
        words = word_totals(tokens).persist()
        before = totals.read(words).join(words.select("word"), "word", "left_semi").withColumnRenamed("cnt", "n")
        counted = running_sum(tokens.unionByName(before, allowMissingColumns=True), ["word"], place, "n", "cnt")
        out.write(counted.where("pos IS NOT NULL").select("word", "cnt"), batch_id)
        add = lambda part: part.unionByName(words).groupBy("word").agg(F.sum("cnt").alias("cnt"))
        totals.update(words, add, batch_id + 1)
        tokens.unpersist()
        words.unpersist()

    run_batches(tokenize(_file_lines(spark, base), ["file_id", "line_no"]), handle, f"{run}/checkpoint", "append")
    return out.read()


def _windows_to_end(stream_counts: DataFrame, run: str, keys=("word",)) -> DataFrame:
    """Run a windowed count to the end of its input: emitted windows plus those still open.

    The number of rows that came too late is kept with the run, see :func:`dropped_rows`.
    """
    spark = stream_counts.sparkSession
    run_counting_dropped(stream_counts, f"{run}/out", f"{run}/checkpoint", f"{run}/dropped")
    emitted = spark.read.parquet(f"{run}/out")
    return emitted.unionByName(open_windows(spark, f"{run}/checkpoint", keys))


def dropped_rows(spark: SparkSession, run: str) -> int:
    """Rows that a windowed count with the folder ``run`` has dropped as too late, over all its runs."""
    return spark.read.parquet(f"{run}/dropped").agg(F.sum("dropped")).first()[0]


def socket_window_count(spark: SparkSession, base: str, lateness: str = "1 minute", run: str | None = None) -> DataFrame:
    """Tokens received over TCP per 15-second window, each window emitted once closed."""
    run = run or run_folder(spark, "socket-windows")
    tokens = tokenize(socket_lines_stream(spark, table_path(base, "socket_lines")), ["received_at"])
    counts = window_counts(tokens, "received_at", "15 seconds", watermark=lateness)
    return _windows_to_end(counts, run)


def window_count_stream(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Main-topic tokens per 30-second window, each window emitted once when final."""
    run = run or run_folder(spark, "topic-windows")
    counts = window_counts(_main_tokens(spark, base), "timestamp", "30 seconds")
    return _windows_to_end(counts, run)


def heavy_hitter_stream(
    spark: SparkSession, base: str, run: str | None = None, size: str = "10 minutes", share: float = 0.01, slack: float = 0.5,
    counters: int = 1000,
) -> DataFrame:
    """Words with at least ``share`` of a window's main-topic tokens, found on a stream with bounded memory.

    Each batch is summed up as at most ``counters`` frequent words per window,
    which are merged into those of earlier batches. A window is reported and
    leaves the state once no record can reach it any more; windows still open
    at the end are part of the result. The bounds of ``heavy_hitters`` hold
    with half the slack, as summaries lose a little twice.
    """
    check_counters(counters, share, slack / 2)
    run = run or run_folder(spark, "heavy-hitters")
    schema = "window_start timestamp, word string, est long"
    state = BucketedTable(spark, f"{run}/state", ["window_start"], spark.createDataFrame([], schema))
    out = Batches(spark, f"{run}/out", "window_start timestamp, window_end timestamp, word string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        held = state.read().unionByName(frequent_words(batch, "timestamp", size, counters))
        merged = merge_frequent(held, counters).persist()
        newest = F.lit(merged.agg(F.max("window_start")).first()[0])
        closed = F.col("window_start") + F.expr(f"INTERVAL {size}") + F.expr(f"INTERVAL {RECORD_LATENESS}") <= newest
        out.write(heavy_words(merged.where(closed), size, share, slack), batch_id)
        state.update(merged, lambda part: merged.where(~closed), batch_id + 1)
        merged.unpersist()

    run_batches(_main_tokens(spark, base), handle, f"{run}/checkpoint", "append")
    return _kept(out.read().unionByName(heavy_words(state.read(), size, share, slack)), run)


def stream_word_totals(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Running token totals of the main topic; each batch writes the totals it changed."""
    run = run or run_folder(spark, "word-totals")
    totals = word_totals(_main_tokens(spark, base, None))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/updates/batch={batch_id}")

    run_batches(totals, handle, f"{run}/checkpoint", "update")
    updates = spark.read.parquet(f"{run}/updates")
    return updates.groupBy("word").agg(F.max_by("cnt", "batch").alias("cnt"))


def union_window_count(spark: SparkSession, base: str, lateness: str = RECORD_LATENESS, run: str | None = None) -> DataFrame:
    """5-second counts over the main topic taken twice plus the inbox file lines.

    Each closed window's counts are also written as ``(word,cnt)`` lines.
    """
    run = run or run_folder(spark, "union-windows")
    main = _main_lines(spark, base, lateness).select(F.col("timestamp").alias("ts"), "line")
    inbox = _file_lines(spark, base).withWatermark("modified_at", lateness).select(
        F.col("modified_at").alias("ts"), "line"
    )
    tokens = tokenize(union_all(main, main, inbox), ["ts"], position=False)
    counts = window_counts(tokens, "ts", "5 seconds")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{run}/windows/batch={batch_id}")
        pair_lines(batch).write.mode("overwrite").option("lineSep", "\n").text(f"{run}/text/batch={batch_id}")
        batch.unpersist()

    run_batches(counts, handle, f"{run}/checkpoint", "append")
    final = open_windows(spark, f"{run}/checkpoint")
    pair_lines(final).write.mode("overwrite").option("lineSep", "\n").text(f"{run}/text/batch=final")
    return _read_batches(spark, f"{run}/windows").unionByName(final)


def _kept(result: DataFrame, run: str) -> DataFrame:
    """A result written to its own folder, as later runs change what it was made from."""
    folder = f"{run}/result-{uuid.uuid4().hex}"
    result.write.parquet(folder)
    return result.sparkSession.read.parquet(folder)


def _latest(windows: DataFrame) -> DataFrame:
    return drop_empty_names(latest_per_key(windows))


def _latest_into(spark: SparkSession, base: str, store: LatestCounts, run: str) -> DataFrame:
    """Merge each batch of closed 8-second windows into ``store``; return the store.

    Windows still open at the end go into the result only, so that a later
    run can go on counting them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = _latest(batch).persist()
        store.write(latest, batch_id)
        latest.unpersist()

    counts = window_counts(_main_tokens(spark, base), "timestamp", "8 seconds")
    run_batches(counts, handle, f"{run}/checkpoint", "append")
    # The merge looks at these counts again and again, so the state is read once and they are kept on disk meanwhile.
    latest = _latest(open_windows(spark, f"{run}/checkpoint")).persist(StorageLevel.DISK_ONLY)
    result = _kept(store.read_with(latest), run)
    latest.unpersist()
    return result


def latest_count_hash(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """The store after keeping each word's latest 8-second count in hash ``wordcount``."""
    run = run or run_folder(spark, "latest-hash")
    return _latest_into(spark, base, latest_in_hash(spark, f"{run}/store", read_table(spark, base, "kv_entries")), run)


def latest_count_kv_ttl(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """The store after keeping each word's latest count as ``cnt:<word>`` expiring in an hour."""
    run = run or run_folder(spark, "latest-keys")
    return _latest_into(spark, base, latest_in_keys(spark, f"{run}/store", read_table(spark, base, "kv_entries")), run)


def latest_count_store_upsert(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """The result table after merging each word's latest 8-second count by name."""
    run = run or run_folder(spark, "latest-store")
    return _latest_into(spark, base, latest_in_table(spark, f"{run}/store", read_table(spark, base, "word_store")), run)


def _count_records(counts: DataFrame) -> DataFrame:
    return counts.select(kafka_key(F.col("word")).alias("key"), kafka_value(F.col("word"), F.col("cnt")).alias("value"), "window_end")


def window_count_to_topic(
    spark: SparkSession, base: str, run: str | None = None, topic: FolderTopic | BusTopic | None = None
) -> DataFrame:
    """Publish each 8-second word count as a keyed record with its window end; return what was published.

    ``topic`` is the sink, by default the folder ``word-counts`` of the run.
    Windows still open at the end are part of the result and are published
    by a later run, once they are final.
    """
    run = run or run_folder(spark, "window-records")
    topic = topic or FolderTopic(spark, f"{run}/word-counts")
    counts = window_counts(_main_tokens(spark, base), "timestamp", "8 seconds")
    run_batches(counts, lambda batch, batch_id: topic.write(_count_records(batch), batch_id), f"{run}/checkpoint", "append")
    return _kept(topic.read().unionByName(_count_records(open_windows(spark, f"{run}/checkpoint"))), run)


def window_count_fanout(
    spark: SparkSession, base: str, run: str | None = None, topic: FolderTopic | BusTopic | None = None
) -> DataFrame:
    """Feed 8-second word counts to the output topic, the store's hash and the result table from one stream.

    The topic is read and counted once. Each batch of closed windows is shown
    on the console (its first rows) and then written to the three sinks. A
    batch that was stopped between two sinks is written again when the job
    goes on, and each sink takes it once.

    Returns what the sinks hold for every non-empty word seen: word, published
    (its records), total (the sum of their counts), hash_value, stored_cnt and
    update_time. Windows still open at the end are part of the result and
    reach the sinks in a later run.
    """
    run = run or run_folder(spark, "fanout")
    topic = topic or FolderTopic(spark, f"{run}/word-counts")
    in_hash = latest_in_hash(spark, f"{run}/hash", read_table(spark, base, "kv_entries"))
    in_table = latest_in_table(spark, f"{run}/table", read_table(spark, base, "word_store"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.show(truncate=False)
        topic.write(_count_records(batch), batch_id)
        latest = _latest(batch).persist(StorageLevel.DISK_ONLY)
        in_hash.write(latest, batch_id)
        in_table.write(latest, batch_id)
        latest.unpersist()
        batch.unpersist()

    counts = window_counts(_main_tokens(spark, base), "timestamp", "8 seconds")
    run_batches(counts, handle, f"{run}/checkpoint", "append")

    # Each of the results below looks at these rows again, so the state is read once and kept on disk meanwhile.
    still_open = open_windows(spark, f"{run}/checkpoint").persist(StorageLevel.DISK_ONLY)
    latest = _latest(still_open).persist(StorageLevel.DISK_ONLY)
    count = F.regexp_extract(F.decode("value", "UTF-8"), r" value:(\d+)$", 1).cast("long")
    published = topic.read().unionByName(_count_records(still_open)).groupBy(F.decode("key", "UTF-8").alias("word")).agg(
        F.count("*").alias("published"), F.sum(count).alias("total"))
    fields = in_hash.read_with(latest).where("key = 'wordcount'").select(F.col("field").alias("word"), F.col("value").alias("hash_value"))
    # Rows that share a name hold the same count once the word has been seen.
    stored = in_table.read_with(latest).groupBy(F.col("name").alias("word")).agg(
        F.max_by("cnt", "update_time").alias("stored_cnt"), F.max("update_time").alias("update_time"))
    result = _kept(published.where("word <> ''").join(fields, "word", "left").join(stored, "word", "left"), run)
    latest.unpersist()
    still_open.unpersist()
    return result


def busy_word_alerts(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Alerts on words whose 30-second count exceeded 10 a third time since their last alert."""
    use_rocksdb(spark)
    run = run or run_folder(spark, "busy-words")
    counts = window_counts(_main_tokens(spark, base), "timestamp", "30 seconds")
    alerts = alerts_stream(counts, THRESHOLD, TIMES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Printing fetches one partition at a time, so all of them are worked out and written first.
        folder = f"{run}/alerts/batch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        print_rows(spark.read.schema(batch.schema).parquet(folder))

    run_batches(alerts, handle, f"{run}/checkpoint", "append")
    last = _kept(finish_alerts(spark, f"{run}/checkpoint", THRESHOLD, TIMES), run)
    print_rows(last)
    return _read_batches(spark, f"{run}/alerts").unionByName(last)


def late_row_drop(
    spark: SparkSession, path: str, lateness: str = "1 minute", size: str = "5 seconds", files_per_batch: int = 1
) -> DataFrame:
    """Window counts of stored records replayed file by file, dropping rows behind the watermark.

    ``path`` holds bus records in several files; each micro-batch takes the next
    ``files_per_batch``, so the watermark moves between batches and rows arriving more than
    ``lateness`` behind the latest timestamp are dropped (and counted in the
    query progress as ``numRowsDroppedByWatermark``).
    """
    use_rocksdb(spark)
    run = run_folder(spark, "late-drop")
    records = records_stream(spark, path, max_files_per_trigger=files_per_batch)
    lines = record_lines(distinct_records(records, (MAIN_TOPIC,), lateness))
    counts = window_counts(tokenize(lines, ["timestamp"], position=False), "timestamp", size)
    return _windows_to_end(counts, run)


def processing_time_window_count(spark: SparkSession, base: str, size_ms: int = 2000, run: str | None = None) -> DataFrame:
    """Main-topic word counts per window of arrival time, fired by timers while the stream idles."""
    from wordtally.streaming.proctime import run_until_fired

    use_rocksdb(spark)
    run = run or run_folder(spark, "arrival-windows")
    tokens = tokenize(_main_lines(spark, base, None), position=False)
    run_until_fired(tokens, f"{run}/out", f"{run}/checkpoint", size_ms)
    return spark.read.parquet(f"{run}/out")
