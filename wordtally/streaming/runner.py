"""Running streaming queries over the available input, with checkpoints in a shared folder."""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryListener


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output: the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return f"{work_root(spark)}/wordtally/{name}-{uuid.uuid4().hex}"


class _Dropped(StreamingQueryListener):
    """Adds up the rows that one query drops for being behind its watermark."""

    def __init__(self) -> None:
        self.rows: dict[str, int] = {}
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run = str(event.progress.runId)
        self.rows[run] = self.rows.get(run, 0) + sum(o.numRowsDroppedByWatermark for o in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def run_counting_dropped(stream: DataFrame, out: str, checkpoint: str, dropped: str) -> None:
    """As :func:`run_available`; also keep the number of rows dropped as too late in a table at ``dropped``."""
    spark = stream.sparkSession
    listener = _Dropped()
    spark.streams.addListener(listener)
    try:
        run = run_available(stream, out, checkpoint)
        # Progress is reported with a delay, and in order.
        listener.ended[run].wait(60)
    finally:
        spark.streams.removeListener(listener)
    spark.createDataFrame([(listener.rows.get(run, 0),)], "dropped long").coalesce(1).write.mode("append").parquet(dropped)


def run_available(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    output_mode: str = "append",
    fmt: str = "parquet",
    timeout: float | None = None,
) -> str:
    """Process all input available now into files at ``out`` and stop.

    Progress lives in ``checkpoint``: a rerun with the same checkpoint takes
    only input that arrived since, and a query stopped half-way resumes
    without repeating or losing output.  Returns the id of this run.
    """
    query = (
        stream.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return str(query.runId)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    timeout: float | None = None,
):
    """Process all input available now, handing each micro-batch to ``handle(df, batch_id)``.

    ``handle`` must be idempotent per batch id: after a failure Spark replays
    the last batch with the same id.  Returns the finished query.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query
