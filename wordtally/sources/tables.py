"""Reading the stored tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base``.

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.parquet(table_path(base, name))


def table_stream_path(base: str, name: str) -> str:
    """Path for replaying table ``name`` as a file stream.

    A file stream takes a folder or a glob; the one-character class makes the
    location a glob, so it works whether the table is one file or a folder.
    """
    path = table_path(base, name)
    return f"{path[:-1]}[{path[-1]}]"
