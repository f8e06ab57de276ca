"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cardaudit.sources.paths import remove_staged
from cardaudit.sources.workspace import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later passes then read fixed rows instead of computing them again, and a
    lost executor costs no more than the tasks that it was running.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As :func:`staged`, for rows that nothing needs after the block: they are deleted at its end."""
    path = new_run_dir(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove_staged(df.sparkSession, path)
