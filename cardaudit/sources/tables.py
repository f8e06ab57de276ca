"""Readers of the stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``; scans prune and push down."""
    return spark.read.parquet(table_path(tables_dir, name))


def small_table(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A report of a few rows as a DataFrame that needs no Python workers to be read."""
    schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)
    columns = zip(*rows) if rows else [()] * len(arrow)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow), schema)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than cores over all cores.

    Raw rows go through text parsing on every field, so a file stored as a
    single row group would otherwise be parsed by one task.  Large inputs
    already have many splits and pass through unchanged, without a shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) leave the scan as it is.
        return df
    return df.repartition(target) if splits < target else df


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw monthly transaction rows, every field as text."""
    return spread(read_table(spark, tables_dir, "txn_landing"))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored, typed fact table."""
    return read_table(spark, tables_dir, "txn_history")


def issue_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue ledgers appended by earlier audit runs."""
    return read_table(spark, tables_dir, "dq_issue_log")


def field_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored column spec of the fact table."""
    return read_table(spark, tables_dir, "field_spec")
