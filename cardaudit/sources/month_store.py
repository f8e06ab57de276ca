"""Fact table stored partitioned by transaction month.

Rows are written under ``txn_month=<first day of month>`` folders (null
times in the default partition) and sorted by time inside each file, so a
time-range read prunes whole months through the partition filter and skips
row groups inside the months it reads through the time filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import calendar as K

MONTH_COL = "txn_month"


def write_month_partitioned(df: DataFrame, path: str, ts: str = K.TIME) -> None:
    """Write ``df`` partitioned by month, files sorted by time.

    Range partitioning on (month, time) splits every month over many tasks
    of similar size (a month is never funnelled into one task), and each
    task's file covers a narrow time range, so row-group statistics skip
    well on time predicates.  A hash of the row splits the many rows that
    share a time or have none.
    """
    _by_month(df.withColumn(MONTH_COL, K.month_start(ts)), ts).mode("errorifexists").parquet(path)


def _by_month(rows: DataFrame, ts: str) -> DataFrameWriter:
    columns = [c for c in rows.columns if c != MONTH_COL]
    spread = rows.repartitionByRange(MONTH_COL, ts, F.xxhash64(*columns)).sortWithinPartitions(MONTH_COL, ts)
    return spread.write.partitionBy(MONTH_COL)


def rewrite_months(spark: SparkSession, path: str, schema: T.StructType, needs: Column, changes: dict[str, Column],
                   ts: str = K.TIME) -> list:
    """Apply ``changes`` to the months that have a row which ``needs`` them; other months are not read again or written.

    Returns the months.  New files are written aside first, so a failed run
    keeps the old ones; they replace the old files of their months at the end.
    """
    rows = spark.read.schema(T.StructType(schema.fields + [T.StructField(MONTH_COL, T.DateType())])).parquet(path)
    months = [r[0] for r in rows.where(needs).select(MONTH_COL).distinct().collect()]
    if months:
        touched = F.col(MONTH_COL).isin([m for m in months if m]) | (F.col(MONTH_COL).isNull() if None in months else F.lit(False))
        changed = _by_month(rows.where(touched).withColumns(changes), ts)
        changed.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return months


def read_time_range(spark: SparkSession, path: str, schema: T.StructType, start: str, end: str,
                    ts: str = K.TIME) -> DataFrame:
    """Rows with ``start <= ts < end`` (zone-less), reading only the months involved.

    The month predicate on the partition column prunes folders; the time
    predicate is pushed into the Parquet scan.
    """
    full = T.StructType(schema.fields + [T.StructField(MONTH_COL, T.DateType())])
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    month_lo = F.trunc(F.to_date(lo), "month")
    # The month of the last instant before ``end`` (``end`` itself is excluded).
    month_hi = F.trunc(F.to_date(hi - F.expr("INTERVAL 1 MICROSECOND")), "month")
    df = spark.read.schema(full).parquet(path)
    return df.where(
        (F.col(MONTH_COL) >= month_lo) & (F.col(MONTH_COL) <= month_hi)
        & (F.col(ts) >= lo) & (F.col(ts) < hi)
    )
