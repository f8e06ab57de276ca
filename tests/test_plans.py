"""Physical plans: no Python in the hot path, no shuffle where none is needed."""

import re

from pyspark.sql import functions as F

from cardaudit.jobs import month_partitioned_store
from cardaudit.operators import analytics as A
from cardaudit.operators import quality as Q
from cardaudit.sources import tables as TB


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_and_clean_rows_do_not_shuffle(spark, data_root):
    batch = TB.read_table(spark, f"{data_root}/sf0.001", "txn_landing")
    for df in (Q.issue_ledger(batch, "2025-07-01 06:00:00"), Q.clean_rows(batch)):
        p = plan(df)
        assert "Exchange" not in p
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_reports_prune_columns_and_aggregate_partially(spark, data_root):
    df = A.fraud_by_category(TB.history(spark, f"{data_root}/sf0.001"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in p or "PartialMerge" in p or "partial" in p.lower()
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<category:string,amt:decimal(10,2),is_fraud:int>" in scan


def test_top_k_does_not_sort_everything(spark, data_root):
    df = A.fraud_top_states(TB.history(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_month_range_read_prunes_partitions(spark, data_root):
    df = month_partitioned_store(spark, f"{data_root}/sf0.001")
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_month" in scan
    assert re.search(r"txn_month#\d+ <= 2024-05-01", scan) and re.search(r"txn_month#\d+ >= 2024-03-01", scan)
    read = {r[0].split("txn_month=")[1].split("/")[0]
            for r in df.select(F.input_file_name()).distinct().collect()}
    assert read == {"2024-03-01", "2024-04-01", "2024-05-01"}


def test_many_identical_rows_are_spread_and_ranked_once(spark):
    from .rows import raw_batch

    ranked = Q.with_copy_rank(raw_batch(spark, [{}] * 300 + [{"trans_num": "other"}]))
    rows = ranked.collect()
    assert sorted(r.row_idx for r in rows if r._copy_rank == 1) == [0, 300]
    assert len(rows) == 301 and {r._copy_rank for r in rows} == {1, 2}
    assert "_salt" in plan(ranked)


def test_rows_without_a_time_are_spread_over_files(spark, work_dir):
    from cardaudit.schema import STORED_SCHEMA
    from cardaudit.sources.month_store import write_month_partitioned

    empty = spark.range(4000).select("id", *(F.lit(None).cast(f.dataType).alias(f.name) for f in STORED_SCHEMA.fields[1:]))
    # Small partitions would be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_month_partitioned(empty.withColumnRenamed("id", "index"), f"{work_dir}/store")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    per_file = [r["count"] for r in spark.read.parquet(f"{work_dir}/store").groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 4000 and len(per_file) > 1 and max(per_file) < 2000
