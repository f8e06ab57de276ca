"""Table creation under limits, flag backfill, stored summary, monthly report, alerts."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardaudit import jobs
from cardaudit.operators.conform import default_field_spec
from cardaudit.plans import maintain
from cardaudit.plans.summary import summarise
from cardaudit.schema import STORED_SCHEMA
from cardaudit.sources.month_store import write_month_partitioned

from .compare import same_rows

SPEC = default_field_spec()


def stored(spark, rows):
    """Stored rows from a few named values, made up for the test."""
    return spark.createDataFrame([tuple(r.get(c) for c in STORED_SCHEMA.names) for r in rows], STORED_SCHEMA)


def test_backfill_rewrites_only_months_that_lack_flags(spark, work_dir):
    path = f"{work_dir}/fact"
    rows = [(Decimal("1000.01"), None, 10), (Decimal("1000.00"), None, 10), (None, None, None), (Decimal("5.00"), 1, 10), (Decimal("5.00"), 1, 3)]
    write_month_partitioned(stored(spark, [
        {"index": i, "trans_num": str(i), "amt": a, "high_value_risk": f, "trans_date_trans_time": m and dt.datetime(2024, m, 5)}
        for i, (a, f, m) in enumerate(rows)]), path)
    files = lambda month: {f.name for f in Path(path, f"txn_month={month}").iterdir() if f.suffix == ".parquet"}
    march, october = files("2024-03-01"), files("2024-10-01")
    assert set(maintain.backfill_risk_flag(spark, path)) == {dt.date(2024, 10, 1), None}
    assert [r.high_value_risk for r in spark.read.parquet(path).orderBy("index").collect()] == [1, 0, 0, 1, 1]
    assert files("2024-03-01") == march and files("2024-10-01").isdisjoint(october)
    october = files("2024-10-01")
    assert maintain.backfill_risk_flag(spark, path) == [] and files("2024-10-01") == october


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summary_and_report_equal_those_of_the_whole_table(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    new = jobs.audit_and_load(spark, tables)
    whole = new.union(spark.read.parquet(f"{tables}/txn_history.parquet").select(new.columns))
    for job, keys in ((jobs.dashboard_refresh, 4), (jobs.summary_by_merchant, 3)):
        updated = job(spark, tables)
        ok, why = same_rows(updated.collect(), summarise(whole, tuple(updated.columns[:keys])).select(updated.columns).collect())
        assert ok, why
    report = jobs.monthly_run(spark, tables).collect()
    for section, group in (("category", F.col("category")), ("hour", F.hour("trans_date_trans_time"))):
        fraud = F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("amt"))), F.lit(0))
        top = whole.groupBy(group.alias("g")).agg(fraud.alias("loss")).orderBy(F.desc("loss"), "g").limit(3).collect()
        assert [(r.rank, r.label, r.loss) for r in report if r.section == section] == [
            (k, None if t.g is None else str(t.g), t.loss) for k, t in enumerate(top, 1)]
