"""Withdrawing delivered files, compared with never loading them."""

import pytest
from pyspark.sql import functions as F

from cardaudit import jobs
from cardaudit.jobs_sql import EXPECTED_SQL
from cardaudit.operators.conform import default_field_spec
from cardaudit.plans.withdraw import TRACED_SCHEMA, withdraw_files

from .compare import duck, same_rows

SPEC = default_field_spec()
RUN_TS = "2025-07-01 06:00:00"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_load_without_the_files(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = jobs.withdraw_delivery(spark, tables)
    con = duck(tables)
    con.execute(f"CREATE OR REPLACE VIEW txn_landing AS SELECT * FROM read_parquet('{tables}/txn_landing.parquet') WHERE src_file NOT LIKE 'tx_2025_03_%'")
    want = con.execute(f"SELECT * EXCLUDE (index) FROM ({EXPECTED_SQL['audit_and_load']})").fetchall()
    ok, why = same_rows(got.drop("index").collect(), want)
    assert ok, why
    least = spark.read.parquet(f"{tables}/txn_history.parquet").agg(F.max("index")).first()[0]
    assert got.select("index").distinct().count() == got.count() and got.agg(F.min("index")).first()[0] > least
