"""Loads: idempotent appends, safe refresh, conversions and reconciliation."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardaudit.functions import cleaning as C
from cardaudit.operators.conform import conform, default_field_spec
from cardaudit.plans import reconcile, refresh

from .rows import EDGE_ROWS, raw_batch

SPEC = default_field_spec()
RUN_TS = "2025-07-01 06:00:00"


def test_conversion_edge_cases(spark):
    batch = raw_batch(spark, [
        {"amt": "1000.004", "cc_num": "4000000000000000001", "zip": "01234"},
        {"amt": "0.004", "cc_num": "4.0000001e+15", "zip": "12345-6789"},
        {"trans_date_trans_time": "2025-01-02T03:04:05.25", "dob": "1990-02-30"},
        {"trans_date_trans_time": "13/03/2025 16:04:17", "state": "North Carolina", "city_pop": "1,204"},
        {"trans_date_trans_time": "2025-02-30 10:00:00", "is_fraud": "1.0", "state": " ny "},
    ])
    rows = {r.row_idx: r for r in conform(batch, SPEC).collect()}
    assert rows[0].amt == Decimal("1000.00") and rows[0].cc_num == 4000000000000000001 and rows[0].zip == 1234
    assert rows[0].problems == []
    assert rows[1].amt == Decimal("0.00") and rows[1].problems == ["cc_num", "zip"]
    assert rows[2].trans_date_trans_time == dt.datetime(2025, 1, 2, 3, 4, 5, 250000)
    assert rows[2].problems == ["dob"]
    assert rows[3].problems == ["city_pop", "state", "trans_date_trans_time"]
    assert rows[4].problems == ["is_fraud", "trans_date_trans_time"] and rows[4].state == " ny "


def test_conversion_is_generated_in_methods_that_the_jvm_compiles(spark, work_dir):
    # Methods of over 8,000 bytes stay interpreted, which slows every load.
    raw_batch(spark, EDGE_ROWS).write.parquet(f"{work_dir}/raw")
    conform(spark.read.parquet(f"{work_dir}/raw"), SPEC).createOrReplaceTempView("converted")
    plan = spark.sql("EXPLAIN CODEGEN SELECT * FROM converted").first()[0]
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) <= 8000


def test_trimming_equals_strip_at_both_ends(spark):
    ends = ["", "!", "~", "\x7f", "\x00", "é", "😀", *C.WHITESPACE]
    texts = [a + middle + b for a in ends for b in ends for middle in ("", "x", "x y")]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select(
        "t", C.trimmed("t").alias("trimmed"), C.is_missing("t").alias("missing")).collect()
    for r in rows:
        expected = None if r.t is None else r.t.strip()
        assert (r.trimmed, r.missing) == (expected, not expected), repr(r.t)


def failing_write(monkeypatch, table):
    """Make the table's next write fail after its folder has been begun."""
    from pyspark.sql import DataFrameWriter

    write, state = DataFrameWriter.parquet, {"failed": False}

    def parquet(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if path.startswith(f"{table.root}/v") and not state["failed"]:
            state["failed"] = True
            raise OSError("made up for the test: connection lost")

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "America/Sao_Paulo"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    from cardaudit.functions.calendar import age_years, truncate_to_second

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00.5' gap, DATE'1988-10-16' dob, TIMESTAMP_NTZ'2018-10-16 00:30:00' ts, "
                        "DATE'2000-02-29' leap, TIMESTAMP_NTZ'2001-02-28 23:00:00' eve").select(
            truncate_to_second(F.col("gap")).cast("string"), age_years("dob", "ts"), age_years("leap", "eve")).first()
        assert tuple(row) == ("2024-03-10 02:30:00", 30, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reconciliation_accounts_for_every_row(spark, work_dir):
    batch = raw_batch(spark, EDGE_ROWS + [{"trans_num": "s1"}, {"trans_num": None}, {"zip": "x", "trans_num": "z"}])
    stored = spark.createDataFrame([("s1",)], "trans_num string")
    got = {r.outcome: r.rows for r in reconcile.load_reconciliation(batch, stored, SPEC, f"{work_dir}/s").collect()}
    assert got == {"rejected": 4, "invalid": 2, "already_stored": 1, "repeated_in_batch": 2, "inserted": 4}
    assert sum(got.values()) == 13


def test_schema_gate_reports_missing_unexpected_and_bad_values(spark):
    from cardaudit.operators.conform import schema_gate

    batch = raw_batch(spark, [{"zip": "12345-6789", "state": "A state name longer than ten"}, {}])
    batch = batch.drop("dob").withColumn("note", F.lit("extra"))
    got = {(r.column, r.problem): r.rows for r in schema_gate(batch, SPEC).collect()}
    assert got == {("dob", "missing"): 0, ("note", "unexpected"): 0,
                   ("zip", "uncastable"): 1, ("state", "too_long"): 1}
