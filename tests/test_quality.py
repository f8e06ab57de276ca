"""Quality rules, ledger, copies and quarantine on hand-made edge rows."""

import pytest
from pyspark.sql import functions as F
from cardaudit.operators import quality as Q
from cardaudit.plans import transform

from .rows import EDGE_ROWS, raw_batch

RUN_TS = "2025-07-01 06:00:00"


def _by_key(rows, col):
    return {r["trans_num"]: r[col] for r in rows}


def test_ledger_has_one_record_per_row_and_rule(spark):
    batch = raw_batch(spark, EDGE_ROWS)
    ledger = Q.issue_ledger(batch, RUN_TS).collect()
    per_row = {}
    for r in ledger:
        per_row[r.row_idx] = per_row.get(r.row_idx, 0) + 1
    assert per_row == {3: 1, 4: 3, 6: 1, 7: 1}
    amounts = {r.invalid_value for r in ledger if r.column_name == "amt"}
    assert amounts == {"0.00", "-5.00"}
    assert {r.timestamp for r in ledger} == {RUN_TS}


def test_clean_rows_keep_copies_and_missing_amounts(spark):
    batch = raw_batch(spark, EDGE_ROWS)
    clean = Q.clean_rows(batch)
    assert sorted(r.row_idx for r in clean.collect()) == [0, 1, 2, 5, 8, 9]
    rejected = batch.count() - clean.count()
    assert rejected == 4


def test_quarantine_takes_later_copies_and_non_positive_amounts_once(spark):
    batch = raw_batch(spark, EDGE_ROWS)
    q = Q.quarantine_rows(batch).collect()
    assert sorted(r.row_idx for r in q) == [1, 3, 4]
    assert all(r.high_value_risk == 0 for r in q)


def test_high_value_flag_is_strict_and_before_rounding(spark):
    batch = raw_batch(spark, [{"amt": "1000.00"}, {"amt": "1000.01"}, {"amt": "1000.004"},
                              {"amt": "1e4"}, {"amt": "$18.20"}, {"amt": None}])
    flags = [r[0] for r in batch.orderBy("row_idx").select(Q.high_value_flag()).collect()]
    assert flags == [0, 1, 1, 1, 0, 0]


def test_amount_rule_reads_numerals_only(spark):
    # Tiny positive amounts pass; negative zero and exponent forms are parsed.
    batch = raw_batch(spark, [{"amt": "0.004"}, {"amt": "-0.00"}, {"amt": "12,50"}, {"amt": " -1e2 "},
                              {"amt": "NaN"}, {"amt": "-150.75"}])
    fails = [r[0] for r in batch.orderBy("row_idx").select(Q.amount_not_positive()).collect()]
    assert fails == [False, True, False, True, False, True]


def test_missing_values_cover_tokens_and_unicode_blanks(spark):
    cats = [None, "", "  ", "\t", " ", "NA", "N/A", "null", "None", "#N/A", "<NA>", "nan", "x", "Null"]
    batch = raw_batch(spark, [{"category": c} for c in cats])
    fails = [r.row_idx for r in Q.issue_ledger(batch, RUN_TS).collect()]
    assert sorted(fails) == list(range(12))


def test_row_reference_without_key_column(spark):
    batch = raw_batch(spark, EDGE_ROWS).drop("trans_num")
    ids = {r.transaction_id for r in Q.issue_ledger(batch, RUN_TS).where(F.col("row_idx") == 3).collect()}
    assert ids == {"ROW_3"}
    keyed = raw_batch(spark, [{"trans_num": None, "amt": "0"}])
    assert [r.transaction_id for r in Q.issue_ledger(keyed, RUN_TS).collect()] == [None]


def test_batch_metrics_laws(spark):
    batch = raw_batch(spark, EDGE_ROWS)
    m = Q.batch_metrics(batch).first().asDict()
    assert m == {"raw_rows": 10, "issue_records": 6, "rejected_rows": 4, "clean_rows": 6,
                 "later_copies": 1, "quarantined_rows": 3, "deduplicated_rows": 9}


def test_key_violations(spark):
    batch = raw_batch(spark, EDGE_ROWS + [{"trans_num": None}, {"trans_num": "  "}])
    got = {r.trans_num: r.rows for r in Q.key_violations(batch).collect()}
    assert got == {"t0": 2, None: 2}


def test_transform_marks_and_deduplicates(spark, work_dir):
    batch = raw_batch(spark, EDGE_ROWS)
    out = transform.transform_batch(batch, quarantine_path=f"{work_dir}/q").collect()
    assert len(out) == 9
    marks = {r.row_idx: (r.high_value_risk, r.quarantined) for r in out}
    assert marks[3] == (0, True) and marks[9] == (1, False) and marks[5] == (0, False)
    assert spark.read.option("header", True).csv(f"{work_dir}/q").count() == 3


def test_results_do_not_depend_on_partitioning(spark):
    batch = raw_batch(spark, EDGE_ROWS * 3)
    a = sorted(map(tuple, Q.batch_metrics(batch).collect()))
    b = sorted(map(tuple, Q.batch_metrics(batch.repartition(7)).collect()))
    assert a == b


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_copies_are_found_with_few_or_many_repeated_hashes(spark, monkeypatch, limit):
    monkeypatch.setattr(Q, "BROADCAST_HASHES", limit)
    rows = [{"trans_num": f"k{i % 7}", "city": None if i % 2 else "", "row_idx": i} for i in range(40)] + [{"trans_num": "z", "row_idx": 0}] * 3
    ranked = Q.with_copy_rank(raw_batch(spark, rows)).collect()
    assert len(ranked) == 43
    first = {}
    for r in sorted(ranked, key=lambda r: r.row_idx):
        first.setdefault((r.trans_num, r.city), r.row_idx)
    assert sorted((r.trans_num, r.row_idx) for r in ranked if r._copy_rank == 1) == sorted((k[0], v) for k, v in first.items())


def test_quartiles_beside_infinite_amounts(spark):
    from cardaudit.operators.profiling import describe_amount

    got = describe_amount(raw_batch(spark, [{"amt": a} for a in ("1", "2", "3", "1e400", "1e400", "x", None)])).first()
    assert (got["count"], got.p25, got.p50, got.p75) == (5, 2.0, 3.0, float("inf"))
