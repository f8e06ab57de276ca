"""Report semantics on hand-made stored rows: rounding, ties, ages, hours."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardaudit.operators import analytics as A
from cardaudit.operators import profiling as PR
from cardaudit.schema import STORED_SCHEMA

from .rows import raw_batch


def stored(spark, rows):
    """Stored rows from dicts; unspecified columns are null (values made up)."""
    names = STORED_SCHEMA.names
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, STORED_SCHEMA)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_rate_rounds_exact_decimals_half_up(spark):
    rows = [{"category": "c", "is_fraud": 1 if i < 23 else 0, "amt": Decimal("1.00")} for i in range(160)]
    r = A.fraud_by_category(stored(spark, rows)).first()
    assert r.fraud_rate_percentage == 14.38
    assert r.total_stolen_amount == Decimal("23.00")


def test_mean_is_exact(spark):
    rows = [{"is_fraud": 0, "amt": Decimal("0.01")}] * 10000 + [{"is_fraud": 0, "amt": Decimal("0.00")}] * 10001
    r = A.amount_by_label(stored(spark, rows)).first()
    assert r.avg_transaction_amount == 0.0


def test_loss_per_transaction_and_per_case(spark):
    rows = [{"gender": "F", "is_fraud": 1, "amt": Decimal("100.00")}] + \
           [{"gender": "F", "is_fraud": 0, "amt": Decimal("5.00")}] * 3
    df = stored(spark, rows)
    assert A.fraud_by_gender(df).first().avg_fraudulent_ticket_size == 25.0
    assert A.fraud_ticket_size(df, "gender").first().avg_fraud_amount == 100.0


def test_age_bands_follow_completed_years(spark):
    rows = [
        {"dob": dt.date(1989, 6, 15), "trans_date_trans_time": ts("2019-06-14 23:59:59"), "is_fraud": 1},
        {"dob": dt.date(1989, 6, 15), "trans_date_trans_time": ts("2019-06-15 00:00:00"), "is_fraud": 1},
        {"dob": dt.date(1968, 2, 29), "trans_date_trans_time": ts("2019-02-28 12:00:00"), "is_fraud": 1},
        {"dob": dt.date(1968, 2, 29), "trans_date_trans_time": ts("2019-03-01 00:00:00"), "is_fraud": 1},
        {"dob": None, "trans_date_trans_time": ts("2019-03-01 00:00:00"), "is_fraud": 1},
    ]
    got = {r.age_group: r.fraud_incidents for r in A.fraud_by_age_group(stored(spark, rows)).collect()}
    assert got == {"Under 30": 1, "30 - 50": 2, "Over 50": 2}


def test_hour_has_no_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [{"trans_date_trans_time": ts("2019-03-10 02:30:00"), "is_fraud": 0}]
        assert A.fraud_by_hour(stored(spark, rows)).first().transaction_hour == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_top_states_break_ties_by_name(spark):
    rows = [{"state": s, "is_fraud": 1, "amt": Decimal("10.00")} for s in "FEDCBA"]
    got = [r.state for r in A.fraud_top_states(stored(spark, rows)).collect()]
    assert got == ["A", "B", "C", "D", "E"]


def test_null_group_sorts_first_and_cases_null_when_labels_null(spark):
    rows = [{"category": None, "is_fraud": None, "amt": Decimal("1.00")},
            {"category": "a", "is_fraud": 1, "amt": None}]
    got = {r.category: (r.total_fraud_cases, r.total_stolen_amount, r.fraud_rate_percentage)
           for r in A.fraud_by_category(stored(spark, rows)).collect()}
    assert got == {None: (None, Decimal("0.00"), None), "a": (1, Decimal("0.00"), 100.0)}


def test_digest_formats_and_requires_both_sections(spark):
    rows = [{"category": "c", "trans_date_trans_time": ts("2024-01-01 03:00:00"), "is_fraud": 1,
             "amt": Decimal("1234.50")}] * 1001
    out = {(r.section, r.rank): r for r in A.executive_digest(stored(spark, rows)).collect()}
    assert out[("hour", 1)].label == "3:00"
    assert out[("category", 1)].transactions == "1,001"
    assert out[("category", 1)].loss == "$1,235,734.50"
    assert A.executive_digest(stored(spark, []).where(F.lit(False))).count() == 0


def test_segment_shares_add_up(spark):
    rows = [{"amt": Decimal("2000.00"), "is_fraud": 1}, {"amt": Decimal("10.00"), "is_fraud": 1},
            {"amt": None, "is_fraud": 0}]
    got = {r.in_segment: r for r in A.high_value_segment(stored(spark, rows)).collect()}
    assert got[True].share_of_loss == 99.5 and got[False].share_of_loss == 0.5
    assert got[True].share_of_transactions == 33.33 and got[False].share_of_transactions == 66.67


def test_quartiles_interpolate(spark):
    batch = raw_batch(spark, [{"amt": a} for a in ("1", "2", "3", "10", "x", None)])
    r = PR.describe_amount(batch).first()
    assert (r["count"], r.p25, r.p50, r.p75) == (4, 1.75, 2.5, 4.75)


def test_class_distribution_names_classes_by_value(spark):
    batch = raw_batch(spark, [{"is_fraud": v} for v in ("1", "1", " 1", "0", "yes", "2", None)])
    got = {r["class"]: r.percentage for r in PR.class_distribution(batch).collect()}
    assert got == {"Fraudulent (1)": 75.0, "Legitimate (0)": 25.0}


def test_approximate_reports_stay_within_bounds(spark):
    rows = [{"category": "c", "amt": Decimal(i) / 100, "state": "S", "cc_num": i % 977} for i in range(1, 20001)]
    df = stored(spark, rows)
    q = A.amount_quartiles_approx(df).first()
    for p, v in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75)):
        below = sum(1 for i in range(1, 20001) if Decimal(i) / 100 < v) / 20000
        at_or_below = sum(1 for i in range(1, 20001) if Decimal(i) / 100 <= v) / 20000
        assert below <= p + 0.01 and at_or_below >= p - 0.01
    cards = A.distinct_cards_approx(df).first()
    assert cards.rows == 20000 and abs(cards.approx_cards - 977) <= 0.05 * 977


def test_preview_takes_first_rows_by_position(spark):
    batch = raw_batch(spark, [{"row_idx": i, "trans_num": f"k{i}"} for i in (5, 3, 9, 1)])
    got = [r.trans_num for r in PR.preview_rows(batch, ["trans_num", "amt"], 3).collect()]
    assert got == ["k1", "k3", "k5"]


def test_amount_statistics_of_odd_amounts(spark):
    def got(*amounts):
        return PR.describe_amount(raw_batch(spark, [{"amt": a} for a in amounts])).first()

    one = got("3", "1", "2", None, "x", "2", "10")
    assert (one["count"], one["mean"], one["min"], one["p25"], one["p50"], one["p75"], one["max"]) == (5, 3.6, 1, 2, 2, 3, 10)
    assert got("1", "2").p25 == 1.25
    assert got("1e30", "2").max == 1e30 and got("1e30", "2").mean == pytest.approx(5e29)
    assert got("9e19", "9e19", "9e19").mean == pytest.approx(9e19)
    none = got("x")
    assert none["count"] == 0 and none.p50 is None and none.mean is None
    many = got(*(str(k * 7919 % 5000) for k in range(5000)))
    assert (many.p25, many.p50, many.p75) == (1249.75, 2499.5, 3749.25)
