"""The segment search compared with trying all combinations, and drift of made-up deliveries."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest

from cardaudit.operators.conform import conform, default_field_spec
from cardaudit.operators.drift import RANGES, compared_fields, drift, value_counts, with_range
from cardaudit.operators.segments import CONDITIONS, condition_counts, fraud_segments
from cardaudit.schema import STORED_SCHEMA

from .rows import raw_batch


def history(spark, rows):
    """Stored rows with random values, made up for the test."""
    return spark.createDataFrame([tuple(r.get(c) for c in STORED_SCHEMA.names) for r in rows], STORED_SCHEMA)


def all_combinations(counts):
    """Each segment in turn by the excess of every combination of values."""
    left, found = [tuple(r) for r in counts], []
    rows, cases = sum(r[6] for r in left), sum(r[7] for r in left)
    while len(found) < 10:
        totals = {}
        for *values, n, fraud, loss in left:
            for used in product((False, True), repeat=6):
                if any(used) and all(v is not None for v, u in zip(values, used) if u):
                    segment = tuple(v if u else None for v, u in zip(values, used))
                    t = totals.setdefault(segment, [0, 0, Decimal(0)])
                    t[0], t[1], t[2] = t[0] + n, t[1] + fraud, t[2] + loss
        excess = lambda s: totals[s][1] - totals[s][0] * Fraction(cases, max(rows, 1))
        best = min(totals, key=lambda s: (-excess(s), [(v is not None, v) for v in s]), default=None)
        if best is None or excess(best) <= 0:
            break
        found.append((len(found) + 1, *best, *totals[best], float(excess(best))))
        left = [r for r in left if any(b is not None and v != b for v, b in zip(r, best))]
    return found


@pytest.mark.parametrize("seed, rate", [(1, 0.1), (2, 0.5), (3, 0.0), (4, 1.0)])
def test_search_equals_all_combinations(spark, seed, rate):
    draw = random.Random(seed)
    rows = [{
        "index": i, "trans_num": str(i), "category": draw.choice(["a", "b", None, " a"]), "state": draw.choice(["NY", "CA", None]), "gender": draw.choice("FM"),
        "trans_date_trans_time": draw.choice([None, dt.datetime(2024, 1, 1, draw.choice([2, 23]))]), "dob": dt.date(draw.choice([1950, 2001]), 1, 1),
        "amt": draw.choice([None, Decimal("5.00"), Decimal("2000.00")]), "is_fraud": draw.choice([0, None]) if draw.random() >= rate else 1,
    } for i in range(250)]
    counts = condition_counts(history(spark, rows)).select(*CONDITIONS, "n", "cases", "loss")
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    got = [tuple(r) for r in fraud_segments(counts).collect()]
    want = all_combinations(counts.collect())
    assert [g[:-1] for g in got] == [w[:-1] for w in want]
    assert all(abs(g[-1] - w[-1]) < 1e-9 for g, w in zip(got, want)) and bool(got) == (0 < rate < 1)


def test_no_rows_give_no_segments(spark):
    assert fraud_segments(condition_counts(history(spark, []))).collect() == []


def test_a_shifted_column_is_reported_and_the_others_are_not(spark):
    spec = default_field_spec()
    month = [{"trans_num": f"k{i}", "amt": f"{i}.00", "state": "NY" if i % 2 else "CA", "zip": "x" if i == 0 else str(i)} for i in range(200)]
    before = conform(raw_batch(spark, month), spec)
    changed = raw_batch(spark, [dict(r, amt=f"{i + 100}.00", state="TX") for i, r in enumerate(month)])
    counts = value_counts(conform(changed, spec), before, compared_fields(changed, spec))
    got = {r.column_name: r for r in drift(counts).collect()}
    assert got["amt"].distance == 0.5 and got["state"].distance == 1
    assert {r.distance for c, r in got.items() if c not in ("amt", "state")} == {0}
    assert got["zip"].batch_null_share == got["zip"].stored_null_share == 1 / 200
    assert len(got) == 19 and "trans_num" not in got
    empty = value_counts(conform(changed, spec), before.limit(0), compared_fields(changed, spec))
    assert {r.distance for r in drift(empty).collect()} == {None}


def test_ranges_follow_the_values_without_comparing_each_with_every_cut(spark):
    rng = random.Random(4)
    numbers = [Decimal(rng.randrange(-10**9, 10**9)) / 10**6 for _ in range(3000)] + [Decimal(10**15 + i) for i in range(50)]
    counts = spark.createDataFrame([(c, n) for c in ("a", "b") for n in numbers if c == "a" or n > 0], "column_name string, number decimal(28,6)")
    ranged = with_range(counts)
    assert "lambda" not in ranged._jdf.queryExecution().optimizedPlan().toString()
    for column in "ab":
        found = [r.range for r in ranged.where(f"column_name = '{column}'").orderBy("number").collect()]
        assert found == sorted(found) and set(found) == set(range(RANGES))
        assert max(found.count(k) for k in range(RANGES)) < 4 * len(found) / RANGES
