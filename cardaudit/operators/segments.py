"""Search for the combinations of conditions that hold the most excess fraud.

A segment's excess is its fraud rows less what its share of all rows would
have.  Rows are counted once per combination of all conditions; the search
runs on these counts, whose number depends on the columns' values and not on
the number of rows.

It goes level by level, from one condition to several.  Every condition that is
added can only take fraud rows away, so a segment with f fraud rows and all it
contains have an excess of at most f times the share of other rows.  Segments
that cannot reach the best excess found so far are not extended.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import TIME, age_band
from ..functions.measures import MONEY, loss_sum
from ..sources.tables import small_table
from .quality import HIGH_VALUE_THRESHOLD

CONDITIONS = ("category", "transaction_hour", "state", "gender", "age_group", "high_value")
SEGMENT_SCHEMA = ("rank int, category string, transaction_hour int, state string, gender string, age_group string, high_value boolean, "
                  "total_transactions bigint, total_fraud_cases bigint, total_stolen_amount decimal(20,2), excess_cases double")


def condition_counts(rows: DataFrame) -> DataFrame:
    """Rows, fraud rows and fraud loss per combination of all conditions; null values meet no condition."""
    high = F.coalesce(F.col("amt") > HIGH_VALUE_THRESHOLD, F.lit(False))
    found = rows.select("category", F.hour(TIME).alias("transaction_hour"), "state", "gender", age_band("dob", TIME).alias("age_group"),
                        high.alias("high_value"), "is_fraud", "amt")
    return found.groupBy(*CONDITIONS).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_fraud") == 1).alias("cases"), loss_sum().alias("loss"))


def worst_segment(counts: DataFrame, rows: int, cases: int) -> tuple | None:
    """The segment of ``counts`` with the largest excess over the share ``cases / rows``; none if no excess is positive.

    Returns its values in the order of ``CONDITIONS`` (null: no condition),
    rows, fraud rows, loss and excess times ``rows``, a whole number.
    Ties go to the smallest values, null first.
    """
    best, least = None, 1
    if rows == cases:
        return None
    left, sets = counts, [(c,) for c in CONDITIONS]
    while sets:
        grouped = left.groupingSets([list(s) for s in sets], *CONDITIONS).agg(
            F.grouping_id().alias("without"), F.sum("n").alias("n"), F.sum("cases").alias("cases"), F.sum("loss").cast(MONEY).alias("loss"))
        # A null value meets no condition.
        given = [F.col(c).isNotNull() | (F.col("without").bitwiseAND(1 << k) != 0) for k, c in enumerate(reversed(CONDITIONS))]
        able = [tuple(r) for r in grouped.where(reduce(and_, given) & (F.col("cases") >= -(-least // (rows - cases)))).drop("without").collect()]
        for *values, n, fraud, loss in able:
            excess = fraud * rows - n * cases
            order = (-excess, [(v is not None, v) for v in values])
            if excess > 0 and (best is None or order < best[0]):
                best = (order, (*values, n, fraud, loss, excess))
        least = best[1][-1] if best else least
        # Few rows: each holds at least ``least / (rows - cases)`` fraud rows.
        able = [r for r in able if r[-2] * (rows - cases) >= least]
        size = len(sets[0])
        met = {tuple(c for c, v in zip(CONDITIONS, r) if v is not None) for r in able}
        # The last step takes all larger combinations at once: little is left of the counts by then.
        sets = [s for k in ((2,), (3, 4, 5, 6), ())[size - 1] for s in combinations(CONDITIONS, k)
                if all(part in met for part in combinations(s, size))]
        # Values that no open segment has cannot be part of a better one.
        values = {c: [v for v in {r[k] for r in able} if v is not None] for k, c in enumerate(CONDITIONS)}
        known = {c: F.when(F.col(c).isin(*v), F.col(c)) if v else F.lit(None).cast(counts.schema[c].dataType) for c, v in values.items()}
        left = counts.select(*(known[c].alias(c) for c in CONDITIONS), "n", "cases", "loss")
    return best[1] if best else None


def fraud_segments(counts: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` segments in turn, each the worst among the rows that those before it leave.

    ``counts`` comes from :func:`condition_counts`; it is read several times, so store it first.
    """
    rows, cases = counts.agg(F.sum("n"), F.sum("cases")).first()
    found, left = [], counts
    while rows and len(found) < k and (segment := worst_segment(left, rows, cases)):
        *values, n, fraud, loss, excess = segment
        found.append((len(found) + 1, *values, n, fraud, loss, excess / rows))
        inside = F.lit(True)
        for c, v in zip(CONDITIONS, values):
            if v is not None:
                inside = inside & F.col(c).eqNullSafe(F.lit(v))
        left = left.where(~inside)
    return small_table(counts.sparkSession, found, SEGMENT_SCHEMA)
