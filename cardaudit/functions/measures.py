"""Standard fraud measures and exact rounding.

Rates and means are computed in exact decimals and rounded half away from
zero, so 23 fraud cases in 160 rows give 14.38 (a double would give 14.37).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def fraud_amount(label: str = "is_fraud", amount: str = "amt") -> Column:
    """The amount on fraudulent rows, null elsewhere."""
    return F.when(F.col(label) == 1, F.col(amount))


INT_DEC = "decimal(38,0)"


def rounded_quotient(p: Column, q: Column) -> Column:
    """p / q rounded half away from zero to a whole number, p and q integers.

    Pure integer arithmetic keeps this exact for any group size (a decimal
    division would round the quotient to a few places first).  Null when q
    is zero or either side is null.
    """
    p = p.cast(INT_DEC)
    q = q.cast(INT_DEC)
    num = (F.abs(p) * F.lit(2) + F.abs(q)).cast(INT_DEC)
    den = (F.abs(q) * F.lit(2)).cast(INT_DEC)
    # (num - num mod den) is a multiple of den, so this division is exact.
    magnitude = ((num - F.pmod(num, den)) / den).cast(INT_DEC)
    negative = (p < 0) != (q < 0)
    return F.when(q != 0, F.when(negative, -magnitude).otherwise(magnitude))


def _cents_to_double(cents: Column) -> Column:
    return (cents.cast("double") / F.lit(100.0))


def to_cents(money: Column) -> Column:
    """A decimal amount with at most 2 places as a whole number of cents."""
    return (money * F.lit(100)).cast(INT_DEC)


def count_ratio_pct(count_num: Column, count_den: Column) -> Column:
    """100 x num / den for counts, exact, rounded half away to 2 places, double."""
    return _cents_to_double(rounded_quotient(count_num.cast(INT_DEC) * F.lit(10000), count_den))


def money_ratio_pct(money_num: Column, money_den: Column) -> Column:
    """100 x num / den for 2-place amounts, exact, rounded to 2 places, double."""
    return _cents_to_double(rounded_quotient(to_cents(money_num) * F.lit(10000), to_cents(money_den)))


def exact_mean(values: Column) -> Column:
    """Aggregate: sum / count of non-null 2-place amounts, exact, 2 places, double.

    ``avg`` on decimals rounds to six places first and can move a cent, so
    the division is written out in whole cents.
    """
    return _cents_to_double(rounded_quotient(to_cents(F.sum(values)), F.count(values)))


def loss_sum(label: str = "is_fraud", amount: str = "amt") -> Column:
    """Sum of fraudulent amounts, 0.00 when a group has none."""
    return F.coalesce(F.sum(fraud_amount(label, amount)), F.lit(0).cast(MONEY)).cast(MONEY)


def fraud_aggs(label: str = "is_fraud", amount: str = "amt") -> list[Column]:
    """Rows, fraud cases and fraud loss as aggregate expressions.

    ``total_fraud_cases`` is null when every label of the group is null.
    The rate is added afterwards by :func:`with_rate` from the two counts.
    """
    aggs = [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(label).cast("bigint").alias("total_fraud_cases"),
        loss_sum(label, amount).alias("total_stolen_amount"),
    ]
    return aggs


def with_rate(df):
    """Add ``fraud_rate_percentage``: 100 x cases / rows from the two counts."""
    return df.withColumn(
        "fraud_rate_percentage",
        count_ratio_pct(F.col("total_fraud_cases"), F.col("total_transactions")),
    )


MEASURE_COLUMNS = (
    "total_transactions", "total_fraud_cases", "fraud_rate_percentage", "total_stolen_amount",
)
