"""Fraud reports over the stored fact table.

Every report is a single-key (or two-key) grouping with the standard
measures: rows, fraud cases, fraud rate and fraud loss.  Spark plans a
partial aggregation before the shuffle, so even a key holding a third of
all rows (one corporate card, one state) reaches the final aggregation as
one partial row per task.  Top-k reports use ``orderBy(...).limit(k)``,
which plans a per-task top-k (TakeOrderedAndProject) instead of a sort.
Group values are used exactly as stored; nulls form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as K
from ..functions import formatting as fmt
from ..functions import measures as M

TIME = K.TIME


def fraud_breakdown(df: DataFrame, *keys, rate: bool = True) -> DataFrame:
    """Standard measures per group of ``keys`` (names or named Columns)."""
    agg = df.groupBy(*keys).agg(*M.fraud_aggs())
    names = [k if isinstance(k, str) else agg.columns[i] for i, k in enumerate(keys)]
    if rate:
        agg = M.with_rate(agg)
        return agg.select(*names, *M.MEASURE_COLUMNS)
    return agg.select(*names, "total_transactions", "total_fraud_cases", "total_stolen_amount")


def sort_by(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Largest measure first (nulls first), ties by the keys ascending (nulls first)."""
    return df.orderBy(F.desc_nulls_first(measure), *[F.asc_nulls_first(k) for k in keys])


def top_k(df: DataFrame, k: int, measure: str, *keys: str) -> DataFrame:
    return sort_by(df, measure, *keys).limit(k)


def fraud_by_category(df: DataFrame) -> DataFrame:
    return sort_by(fraud_breakdown(df, "category"), "total_stolen_amount", "category")


def fraud_by_hour(df: DataFrame) -> DataFrame:
    out = fraud_breakdown(df, K.hour_of_day().alias("transaction_hour"))
    return sort_by(out, "total_stolen_amount", "transaction_hour")


def fraud_top_states(df: DataFrame, k: int = 5) -> DataFrame:
    return top_k(fraud_breakdown(df, "state"), k, "total_stolen_amount", "state")


def fraud_rate_top_states(df: DataFrame, k: int = 5) -> DataFrame:
    """States with the highest fraud rate; ties by loss, then state."""
    out = fraud_breakdown(df, "state")
    return out.orderBy(
        F.desc_nulls_first("fraud_rate_percentage"),
        F.desc_nulls_first("total_stolen_amount"),
        F.asc_nulls_first("state"),
    ).limit(k)


def fraud_by_gender(df: DataFrame) -> DataFrame:
    """Measures per gender plus loss per transaction (legitimate rows count as 0)."""
    ticket = F.when(F.col("is_fraud") == 1, F.col("amt")).otherwise(F.lit(0))
    agg = df.groupBy("gender").agg(*M.fraud_aggs(), M.exact_mean(ticket).alias("avg_fraudulent_ticket_size"))
    return M.with_rate(agg).select(
        "gender", "total_transactions", "total_fraud_cases", "fraud_rate_percentage",
        "avg_fraudulent_ticket_size", "total_stolen_amount",
    )


def fraud_by_risk_flag(df: DataFrame) -> DataFrame:
    """Measures per stored high-value flag (0, 1, null), not recomputed."""
    return fraud_breakdown(df, "high_value_risk")


def amount_by_label(df: DataFrame, *keys: str) -> DataFrame:
    """Count, exact mean and maximum amount per label (and optional keys)."""
    return df.groupBy(*keys, "is_fraud").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        M.exact_mean(F.col("amt")).alias("avg_transaction_amount"),
        F.max("amt").alias("max_transaction_amount"),
    )


def fraud_by_age_group(df: DataFrame, *keys: str) -> DataFrame:
    """Fraud cases and loss per age band at transaction time (most cases first)."""
    agg = df.groupBy(K.age_band().alias("age_group"), *keys).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_fraud").cast("bigint").alias("fraud_incidents"),
        M.loss_sum().alias("total_fraud_loss"),
    )
    cols = ["age_group", *keys, "fraud_incidents", "total_fraud_loss"]
    if keys:
        cols.insert(1 + len(keys), "total_transactions")
    return sort_by(agg.select(*cols), "fraud_incidents", "age_group", *keys)


def top_fraud_categories(df: DataFrame, k: int = 3) -> DataFrame:
    out = fraud_breakdown(df, "category", rate=False)
    return top_k(out, k, "total_stolen_amount", "category")


def top_fraud_hours(df: DataFrame, k: int = 3) -> DataFrame:
    out = fraud_breakdown(df, K.hour_of_day().alias("hr"), rate=False)
    return top_k(out, k, "total_stolen_amount", "hr")


def fraud_by_city(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k(fraud_breakdown(df, "state", "city"), k, "total_stolen_amount", "state", "city")


def fraud_trend(df: DataFrame, grain: str = "day") -> DataFrame:
    """Measures per calendar day (``txn_date``) or month (``txn_month``)."""
    if grain == "day":
        period = K.calendar_date().alias("txn_date")
    elif grain == "month":
        period = K.month_start().alias("txn_month")
    else:
        raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")
    return fraud_breakdown(df, period)


def fraud_by_city_size(df: DataFrame, edges=(10_000, 100_000, 1_000_000)) -> DataFrame:
    return fraud_breakdown(df, K.city_size_band(edges=edges).alias("city_size_band"))


def fraud_ticket_size(df: DataFrame, *keys: str) -> DataFrame:
    """Mean amount over fraudulent rows only (per fraud case, not per row)."""
    return df.where(F.col("is_fraud") == 1).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fraud_cases"),
        M.exact_mean(F.col("amt")).alias("avg_fraud_amount"),
    )


def segment_comparison(df: DataFrame, in_segment: Column) -> DataFrame:
    """A segment against the rest: measures plus shares of traffic and loss.

    The shares divide by totals over the (at most two) aggregated rows.
    """
    out = fraud_breakdown(df, F.coalesce(in_segment, F.lit(False)).alias("in_segment"))
    everything = Window.partitionBy()
    return out.withColumns({
        "share_of_transactions": M.count_ratio_pct(
            F.col("total_transactions"), F.sum("total_transactions").over(everything)),
        "share_of_loss": M.money_ratio_pct(
            F.col("total_stolen_amount"), F.sum("total_stolen_amount").over(everything)),
    })


def late_night_segment(df: DataFrame, start_hour: int = 22) -> DataFrame:
    return segment_comparison(df, K.hour_of_day() >= start_hour)


def high_value_segment(df: DataFrame, threshold=1000) -> DataFrame:
    return segment_comparison(df, F.col("amt") > threshold)


def fraud_by_job(df: DataFrame) -> DataFrame:
    """Measures per card-holder occupation, largest loss first."""
    return sort_by(fraud_breakdown(df, "job"), "total_stolen_amount", "job")


def fraud_top_merchants(df: DataFrame, k: int = 20) -> DataFrame:
    return top_k(fraud_breakdown(df, "merchant"), k, "total_stolen_amount", "merchant")


def fraud_by_category_hour(df: DataFrame) -> DataFrame:
    return fraud_breakdown(df, "category", K.hour_of_day().alias("transaction_hour"))


def fraud_by_state_month(df: DataFrame) -> DataFrame:
    return fraud_breakdown(df, "state", K.month_start().alias("txn_month"))


def fraud_by_category_month(df: DataFrame) -> DataFrame:
    return fraud_breakdown(df, "category", K.month_start().alias("txn_month"))


def card_fraud_exposure(df: DataFrame) -> DataFrame:
    """Per card: rows, cases, loss and the first fraud time.

    A hot card (a corporate card may hold a tenth of all rows) is combined
    per task before the shuffle, so it costs one partial row per task.
    """
    return df.groupBy("cc_num").agg(
        *M.fraud_aggs(),
        F.min(F.when(F.col("is_fraud") == 1, F.col(TIME))).alias("first_fraud_time"),
    )


def high_value_threshold_sweep(df: DataFrame, thresholds=(250, 500, 750, 1000, 1500, 2000)) -> DataFrame:
    """Flagged rows, fraud caught and share of fraud loss at several thresholds.

    One scan computes every threshold's counts as conditional aggregates,
    then ``stack`` turns the one-row result into one row per threshold.
    """
    amt, fraud = F.col("amt"), F.col("is_fraud") == 1
    aggs = [M.loss_sum().alias("total_loss")]
    for i, t in enumerate(thresholds):
        flagged = amt > t
        aggs += [
            F.count_if(flagged).alias(f"rows_{i}"),
            F.count_if(flagged & fraud).alias(f"fraud_{i}"),
            F.coalesce(F.sum(F.when(flagged & fraud, amt)), F.lit(0).cast(M.MONEY)).cast(M.MONEY)
            .alias(f"loss_{i}"),
        ]
    one = df.agg(*aggs)
    stack = ", ".join(f"{int(t)}, rows_{i}, fraud_{i}, loss_{i}" for i, t in enumerate(thresholds))
    rows = one.selectExpr(
        "total_loss",
        f"stack({len(thresholds)}, {stack}) AS (threshold, flagged_rows, flagged_fraud, flagged_loss)",
    )
    return rows.select(
        F.col("threshold").cast("int"),
        F.col("flagged_rows").cast("bigint"),
        F.col("flagged_fraud").cast("bigint"),
        F.col("flagged_loss").cast(M.MONEY),
        M.money_ratio_pct(F.col("flagged_loss"), F.col("total_loss")).alias("share_of_fraud_loss"),
    )


def high_value_rows(df: DataFrame, threshold=1000) -> DataFrame:
    """Stored rows with amt above the threshold (strict), pushed into the scan."""
    return df.where(F.col("amt") > threshold)


def amount_quartiles_approx(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of amounts per category (rank error 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per group instead of every
    value, so memory per group does not grow with the data.
    """
    q = F.percentile_approx("amt", [0.25, 0.5, 0.75], accuracy)
    agg = df.where(F.col("amt").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "category", "n",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(("p25", "p50", "p75"))],
    )


def distinct_cards_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct cards per state (HyperLogLog++ sketch)."""
    return df.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("cc_num", rsd).alias("approx_cards"),
    )


def _digest_sections(df: DataFrame, k: int) -> DataFrame:
    """Top-k categories and top-k hours by loss, ranked, as one long table."""
    cat = fraud_breakdown(df, F.col("category").alias("_g"), rate=False)
    hr = fraud_breakdown(df, K.hour_of_day().alias("_h"), rate=False)
    cat = top_k(cat, k, "total_stolen_amount", "_g").select(
        F.lit("category").alias("section"), F.col("_g").alias("label"),
        F.lit(None).cast("int").alias("_hour"), "total_transactions", "total_fraud_cases",
        "total_stolen_amount")
    hr = top_k(hr, k, "total_stolen_amount", "_h").select(
        F.lit("hour").alias("section"), F.col("_h").cast("string").alias("label"),
        F.col("_h").alias("_hour"), "total_transactions", "total_fraud_cases", "total_stolen_amount")
    both = cat.unionByName(hr)
    # The window runs over at most 2k aggregated rows.
    w = Window.partitionBy("section").orderBy(
        F.desc_nulls_first("total_stolen_amount"), F.asc_nulls_first("_hour"), F.asc_nulls_first("label"))
    return both.withColumn("rank", F.row_number().over(w))


def monthly_digest(df: DataFrame, month_start: str, month_end: str, k: int = 3) -> DataFrame:
    """Top-k fraud categories and hours for rows in [month_start, month_end)."""
    ts = F.col(TIME)
    window = df.where((ts >= F.lit(month_start).cast("timestamp_ntz")) & (ts < F.lit(month_end).cast("timestamp_ntz")))
    sections = _digest_sections(window, k)
    return sections.select(
        "section", F.col("rank").cast("int"), "label",
        F.col("total_transactions").alias("transactions"),
        F.col("total_fraud_cases").alias("cases"),
        F.col("total_stolen_amount").alias("loss"),
    )


def executive_digest(df: DataFrame, k: int = 3) -> DataFrame:
    """Display-ready top-k categories and hours by loss; empty unless both exist.

    Labels are the category or the hour as 'H:00'; counts carry thousands
    separators and the loss is shown as '$1,234.50'.
    """
    sections = _digest_sections(df, k)
    n_sections = F.size(F.collect_set("section").over(Window.partitionBy()))
    shown = sections.withColumn("_sections", n_sections).where(F.col("_sections") == 2)
    label = F.when(F.col("section") == "hour", fmt.format_hour(F.col("_hour"))).otherwise(F.col("label"))
    return shown.select(
        "section", F.col("rank").cast("int"), label.alias("label"),
        fmt.format_count(F.col("total_transactions")).alias("transactions"),
        fmt.format_count(F.col("total_fraud_cases")).alias("cases"),
        fmt.format_currency(F.col("total_stolen_amount")).alias("loss"),
    )
