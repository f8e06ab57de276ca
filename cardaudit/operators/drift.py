"""How far the values of an incoming batch have moved from the stored table's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .conform import FieldRule, file_fields

#: Fields that differ in every row or follow the calendar, so their values say nothing about a changed delivery.
NOT_COMPARED = ("index", "trans_num", "trans_date_trans_time", "unix_time")
#: Value ranges of a column over which running totals are spread, a power of two.
RANGES = 64
WHOLE = "decimal(38,0)"


def _number(name: str, kind: str) -> Column:
    """A number, or a date's day number, as an exact decimal, so that all columns share a type."""
    return (F.unix_date(name) if kind == "date" else F.col(name)).cast("decimal(28,6)")


def compared_fields(batch: DataFrame, spec: list[FieldRule]) -> list[FieldRule]:
    """The stored columns that the raw batch delivers and whose values can be compared."""
    return [r for r in file_fields(spec) if r.column_name not in NOT_COMPARED and r.csv_header in batch.columns]


def value_counts(batch: DataFrame, stored: DataFrame, fields: list[FieldRule]) -> DataFrame:
    """Rows of both typed sides per column and value: ``column_name, text, number, batch, stored``."""
    def side(rows: DataFrame, batch: int) -> DataFrame:
        values = [F.struct(F.lit(r.column_name).alias("column_name"), (F.col(r.column_name) if r.spark_type == "string" else F.lit(None).cast("string")).alias("text"),
                           (F.lit(None).cast("decimal(28,6)") if r.spark_type == "string" else _number(r.column_name, r.spark_type)).alias("number")) for r in fields]
        return rows.select(F.inline(F.array(*values))).withColumns({"batch": F.lit(batch), "stored": F.lit(1 - batch)})

    return side(batch, 1).union(side(stored, 0)).groupBy("column_name", "text", "number").agg(
        F.sum("batch").alias("batch"), F.sum("stored").alias("stored"))


def with_range(counts: DataFrame) -> DataFrame:
    """Adds ``range``, from 0 to ``RANGES - 1``, which grows with ``number`` within each column.

    A range is found by halving, on doubles: rounding keeps their order, and
    comparing every value with every cut would take most of the report's time.
    """
    rows = counts.withColumn("_place", F.col("number").cast("double"))
    cuts = rows.groupBy("column_name").agg(F.percentile_approx("_place", [k / RANGES for k in range(1, RANGES)], 1_000).alias("_cuts"))
    rows, step = rows.join(F.broadcast(cuts), "column_name").withColumn("range", F.lit(0)), RANGES // 2
    while step:
        rows = rows.withColumn("range", F.col("range") + F.when(F.get("_cuts", F.col("range") + (step - 1)) < F.col("_place"), step).otherwise(0))
        step //= 2
    return rows.drop("_cuts", "_place")


def largest_gap(counts: DataFrame) -> DataFrame:
    """Per numeric column the largest difference between the two sides' shares of values at or below a value.

    Values are cut into ranges.  A range's totals are added up first, so running
    totals are taken inside each range and no task sees a whole column.
    """
    ranged = with_range(counts)
    totals = ranged.groupBy("column_name", "range").agg(F.sum("batch").alias("batch"), F.sum("stored").alias("stored"))
    # At most RANGES rows a column.
    earlier = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    column = Window.partitionBy("column_name")
    starts = totals.select("column_name", "range", *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in ("batch", "stored")),
                           *(F.sum(s).over(column).cast(WHOLE).alias(f"{s}_all") for s in ("batch", "stored")))
    upto = Window.partitionBy("column_name", "range").orderBy("number")
    at = lambda s: (F.col(f"{s}_before") + F.sum(s).over(upto)).cast(WHOLE)
    gap = F.abs(at("batch") * F.col("stored_all") - at("stored") * F.col("batch_all"))
    return ranged.join(F.broadcast(starts), ["column_name", "range"]).select(
        "column_name", F.try_divide(gap.cast("double"), F.col("batch_all").cast("double") * F.col("stored_all").cast("double")).alias("distance")).groupBy("column_name").agg(F.max("distance").alias("distance"))


def drift(counts: DataFrame) -> DataFrame:
    """Per column: the shares of nulls on both sides, and the distance of their values from 0 to 1.

    ``counts`` comes from :func:`value_counts`; it is read several times, so
    store it first.  The distance of text is half the summed difference of all
    values' shares; that of numbers and dates is the largest difference
    between shares of values at or below one.  It is null when a side has no value.
    """
    missing = F.col("text").isNull() & F.col("number").isNull()
    sides = counts.groupBy("column_name").agg(*(F.sum(F.when(c, F.col(s)).otherwise(0)).cast(WHOLE).alias(f"{s}_{name}")
                                                for s in ("batch", "stored") for name, c in (("null", missing), ("known", ~missing))))
    # One row a column.
    text = counts.where("text is not null").join(F.broadcast(sides), "column_name")
    moved = F.abs(F.col("batch").cast(WHOLE) * F.col("stored_known") - F.col("stored").cast(WHOLE) * F.col("batch_known"))
    distances = text.groupBy("column_name").agg(
        F.try_divide(F.sum(moved).cast("double") / 2, F.first(F.col("batch_known").cast("double") * F.col("stored_known").cast("double"))).alias("distance"))
    distances = distances.union(largest_gap(counts.where("number is not null")))
    share = lambda s: F.try_divide(F.col(f"{s}_null").cast("double"), (F.col(f"{s}_null") + F.col(f"{s}_known")).cast("double")).alias(f"{s}_null_share")
    return sides.join(distances, "column_name", "left").select("column_name", share("batch"), share("stored"), "distance")
