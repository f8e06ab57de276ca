"""Profiles of the raw batch and of the stored table.

Each profile is one aggregation pass: per-column counts are computed as
conditional aggregates in a single ``agg`` and turned into rows with
``stack``, so a profile of 22 columns costs one scan, not 22.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate
from math import inf
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions import formatting as fmt
from ..schema import FILE_COL, RAW_FIELDS, ROW_COL
from ..sources.tables import small_table

HIGH_VALUE_THRESHOLD = 1000


def table_shape(batch: DataFrame, not_file_columns: tuple[str, ...] = (FILE_COL,)) -> DataFrame:
    """Row count and the number of columns the files deliver (index included)."""
    n_cols = len([c for c in batch.columns if c not in not_file_columns])
    return batch.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(n_cols).cast("int").alias("columns"))


def column_profile(batch: DataFrame, fields=RAW_FIELDS) -> DataFrame:
    """Per raw field: the type a reader would infer and the non-missing count.

    A value is present unless null or a null token (blank text counts as
    present).  Over present values, trimmed: 'integer' if all are signed
    digits within 64 bits, else 'float' if all are numerals, else 'string';
    'float' when no value is present (an all-missing column reads as float).
    """
    fields = [f for f in fields if f in batch.columns]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f)
        here = c.isNotNull() & ~C.is_null_token(c)
        aggs += [
            F.count_if(here).alias(f"n{i}"),
            F.count_if(here & C.parse_integer(c, "bigint").isNotNull()).alias(f"i{i}"),
            F.count_if(here & C.is_numeral(c)).alias(f"f{i}"),
        ]
    one = batch.agg(*aggs)
    stack = ", ".join(f"'{f}', n{i}, i{i}, f{i}" for i, f in enumerate(fields))
    rows = one.selectExpr(f"stack({len(fields)}, {stack}) AS (column_name, non_null, n_int, n_num)")
    inferred = (
        F.when(F.col("non_null") == 0, "float")
        .when(F.col("n_int") == F.col("non_null"), "integer")
        .when(F.col("n_num") == F.col("non_null"), "float")
        .otherwise("string")
    )
    return rows.select("column_name", inferred.alias("inferred_type"), F.col("non_null").cast("bigint"))


#: Values kept by a quantile sketch, which misses a rank by far less than ``RANK_ERROR`` of the rows.
SKETCH_SIZE, RANK_ERROR = 4_000, 0.002
#: Rows around a quantile whose distinct values are brought to the driver.
NEAR_ROWS = 200_000


def quantile_sketch(x: Column) -> Column:
    return F.kll_sketch_agg_double(x, F.lit(SKETCH_SIZE))


def exact_quantiles(values: DataFrame, at: tuple[float, ...], rows: int, sketch: bytearray, error: float = RANK_ERROR) -> list[float]:
    """Quantiles of the column ``x``, interpolated between the two rows nearest to position p x (rows - 1).

    ``at`` ascends, and ``sketch`` is one of all ``rows`` values, none of them
    null.  It gives a narrow range around each quantile.  One pass then counts
    the rows outside the ranges and the distinct values inside, which tell the
    wanted rows exactly.  Ranges that hold too many rows are sketched again.
    """
    x, spots = F.col("x"), [p * (rows - 1) for p in at]
    known = [(sketch, 0, rows)] * len(at)  # a sketch of some range, the rows below it and the rows in it
    while True:
        ends = [F.kll_sketch_get_quantile_double(F.lit(part), F.lit(min(max((int(s) + (miss > 0) - below) / size + miss, 0.0), 1.0)))
                for s, (part, below, size) in zip(spots, known) for miss in (-error, error)]
        bounds = values.sparkSession.sql("SELECT 1").select(*ends).first()
        ranges = list(zip(bounds[::2], bounds[1::2]))
        if max(size for _, _, size in known) * 2 * error <= NEAR_ROWS:
            break
        inner = [F.when(x.between(*r), x) for r in ranges]
        found = values.agg(*(F.struct(quantile_sketch(v), F.count_if(x < r[0]), F.count(v)) for v, r in zip(inner, ranges))).first()
        if any(not below <= s < below + size - 1 for s, (_, below, size) in zip(spots, found)) or list(map(tuple, found)) == known:
            break
        known = list(map(tuple, found))
    near = reduce(or_, (x.between(*r) for r in ranges))
    passed = sum(((x > high).cast("int") for _, high in ranges), F.lit(0))
    counts = values.groupBy(F.when(near, x).alias("x"), F.when(~near, passed).alias("passed")).agg(F.count(F.lit(1)).alias("n")).collect()
    inside = sorted((r.x, r.n) for r in counts if r.passed is None)
    upto = list(accumulate(n for _, n in inside))
    out = []
    for i, spot in enumerate(spots):
        outside = sum(r.n for r in counts if r.passed is not None and r.passed <= i)
        two = [bisect_right(upto, row - outside) for row in (int(spot), min(int(spot) + 1, rows - 1))]
        if int(spot) < outside or max(two) == len(inside) or inside[two[1]][0] > ranges[i][1]:
            return exact_quantiles(values, at, rows, sketch, 4 * error)  # the sketch missed the range
        low, high = (inside[k][0] for k in two)
        out.append(low if low in (high, -inf) or spot == int(spot) else low + (high - low) * (spot - int(spot)))
    return out


def describe_amount(batch: DataFrame, amount: str = "amt") -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles, max.

    Only amounts that parse as numerals count.  The mean divides an exact
    decimal sum, so it does not depend on the order rows are added in;
    amounts too large for the exact type fall back to the floating mean.
    """
    x, exact = C.parse_numeral_double(F.col(amount)), C.parse_numeral(F.col(amount))
    total = F.when(F.count(exact) == F.count(x), F.try_sum(exact))
    one = batch.agg(
        F.count(x).alias("count"), F.coalesce(total.cast("double") / F.count(x), F.avg(x)).alias("mean"),
        F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"), quantile_sketch(x).alias("sketch")).first()
    at = (0.25, 0.5, 0.75)
    values = batch.select(x.alias("x")).where("x is not null")
    quartiles = exact_quantiles(values, at, one["count"], one.sketch) if one["count"] else [None] * len(at)
    return small_table(
        batch.sparkSession, [(one["count"], one.mean, one.std, one.min, *quartiles, one.max)],
        "count long, mean double, std double, min double, p25 double, p50 double, p75 double, max double")


def class_distribution(batch: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Counts and unrounded shares of labels '0' and '1', named by value."""
    t = C.trimmed(F.col(label))
    counted = batch.where(t.isin("0", "1")).groupBy(t.alias("_v")).agg(F.count(F.lit(1)).alias("total_records"))
    # The window runs over at most two aggregated rows.
    share = F.col("total_records") * F.lit(100.0) / F.sum("total_records").over(Window.partitionBy())
    name = F.when(F.col("_v") == "0", "Legitimate (0)").otherwise("Fraudulent (1)")
    return counted.select(name.alias("class"), "total_records", share.alias("percentage"))


def high_value_fraud_rate(batch: DataFrame, threshold=HIGH_VALUE_THRESHOLD,
                          amount: str = "amt", label: str = "is_fraud") -> DataFrame:
    """Rows above the threshold and 100 x their mean label (labels '0'/'1' only)."""
    t = C.trimmed(F.col(label))
    y = F.when(t.isin("0", "1"), t.cast("int"))
    above = batch.where(C.numeral_compare(F.col(amount), ">", threshold))
    one = above.agg(F.count(F.lit(1)).alias("high_value_rows"), (F.avg(y) * 100).alias("fraud_rate_percentage"))
    return one.select(
        "high_value_rows", "fraud_rate_percentage",
        fmt.format_percent(F.col("fraud_rate_percentage")).alias("fraud_rate_text"),
    )


def stored_column_profile(df: DataFrame) -> DataFrame:
    """Per stored column in table order: declared type name and non-null count."""
    names = df.columns
    types = [f.dataType.simpleString().upper() for f in df.schema.fields]
    types = ["INT" if t == "INTEGER" else t for t in types]
    one = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(names)])
    stack = ", ".join(f"'{c}', '{t}', n{i}" for i, (c, t) in enumerate(zip(names, types)))
    return one.selectExpr(f"stack({len(names)}, {stack}) AS (column_name, data_type, non_null)")


def late_arrivals_by_file(batch: DataFrame, ts: str = "trans_date_trans_time") -> DataFrame:
    """Per file: rows, unparsed times, rows before the file's month, max days late.

    The file month comes from the name (``tx_YYYY_MM_...``); a file named
    otherwise has no late rows.
    """
    def part(i: int):
        return F.regexp_extract(F.col(FILE_COL), r"tx_(\d{4}_\d{2})", i)

    start = F.concat(F.translate(part(1), "_", "-"), F.lit("-01")).try_cast("timestamp_ntz")
    t = C.parse_timestamp(F.col(ts))
    late = t.isNotNull() & (t < start)
    days = F.when(late, F.extract(F.lit("DAY"), start - t))
    return batch.groupBy(FILE_COL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("unparsed_times"),
        F.count_if(late).alias("late_rows"),
        F.max(days).cast("int").alias("max_days_late"),
    )


def preview_rows(batch: DataFrame, columns: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by position (src_file, row_idx) of chosen columns.

    Planned as a per-task top-n, so previewing a huge batch reads it once
    and keeps only n rows per task.
    """
    return batch.orderBy(FILE_COL, "row_idx").limit(n).select(*columns)


def duplicate_content_by_file(batch: DataFrame) -> DataFrame:
    """Per file: rows, lines, lines copied from the same node's file before, and copies within the file.

    Rows at the same position are one line, read more than once.  Lines are
    counted per file and content first, so a file full of blank lines is one row.
    """
    fields = [c for c in RAW_FIELDS if c in batch.columns]
    content = F.sha2(F.to_json(F.struct(*fields)), 256).alias("content")
    lines = batch.groupBy(FILE_COL, ROW_COL, content).agg(F.count(F.lit(1)).alias("read"))
    found = lines.groupBy(FILE_COL, "content").agg(F.count(F.lit(1)).alias("lines"), F.sum("read").alias("rows"))
    part = lambda i: F.regexp_extract(FILE_COL, r"^tx_(\d{4}_\d{2})_(.+)\.csv$", i)
    # One row per file.
    files = batch.select(FILE_COL).distinct().where(part(1) != "").select(
        FILE_COL, F.lag(FILE_COL).over(Window.partitionBy(part(2)).orderBy(part(1))).alias("before"))
    earlier = found.select(F.col(FILE_COL).alias("before"), "content", F.lit(True).alias("copied"))
    both = found.join(files, FILE_COL, "left").join(earlier, ["before", "content"], "left")
    return both.groupBy(FILE_COL).agg(
        F.sum("rows").alias("rows"), F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("copied"), F.col("lines")).otherwise(0)).alias("copies_of_previous"),
        F.sum(F.when(F.col("copied"), 0).otherwise(F.col("lines") - 1)).alias("copies_within"))
