"""Quality rules, the issue ledger, clean rows, copies and quarantine.

Each rule is a named, null-safe boolean Column over the raw batch.  All
rules are evaluated in one projection; the ledger is produced from that
same projection with ``inline`` over an array of per-rule structs, so an
audit never shuffles.  Copies (rows equal in all 22 data fields, nulls
matching) are found with one hash-partitioned shuffle on the field values.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..schema import FILE_COL, KEY, RAW_FIELDS, ROW_COL

HIGH_VALUE_THRESHOLD = 1000
#: Parts over which one set of copies is dealt.
SALTS = 64
#: Repeated content hashes, 8 bytes each, that are sent to every task; more are joined by a shuffle.
BROADCAST_HASHES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """A quality rule: a failing condition and what the ledger records."""

    error_type: str
    column_name: str
    fails: Callable[[], Column]
    invalid_value: Callable[[], Column]


def amount_not_positive(amount: str = "amt") -> Column:
    """Amount parses to a number <= 0; missing or unparseable amounts pass."""
    return C.numeral_compare(F.col(amount), "<=", 0)


def amount_text(amount: str = "amt") -> Column:
    """Parsed amount rounded half away from zero to cents, as text ('-150.75')."""
    return C.parse_numeral(F.col(amount), "decimal(38,2)").cast("string")


# The three rules of the audit: label, column and the value the ledger records.
STANDARD_RULES = (
    Rule("Negative/Zero Amount", "amt", amount_not_positive, amount_text),
    Rule("Missing Credit Card Number", "cc_num",
         lambda: C.is_missing(F.col("cc_num")), lambda: F.lit("NULL/EMPTY")),
    Rule("Missing Category Classification", "category",
         lambda: C.is_missing(F.col("category")), lambda: F.lit("NULL")),
)


def rule_flag(i: int) -> str:
    return f"_fails_{i}"


def with_rule_flags(batch: DataFrame, rules=STANDARD_RULES) -> DataFrame:
    """Add one boolean column per rule and ``_rejected`` (fails any)."""
    flags = {rule_flag(i): r.fails() for i, r in enumerate(rules)}
    out = batch.withColumns(flags)
    any_failed = F.lit(False)
    for name in flags:
        any_failed = any_failed | F.col(name)
    return out.withColumn("_rejected", any_failed)


def row_reference(batch: DataFrame, key: str = KEY) -> Column:
    """The row's key as given, or ``ROW_<index>`` when the batch has no key column."""
    if key in batch.columns:
        return F.col(key)
    return F.concat(F.lit("ROW_"), F.col(ROW_COL).cast("string"))


def issue_ledger(batch: DataFrame, run_ts: str, rules=STANDARD_RULES, key: str = KEY) -> DataFrame:
    """One record per row and failed rule (a row failing three rules gives three).

    Columns: src_file, row_idx, transaction_id, error_type, column_name,
    invalid_value, timestamp.  ``run_ts`` is the audit time, taken once per
    run so every record of a run carries the same value.
    """
    ref = row_reference(batch, key)
    records = F.array(*[
        F.when(r.fails(), F.struct(
            ref.alias("transaction_id"),
            F.lit(r.error_type).alias("error_type"),
            F.lit(r.column_name).alias("column_name"),
            r.invalid_value().alias("invalid_value"),
        ))
        for r in rules
    ])
    any_failed = F.lit(False)
    for r in rules:
        any_failed = any_failed | r.fails()
    # Only failing rows (few) are expanded; a rule a row passes yields a null
    # record, dropped right after.  All of it stays in generated code.
    return (
        batch.where(any_failed)
        .select(FILE_COL, ROW_COL, F.inline(records))
        .where(F.col("error_type").isNotNull())
        .withColumn("timestamp", F.lit(run_ts))
    )


def clean_rows(batch: DataFrame, rules=STANDARD_RULES) -> DataFrame:
    """Rows failing no rule, unchanged; copies stay (no deduplication)."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & ~r.fails()
    return batch.where(cond)


def high_value_flag(amount: str = "amt", threshold=HIGH_VALUE_THRESHOLD) -> Column:
    """1 when the parsed amount exceeds the threshold before rounding, else 0."""
    return C.numeral_compare(F.col(amount), ">", threshold).cast("int")


def data_fields(batch: DataFrame) -> list[str]:
    """The data fields compared to find copies: all but the position columns."""
    return [c for c in RAW_FIELDS if c in batch.columns]


def repeated_content(batch: DataFrame, content: Column) -> DataFrame:
    """Content hashes that several rows have, as the column ``_content``, sent to every task if they are few."""
    counts = batch.groupBy(content.alias("_content")).agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where("n > 1").select("_content")
    found = repeated.limit(BROADCAST_HASHES + 1).toArrow()
    if found.num_rows > BROADCAST_HASHES:
        return repeated
    return F.broadcast(batch.sparkSession.createDataFrame(found))


def with_copy_rank(batch: DataFrame) -> DataFrame:
    """Add ``_copy_rank``: 1 for the earliest row of each set of copies, 2 for the others.

    Copies are equal in every data field (nulls match); the earliest by
    (src_file, row_idx) is the original.  Content hashes are counted first.
    Only rows whose hash repeats can be copies and are compared by their
    fields; all others are originals and stay where they are.  A set of copies
    is first dealt over ``SALTS`` parts, whose earliest rows then meet, so even
    a dump full of blank lines is never gathered in one task.
    """
    fields = data_fields(batch)
    content = F.xxhash64(*(F.coalesce(f, F.lit("\0")) for f in fields))
    repeated = repeated_content(batch, content).withColumn("_suspect", F.lit(True))
    marked = batch.withColumn("_content", content).join(repeated, "_content", "left").drop("_content")
    unique = marked.where("_suspect is null").drop("_suspect").withColumn("_copy_rank", F.lit(1))
    suspects = marked.where("_suspect").drop("_suspect")
    salted = suspects.withColumn("_salt", F.pmod(F.xxhash64(FILE_COL, ROW_COL), F.lit(SALTS)))
    in_part = Window.partitionBy(*fields, "_salt").orderBy(FILE_COL, ROW_COL)
    ranked = salted.withColumn("_copy_rank", F.row_number().over(in_part))
    first = ranked.where("_copy_rank = 1").drop("_copy_rank", "_salt")
    rank = F.row_number().over(Window.partitionBy(*fields).orderBy(FILE_COL, ROW_COL))
    later = ranked.where("_copy_rank > 1").drop("_copy_rank", "_salt")
    return (unique.union(first.withColumn("_copy_rank", F.least(rank, F.lit(2))))
            .union(later.withColumn("_copy_rank", F.lit(2))))


def quarantine_rows(batch: DataFrame, threshold=HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Later copies and rows whose amount parses <= 0, each once, flagged."""
    ranked = with_copy_rank(batch)
    return (
        ranked.where((F.col("_copy_rank") > 1) | amount_not_positive())
        .drop("_copy_rank")
        .withColumn("high_value_risk", high_value_flag(threshold=threshold))
    )


def key_violations(batch: DataFrame, key: str = KEY) -> DataFrame:
    """Keys that are missing or carried by more than one distinct row.

    Distinct rows are first reduced by their content; then distinct rows
    are counted per key (exact text), all missing keys in one null group.
    """
    distinct = batch.select(*data_fields(batch)).distinct()
    keyed = distinct.select(F.when(~C.is_missing(F.col(key)), F.col(key)).alias(key))
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1))


def batch_metrics(batch: DataFrame, rules=STANDARD_RULES) -> DataFrame:
    """One row of batch counts for both the audit and the transform path.

    raw_rows, issue_records, rejected_rows, clean_rows, later_copies,
    quarantined_rows, deduplicated_rows.  Copies are found with one
    aggregation on the field values (partial aggregation map-side); all
    other counts come from the same pass.
    """
    flagged = with_rule_flags(batch, rules)
    n_rules = len(rules)
    issue_count = sum(F.col(rule_flag(i)).cast("int") for i in range(n_rules))
    per_row = flagged.select(
        *data_fields(batch),
        issue_count.alias("_issues"),
        F.col("_rejected").cast("int").alias("_rej"),
        amount_not_positive().cast("int").alias("_nonpos"),
    )
    groups = per_row.groupBy(*data_fields(batch)).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_issues").alias("issues"),
        F.sum("_rej").alias("rejected"),
        F.max("_nonpos").alias("nonpos"),
    )
    # Copies share every field, so non-positive amounts hold for the whole set:
    # a set of n copies quarantines n - 1 later copies, or all n when non-positive.
    return groups.agg(
        F.sum("n").alias("raw_rows"),
        F.sum("issues").alias("issue_records"),
        F.sum("rejected").alias("rejected_rows"),
        (F.sum("n") - F.sum("rejected")).alias("clean_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("later_copies"),
        F.sum(F.when(F.col("nonpos") == 1, F.col("n")).otherwise(F.col("n") - 1)).alias("quarantined_rows"),
        F.count(F.lit(1)).alias("deduplicated_rows"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "raw_rows", "issue_records", "rejected_rows", "clean_rows", "later_copies",
        "quarantined_rows", "deduplicated_rows")])


def issue_summary(ledger: DataFrame) -> DataFrame:
    """Per rule over past ledgers: records, distinct transactions, run dates."""
    return ledger.groupBy("error_type", "column_name").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct(F.substring("timestamp", 1, 10)).alias("runs"),
    )


def issue_trend_by_run(ledger: DataFrame) -> DataFrame:
    """Records and distinct transactions per audit run date and rule."""
    return (
        ledger.withColumn("run_date", F.substring("timestamp", 1, 10))
        .groupBy("run_date", "error_type")
        .agg(F.count(F.lit(1)).alias("issues"),
             F.count_distinct("transaction_id").alias("transactions"))
    )
