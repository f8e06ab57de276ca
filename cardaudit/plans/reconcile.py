"""Account for every batch row: rejected, invalid, stored, repeated or inserted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.conform import FieldRule
from ..schema import KEY
from ..sources.paths import remove_staged
from . import prepare as P

def load_reconciliation(batch: DataFrame, stored_keys: DataFrame, spec: list[FieldRule],
                        stage_path: str) -> DataFrame:
    """One row per occurring outcome with its row count; counts add up to the batch.

    rejected: fails a quality rule; invalid: missing key or a field that does
    not convert; already_stored: key in the table; inserted: the earliest
    remaining row of its key; repeated_in_batch: the key's other rows.

    Rows settled by the rules never take part in a key shuffle, and the
    others are counted per key before it, so a key that is sent very often is
    one row.  Converted rows are staged at ``stage_path`` and deleted at the end.
    """
    early = (
        F.when(F.col("_rejected"), "rejected")
        .when(F.col(KEY).isNull() | (F.size("problems") > 0), "invalid")
    )
    typed = P.audit_stage(batch, spec, stage_path).select(KEY, early.alias("outcome"))
    settled = typed.where("outcome is not null").groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    per_key = typed.where("outcome is null").groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    stored = stored_keys.select(KEY, F.lit(True).alias("_stored"))
    keyed = per_key.join(stored, KEY, "left").agg(
        F.sum(F.when(F.col("_stored"), F.col("n"))).alias("already_stored"),
        F.sum(F.when(F.col("_stored").isNull(), F.col("n") - 1)).alias("repeated_in_batch"),
        F.count_if(F.col("_stored").isNull()).alias("inserted"),
    ).selectExpr("stack(3, 'already_stored', already_stored, 'repeated_in_batch', repeated_in_batch, "
                 "'inserted', inserted) AS (outcome, rows)").where("rows > 0")
    counts = settled.union(keyed).collect()
    remove_staged(batch.sparkSession, stage_path)
    return batch.sparkSession.createDataFrame(counts, "outcome string, rows bigint")
