"""Transform a batch and replace the fact table with it (full refresh).

Steps: mark copies (rows equal in all 22 fields, the earliest by position
is the original) with one shuffle on the field values, shared by the two
outputs; write the quarantine (later copies and non-positive amounts, each
once, with the high-value flag); keep one row per set of copies; convert
to the stored types, holding back rows with a missing key or invalid field;
keep the earliest valid row of a repeated key and report the later ones as
held back too; cut times to whole seconds;
number rows; replace the table only after the new version is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import TIME, truncate_to_second
from ..operators import keys as KY
from ..operators import quality as Q
from ..operators.conform import FieldRule
from ..sources.csv_files import write_csv_sink
from ..schema import FILE_COL, KEY, ROW_COL
from ..sources.fact_table import FactTable
from ..sources.paths import remove_staged
from . import prepare as P


@dataclass
class RefreshResult:
    quarantine_path: str | None = None
    held_back_path: str | None = None
    table_path: str | None = None
    stored_rows: int = 0


def refresh_rows(ranked: DataFrame, batch: DataFrame, spec: list[FieldRule], stage_path: str,
                 threshold=Q.HIGH_VALUE_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """(new table rows, held-back rows) from a batch carrying ``_copy_rank``."""
    originals = ranked.where(F.col("_copy_rank") == 1).drop("_copy_rank")
    typed = P.staged(P.typed_rows(originals, spec, threshold), stage_path)
    valid, held = P.split_valid(typed)
    one_per_key = KY.earliest_row_per_key(valid).withColumn(TIME, truncate_to_second(F.col(TIME)))
    repeated = KY.later_rows_per_key(valid).select(
        FILE_COL, ROW_COL, KEY, "problems", F.lit(f"repeated {KEY}").alias("reason"))
    return P.stored_layout(P.with_index(one_per_key, batch, 0)), held.union(repeated)


def full_refresh_load(batch: DataFrame, table: FactTable, spec: list[FieldRule], out_dir: str,
                      threshold=Q.HIGH_VALUE_THRESHOLD) -> RefreshResult:
    """Run the transform path and replace ``table``; an empty batch is a no-op."""
    result = RefreshResult()
    if batch.isEmpty():
        return result
    ranked = Q.with_copy_rank(batch)
    quarantine = (
        ranked.where((F.col("_copy_rank") > 1) | Q.amount_not_positive())
        .drop("_copy_rank")
        .withColumn("high_value_risk", Q.high_value_flag(threshold=threshold))
    )
    result.quarantine_path = f"{out_dir}/quarantine"
    write_csv_sink(quarantine, result.quarantine_path)
    stage = f"{out_dir}/staged"
    rows, held = refresh_rows(ranked, batch, spec, stage, threshold)
    result.held_back_path = f"{out_dir}/held_back"
    write_csv_sink(held.drop("problems"), result.held_back_path)
    result.table_path, result.stored_rows = table.replace(rows)
    remove_staged(batch.sparkSession, stage)
    return result
