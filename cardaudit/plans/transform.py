"""Transform a batch: parse times, flag high values, mark and drop copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators import quality as Q
from ..schema import FILE_COL, KEY, ROW_COL
from ..sources.csv_files import write_csv_sink


def transform_batch(batch: DataFrame, quarantine_path: str | None = None,
                    threshold=Q.HIGH_VALUE_THRESHOLD) -> DataFrame:
    """One row per set of copies (the earliest), with the quarantine mark.

    Columns: src_file, row_idx, trans_num, parsed time, amt text,
    high_value_risk, quarantined (amount parses <= 0; such rows stay).
    When ``quarantine_path`` is given, later copies and non-positive
    amounts are written there from the same copy marking.
    """
    ranked = Q.with_copy_rank(batch)
    if quarantine_path is not None:
        quarantine = (
            ranked.where((F.col("_copy_rank") > 1) | Q.amount_not_positive())
            .drop("_copy_rank")
            .withColumn("high_value_risk", Q.high_value_flag(threshold=threshold))
        )
        write_csv_sink(quarantine, quarantine_path)
    return ranked.where(F.col("_copy_rank") == 1).select(
        FILE_COL, ROW_COL, KEY,
        C.parse_timestamp(F.col("trans_date_trans_time")).alias("trans_date_trans_time"),
        "amt",
        Q.high_value_flag(threshold=threshold).alias("high_value_risk"),
        Q.amount_not_positive().alias("quarantined"),
    )
