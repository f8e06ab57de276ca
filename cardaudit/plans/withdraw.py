"""Take delivered files back out of the fact table, as if they had never come."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.conform import FieldRule
from ..schema import FILE_COL, KEY, STORED_SCHEMA
from ..sources.fact_table import FactTable
from ..sources.paths import remove_staged
from . import prepare as P
from .audit_load import rows_to_append

#: The stored columns and the file that a row was loaded from, null for rows of older loads.
TRACED_SCHEMA = T.StructType([*STORED_SCHEMA.fields, T.StructField(FILE_COL, T.StringType())])


def withdraw_files(table: FactTable, files: str, delivered: DataFrame, spec: list[FieldRule], stage_path: str) -> int:
    """Remove the rows loaded from files whose name is like ``files``; returns how many there were.

    A key that they took passes to the earliest valid row of the other files
    in ``delivered``, if there is one, under a new index.  All other rows keep
    theirs.  The table is replaced once the new version is written, so a
    failure keeps the old one, and withdrawing again changes nothing.
    """
    rows = table.read()
    withdrawn = F.coalesce(F.col(FILE_COL).like(files), F.lit(False))
    gone = rows.where(withdrawn).select(KEY)
    count = gone.count()
    if count:
        left, others = rows.where(~withdrawn), delivered.where(~withdrawn)
        # Only rows with a key that has become free are converted.
        stage = P.audit_stage(others.join(gone, KEY, "left_semi"), spec, stage_path)
        heirs, _ = rows_to_append(stage, others, left.select(KEY), table.max_index(), keep=(FILE_COL,))
        table.replace(left.unionByName(heirs))
        remove_staged(table.spark, stage_path)
    return count
