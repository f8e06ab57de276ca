"""Load monthly files one after another, each against the table the last left.

Files load in name order.  Each load runs the audit path's append on that
file's rows alone, so a key is inserted by the first file that carries a
valid clean row for it, and later files see it as stored.  The loop is
over file names (metadata); every step is a distributed Spark job whose
file filter is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.conform import FieldRule
from ..schema import FILE_COL
from ..sources.fact_table import FactTable
from ..sources.paths import remove_staged
from . import prepare as P
from .audit_load import rows_to_append

REPORT_SCHEMA = "src_file STRING, offered BIGINT, rejected BIGINT, held_back BIGINT, inserted BIGINT"


def sequential_file_loads(batch: DataFrame, table: FactTable, spec: list[FieldRule], work_dir: str) -> DataFrame:
    """Load each file of ``batch`` in turn into ``table``; one report row per file.

    A key is inserted by the first file (in name order) that carries a
    valid clean row for it, unless the table already holds it; later files
    then find it stored.  So every file's inserts are found in one pass over
    the whole batch (one key shuffle and one anti join with the stored
    keys, not one per file), staged by file, and the loop only appends each
    file's staged rows, committing each before the next file loads.
    Counts for all files come from one aggregation over the staged batch.
    """
    spark = batch.sparkSession
    stage_path = f"{work_dir}/staged"
    stage = P.audit_stage(batch, spec, stage_path)
    held = ~F.col("_rejected") & ~P.storable()
    counts = {r[FILE_COL]: r for r in stage.groupBy(FILE_COL).agg(
        F.count(F.lit(1)).alias("offered"),
        F.count_if(F.col("_rejected")).alias("rejected"),
        F.count_if(held).alias("held_back"),
    ).collect()}
    new_rows, _ = rows_to_append(stage, batch, table.keys(), table.max_index(), keep=(FILE_COL,))
    inserts_path = f"{work_dir}/inserts"
    # Ranges of files and rows, so that each file's inserts lie in a few large files.
    spread = new_rows.repartitionByRange(FILE_COL, "index")
    spread.write.mode("errorifexists").partitionBy(FILE_COL).parquet(inserts_path)
    inserts = spark.read.schema(new_rows.schema).parquet(inserts_path)
    report = []
    for name in sorted(counts):
        _, inserted = table.append(inserts.where(F.col(FILE_COL) == name).drop(FILE_COL))
        c = counts[name]
        report.append((name, c["offered"], c["rejected"], c["held_back"], inserted))
    for path in (stage_path, inserts_path):
        remove_staged(spark, path)
    return spark.createDataFrame(report, REPORT_SCHEMA)
