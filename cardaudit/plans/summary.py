"""A stored summary of the fact table, kept current from the rows that each load appends.

Every stored summary records the version of the table that it covers.  An
update adds the rows of later commits alone, so a run that stops between the
load and the update leaves nothing out: the next one finds the summary behind
the table and adds what it lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import month_start
from ..functions.measures import fraud_aggs
from ..operators.conform import FieldRule
from ..schema import STORED_SCHEMA
from ..sources.fact_table import FactTable
from .audit_load import AuditResult, audit_and_load

TOTALS = [T.StructField("total_transactions", T.LongType()), T.StructField("total_fraud_cases", T.LongType()),
          T.StructField("total_stolen_amount", T.DecimalType(20, 2))]


def summarise(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Volume, fraud and loss per ``keys``: stored columns or ``txn_month``."""
    return rows.withColumn("txn_month", month_start()).groupBy(*keys).agg(*fraud_aggs())


class Summary:
    """Totals of the fact table per ``keys``, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...]):
        self.keys = keys
        fields = [T.StructField(k, T.DateType()) if k == "txn_month" else STORED_SCHEMA[k] for k in keys]
        covers = T.StructField("table_version", T.LongType())
        # The commit log keeps the largest table version of each write.
        self.stored = FactTable(spark, root, schema=T.StructType([*fields, *TOTALS, covers]), index_col=covers.name)

    def read(self) -> DataFrame:
        return self.stored.read().drop("table_version")

    def update(self, table: FactTable) -> bool:
        """Add the rows that ``table`` has gained since the last update; false if there are none.

        The table is summarised as a whole the first time and after a full refresh.
        """
        version, covered = table.version(), self.stored.max_index()
        known = bool(self.stored.commits())
        if known and covered == version:
            return False
        if known and not table.refreshed_after(covered):
            both = self.read().union(summarise(table.read_appended(after=covered), self.keys))
            rows = both.groupBy(*self.keys).agg(*(F.sum(f.name).cast(f.dataType).alias(f.name) for f in TOTALS))
        else:
            rows = summarise(table.read(), self.keys)
        self.stored.replace(rows.withColumn("table_version", F.lit(version).cast("long")))
        return True


def load_and_summarise(batch: DataFrame, table: FactTable, summary: Summary, spec: list[FieldRule], run_ts: str,
                       out_dir: str) -> AuditResult:
    """Load ``batch`` and update the stored summary, which first catches up with the table as it is."""
    summary.update(table)
    result = audit_and_load(batch, table, spec, run_ts, out_dir, digest=False)
    summary.update(table)
    return result
