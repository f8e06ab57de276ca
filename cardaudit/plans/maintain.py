"""Keep stored tables in order: create the fact table, fill in missing flags, report the largest losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.measures import loss_sum
from ..operators.conform import FieldRule
from ..operators.keys import drop_stored_keys
from ..operators.quality import HIGH_VALUE_THRESHOLD
from ..schema import KEY, STORED_SCHEMA
from ..sources.csv_files import write_csv_sink
from ..sources.fact_table import FactTable
from ..sources.month_store import rewrite_months


def schema_of(spec: list[FieldRule]) -> T.StructType:
    """The table's columns in position order with their types."""
    return T._parse_datatype_string(", ".join(f"`{r.column_name}` {r.spark_type}" for r in spec))


def load_under_limits(rows: DataFrame, table: FactTable, spec: list[FieldRule], refused_path: str) -> int:
    """Append the rows that keep the spec's limits and whose key is new; report the others.

    A text over its length limit or a null in a required column refuses the
    row.  Of rows that share a key the one with the smallest index is stored.
    Returns the number of rows added.
    """
    faults = [F.when(F.col(r.column_name).isNull(), F.lit(f"{r.column_name} is missing")) for r in spec if not r.nullable]
    faults += [F.when(F.length(r.column_name) > r.max_length, F.lit(f"{r.column_name} is too long")) for r in spec if r.max_length]
    checked = rows.select(*table.schema.names, F.concat_ws("; ", *faults).alias("reason"))
    write_csv_sink(checked.where("reason <> ''").select("index", KEY, "reason"), refused_path)
    fits = checked.where("reason = ''")
    others = [c for c in table.schema.names if c != KEY]
    first = fits.groupBy(KEY).agg(F.min_by(F.struct(*others), "index").alias("row")).select(KEY, "row.*")
    return table.append(drop_stored_keys(first, table.keys()))[1]


def backfill_risk_flag(spark: SparkSession, path: str, threshold: int = HIGH_VALUE_THRESHOLD) -> list:
    """Set missing high-value flags from the amount in a table stored by month; stored flags stay.

    Only months that lack flags are rewritten.  Returns them.
    """
    flag = F.when(F.col("amt") > threshold, 1).otherwise(0)
    return rewrite_months(spark, path, STORED_SCHEMA, F.col("high_value_risk").isNull(), {"high_value_risk": F.coalesce("high_value_risk", flag)})


def largest_losses(rows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories and hours with the largest fraud loss, ranked within their section."""
    measures = [F.count(F.lit(1)).alias("transactions"), F.sum("is_fraud").cast("bigint").alias("cases"), loss_sum().alias("loss")]

    def section(name: str, group) -> DataFrame:
        top = rows.groupBy(group.alias("value")).agg(*measures).orderBy(F.desc("loss"), F.asc_nulls_first("value")).limit(k)
        # At most k rows remain to be numbered.
        ordered = top.agg(F.array_sort(F.collect_list(F.struct(
            (-F.col("loss")).alias("order"), F.col("value").isNotNull().alias("named"), "value", "transactions", "cases", "loss"))).alias("rows"))
        return ordered.select(F.posexplode("rows").alias("at", "r")).select(
            F.lit(name).alias("section"), (F.col("at") + 1).alias("rank"), F.col("r.value").cast("string").alias("label"),
            "r.transactions", "r.cases", "r.loss")

    return section("category", F.col("category")).union(section("hour", F.hour("trans_date_trans_time")))
