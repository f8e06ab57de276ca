"""Ready-to-run jobs: each takes a session and a folder of Parquet tables.

The folder holds ``txn_landing`` (raw monthly rows as text),
``txn_history`` (the stored fact table), ``dq_issue_log`` (ledgers of past
audits) and ``field_spec`` (the stored column spec).  Each job returns a
DataFrame; jobs that load or write put their output in a new folder under
the session's shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import analytics as A
from .operators import cards
from .operators import conform as conforming
from .operators import drift
from .operators import keys as KY
from .operators import profiling as PR
from .operators import quality as Q
from .operators import rings, segments
from .operators.conform import conform, read_field_spec, schema_gate
from .plans import audit_load, maintain, prepare, reconcile, refresh, sequential, summary, transform, withdraw
from .sources import month_store
from .sources import tables as TB
from .sources.csv_files import read_csv_sink, write_csv_sink
from .sources.fact_table import FactTable
from .sources.paths import remove_staged
from .sources.workspace import new_run_dir
from .schema import LEDGER_SCHEMA, STORED_SCHEMA

AUDIT_RUN_TS = "2025-07-01 06:00:00"


# Reports on the stored fact table -------------------------------------------------

def fraud_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_category(TB.history(spark, tables_dir))


def fraud_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_hour(TB.history(spark, tables_dir))


def fraud_top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_top_states(TB.history(spark, tables_dir))


def fraud_rate_top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_rate_top_states(TB.history(spark, tables_dir))


def fraud_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_gender(TB.history(spark, tables_dir))


def fraud_by_risk_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_risk_flag(TB.history(spark, tables_dir))


def amount_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.amount_by_label(TB.history(spark, tables_dir))


def amount_by_label_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.amount_by_label(TB.history(spark, tables_dir), "category")


def fraud_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_age_group(TB.history(spark, tables_dir))


def fraud_by_age_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_age_group(TB.history(spark, tables_dir), "gender")


def top_fraud_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_fraud_categories(TB.history(spark, tables_dir))


def top_fraud_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_fraud_hours(TB.history(spark, tables_dir))


def fraud_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_city(TB.history(spark, tables_dir))


def fraud_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_trend(TB.history(spark, tables_dir), "day")


def fraud_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_trend(TB.history(spark, tables_dir), "month")


def fraud_by_city_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_city_size(TB.history(spark, tables_dir))


def fraud_ticket_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_ticket_size(TB.history(spark, tables_dir), "gender")


def late_night_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.late_night_segment(TB.history(spark, tables_dir))


def high_value_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.high_value_segment(TB.history(spark, tables_dir))


def fraud_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_job(TB.history(spark, tables_dir))


def fraud_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_top_merchants(TB.history(spark, tables_dir))


def fraud_by_category_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_category_hour(TB.history(spark, tables_dir))


def fraud_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_state_month(TB.history(spark, tables_dir))


def fraud_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fraud_by_category_month(TB.history(spark, tables_dir))


def card_fraud_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.card_fraud_exposure(TB.history(spark, tables_dir))


def high_value_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.high_value_threshold_sweep(TB.history(spark, tables_dir))


def high_value_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.high_value_rows(TB.history(spark, tables_dir))


def amount_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.amount_quartiles_approx(TB.history(spark, tables_dir))


def distinct_cards_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_cards_approx(TB.history(spark, tables_dir))


def executive_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.executive_digest(TB.history(spark, tables_dir))


def monthly_digest(spark: SparkSession, tables_dir: str,
                   start: str = "2024-12-01 00:00:00", end: str = "2025-01-01 00:00:00") -> DataFrame:
    return A.monthly_digest(TB.history(spark, tables_dir), start, end)


def stored_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.stored_column_profile(TB.history(spark, tables_dir))


def fraud_segment_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten combinations of conditions that hold the most excess fraud, one after another."""
    path = f"{new_run_dir(spark, 'fraud_segment_search')}/counts"
    segments.condition_counts(TB.history(spark, tables_dir)).write.parquet(path)
    found = segments.fraud_segments(spark.read.parquet(path))
    remove_staged(spark, path)
    return found


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defrauded cards in rings, linked by fraud at the same merchant and state."""
    return rings.fraud_rings(TB.history(spark, tables_dir), new_run_dir(spark, "fraud_rings"))


# Raw batch: quality, keys and profiles ---------------------------------------------

def issue_ledger(spark: SparkSession, tables_dir: str, run_ts: str = AUDIT_RUN_TS) -> DataFrame:
    """Write the batch's issue ledger as headed CSV and read it back."""
    path = f"{new_run_dir(spark, 'issue_ledger')}/ledger"
    write_csv_sink(Q.issue_ledger(TB.landing(spark, tables_dir), run_ts), path)
    return read_csv_sink(spark, path, LEDGER_SCHEMA)


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.clean_rows(TB.landing(spark, tables_dir))


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the batch's quarantine as headed CSV and read it back."""
    path = f"{new_run_dir(spark, 'quarantine_rows')}/quarantine"
    rows = Q.quarantine_rows(TB.landing(spark, tables_dir))
    write_csv_sink(rows, path)
    return read_csv_sink(spark, path, rows.schema)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows of the raw batch, to check a delivery by eye."""
    return PR.preview_rows(TB.read_table(spark, tables_dir, "txn_landing"), ["trans_date_trans_time", "cc_num", "merchant", "amt"])


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.key_violations(TB.landing(spark, tables_dir))


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.batch_metrics(TB.landing(spark, tables_dir))


def first_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return KY.first_per_key(TB.landing(spark, tables_dir))


def new_keys_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = TB.landing(spark, tables_dir).select("src_file", "row_idx", "trans_num")
    return KY.new_keys_only(batch, TB.history(spark, tables_dir))


def resent_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return KY.resent_key_conflicts(TB.landing(spark, tables_dir), TB.history(spark, tables_dir))


def issue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.issue_summary(TB.issue_log(spark, tables_dir))


def issue_trend_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.issue_trend_by_run(TB.issue_log(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.table_shape(TB.landing(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.column_profile(TB.landing(spark, tables_dir))


def describe_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.describe_amount(TB.landing(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.class_distribution(TB.landing(spark, tables_dir))


def high_value_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.high_value_fraud_rate(TB.landing(spark, tables_dir))


def late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.late_arrivals_by_file(TB.landing(spark, tables_dir))


def schema_gate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    return schema_gate(TB.landing(spark, tables_dir), spec)


def typed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows converted to the stored types with their problem lists."""
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    return conform(TB.landing(spark, tables_dir), spec)


def refused_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, which fields keep accepted rows out of the stored table."""
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    path = f"{new_run_dir(spark, 'refused_rows_report')}/typed"
    typed = prepare.staged(conform(Q.clean_rows(TB.landing(spark, tables_dir)), spec), path)
    return _kept(conforming.refused_rows_report(typed, spec), path)


def batch_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column's values in the landing batch have moved from the stored table's."""
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    run, batch = new_run_dir(spark, "batch_drift_report"), TB.landing(spark, tables_dir)
    typed = prepare.staged(conform(batch, spec), f"{run}/typed")
    counts = drift.value_counts(typed, TB.history(spark, tables_dir), drift.compared_fields(batch, spec))
    return _kept(drift.drift(prepare.staged(counts, f"{run}/counts")), f"{run}/typed", f"{run}/counts")


def _kept(report: DataFrame, *staged: str) -> DataFrame:
    """A report of a few rows, without the staged rows that it was made from."""
    rows = report.collect()
    for path in staged:
        remove_staged(report.sparkSession, path)
    return TB.small_table(report.sparkSession, rows, report.schema)


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    stage = f"{new_run_dir(spark, 'load_reconciliation')}/staged"
    return reconcile.load_reconciliation(TB.landing(spark, tables_dir), TB.history(spark, tables_dir), spec, stage)


# Loads and stores --------------------------------------------------------------------

def transform_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "transform_batch")
    return transform.transform_batch(TB.landing(spark, tables_dir), quarantine_path=f"{run}/quarantine")


def audit_and_load(spark: SparkSession, tables_dir: str, run_ts: str = AUDIT_RUN_TS) -> DataFrame:
    """Audit the landing batch and append its new keys to a table based on the history."""
    run = new_run_dir(spark, "audit_and_load")
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    table = FactTable(spark, f"{run}/table", base_paths=(TB.table_path(tables_dir, "txn_history"),))
    result = audit_load.audit_and_load(TB.landing(spark, tables_dir), table, spec, run_ts, run)
    if result.appended_path is None:
        return spark.createDataFrame([], STORED_SCHEMA)
    return table.read_version(result.appended_path)


def full_refresh_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a table (initially the history) with the transformed landing batch."""
    run = new_run_dir(spark, "full_refresh_load")
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    table = FactTable(spark, f"{run}/table", base_paths=(TB.table_path(tables_dir, "txn_history"),))
    refresh.full_refresh_load(TB.landing(spark, tables_dir), table, spec, run)
    return table.read()


def sequential_file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "sequential_file_loads")
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    table = FactTable(spark, f"{run}/table", base_paths=(TB.table_path(tables_dir, "txn_history"),))
    return sequential.sequential_file_loads(TB.landing(spark, tables_dir), table, spec, run)


def month_partitioned_store(spark: SparkSession, tables_dir: str,
                            start: str = "2024-03-01 00:00:00", end: str = "2024-06-01 00:00:00") -> DataFrame:
    """Store the history partitioned by month and read back [start, end)."""
    path = f"{new_run_dir(spark, 'month_partitioned_store')}/fact"
    month_store.write_month_partitioned(TB.history(spark, tables_dir), path)
    return month_store.read_time_range(spark, path, STORED_SCHEMA, start, end)


def fact_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the fact table from the column spec, load the history under its limits and read it back."""
    run = new_run_dir(spark, "fact_table_create")
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    table = FactTable(spark, f"{run}/table", schema=maintain.schema_of(spec))
    table.create_if_absent()
    maintain.load_under_limits(TB.history(spark, tables_dir), table, spec, f"{run}/refused")
    return table.read()


def backfill_risk_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history by month, set the flags that it lacks month by month, and read it back."""
    path = f"{new_run_dir(spark, 'backfill_risk_flag')}/fact"
    month_store.write_month_partitioned(TB.history(spark, tables_dir), path)
    maintain.backfill_risk_flag(spark, path)
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*STORED_SCHEMA.names)


def withdraw_delivery(spark: SparkSession, tables_dir: str, files: str = "tx_2025_03_%", run_ts: str = AUDIT_RUN_TS) -> DataFrame:
    """Load the batch, take one month's files back out, and return the loaded rows that stay."""
    run = new_run_dir(spark, "withdraw_delivery")
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    table = FactTable(spark, f"{run}/table", base_paths=(TB.table_path(tables_dir, "txn_history"),), schema=withdraw.TRACED_SCHEMA)
    batch = TB.landing(spark, tables_dir)
    audit_load.audit_and_load(batch, table, spec, run_ts, run, digest=False)
    withdraw.withdraw_files(table, files, batch, spec, f"{run}/withdrawn")
    return table.read().where("src_file is not null").select(*STORED_SCHEMA.names)


def monthly_run(spark: SparkSession, tables_dir: str, run_ts: str = AUDIT_RUN_TS) -> DataFrame:
    """Audit and load the batch, then report the top fraud categories and hours of the table as loaded.

    The report, the load's counts and the issues per rule are written beside the ledger.
    """
    run = new_run_dir(spark, "monthly_run")
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    table = FactTable(spark, f"{run}/table", base_paths=(TB.table_path(tables_dir, "txn_history"),))
    batch = TB.landing(spark, tables_dir)
    result = audit_load.audit_and_load(batch, table, spec, run_ts, run, digest=False)
    issues = read_csv_sink(spark, result.ledger_path, LEDGER_SCHEMA).groupBy("error_type").count()
    loaded = spark.createDataFrame([("rows appended", result.appended_rows), ("rows offered", batch.count())], "error_type string, count long")
    write_csv_sink(issues.union(loaded).toDF("what", "rows"), f"{run}/counts")
    maintain.largest_losses(table.read()).write.parquet(f"{run}/digest")
    return spark.read.parquet(f"{run}/digest")


def _load_and_summarise(spark: SparkSession, tables_dir: str, name: str, keys: tuple[str, ...], run_ts: str) -> DataFrame:
    run = new_run_dir(spark, name)
    spec = read_field_spec(TB.field_spec(spark, tables_dir))
    table = FactTable(spark, f"{run}/table", base_paths=(TB.table_path(tables_dir, "txn_history"),))
    stored = summary.Summary(spark, f"{run}/summary", keys)
    summary.load_and_summarise(TB.landing(spark, tables_dir), table, stored, spec, run_ts, run)
    return stored.read()


def dashboard_refresh(spark: SparkSession, tables_dir: str, run_ts: str = AUDIT_RUN_TS) -> DataFrame:
    """Load the batch and bring the stored summary up to date from the appended rows alone."""
    return _load_and_summarise(spark, tables_dir, "dashboard_refresh", ("txn_month", "category", "state", "gender"), run_ts)


def summary_by_merchant(spark: SparkSession, tables_dir: str, run_ts: str = AUDIT_RUN_TS) -> DataFrame:
    """As :func:`dashboard_refresh`, per merchant, to drill down from a category."""
    return _load_and_summarise(spark, tables_dir, "summary_by_merchant", ("txn_month", "category", "merchant"), run_ts)


# Card authorisation log and deliveries -----------------------------------------------

def card_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.card_velocity(TB.read_table(spark, tables_dir, "card_auths"))


def merchant_category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.merchant_category_drift(TB.read_table(spark, tables_dir, "card_auths"))


def fraud_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.fraud_episodes(TB.read_table(spark, tables_dir, "card_auths"))


def duplicate_content_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.duplicate_content_by_file(TB.landing(spark, tables_dir))


def compromise_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants whose cards met fraud soon after, over stored transactions and the authorisation log."""
    stored = TB.history(spark, tables_dir).select("cc_num", "merchant", F.col("trans_date_trans_time").alias("time"), "is_fraud")
    auths = TB.read_table(spark, tables_dir, "card_auths").select("cc_num", "merchant", F.col("auth_time").alias("time"), "is_fraud")
    return cards.compromise_points(stored.union(auths))
