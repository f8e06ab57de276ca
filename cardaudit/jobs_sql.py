"""Expected-result SQL for the jobs in :mod:`cardaudit.jobs`, written for DuckDB.

Each constant states in plain SQL what one job returns, over the tables
registered as views under their own names (``txn_landing``,
``txn_history``, ``dq_issue_log``, ``field_spec``).  The tests run both
and compare the results row for row.  Rates and means are rounded in
integer arithmetic so both engines round the same exact value.
"""

from __future__ import annotations

# Whitespace as the library trims it: ASCII controls, the information separators,
# NEL and the Unicode separators.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
_TOKENS = "('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')"
_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR regexp_matches({c}, '^{_WS}*$') OR {c} IN {_TOKENS})"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _numeral(c: str) -> str:
    """The parsed numeral as DECIMAL(38,18), else NULL."""
    t = _trim(c)
    return f"(CASE WHEN regexp_matches({t}, '{_NUMERAL}') THEN TRY_CAST({t} AS DECIMAL(38,18)) END)"


def _nonpos(c: str = "amt") -> str:
    return f"COALESCE({_numeral(c)} <= 0, FALSE)"


def _high(c: str = "amt") -> str:
    return f"(CASE WHEN COALESCE({_numeral(c)} > 1000, FALSE) THEN 1 ELSE 0 END)"


def _pct(num: str, den: str) -> str:
    """100 x num / den for non-negative integers, rounded half up to 2 places."""
    return f"(CASE WHEN {num} IS NULL OR {den} = 0 THEN NULL ELSE ((20000 * ({num}) + ({den})) // (2 * ({den}))) / 100.0 END)::DOUBLE"


def _mean_cents(values: str) -> str:
    """Exact mean of 2-place amounts, half away from zero, as a double."""
    s = f"(SUM({values}) * 100)::HUGEINT"
    n = f"COUNT({values})"
    return (f"(CASE WHEN {n} = 0 THEN NULL WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) "
            f"ELSE -((2 * (-{s}) + {n}) // (2 * {n})) END / 100.0)::DOUBLE")


_CASES = "SUM(is_fraud)::BIGINT"
_LOSS = "COALESCE(SUM(CASE WHEN is_fraud = 1 THEN amt END), 0)::DECIMAL(20,2)"


def _measures(rate: bool = True) -> str:
    cols = ["COUNT(*)::BIGINT AS total_transactions", f"{_CASES} AS total_fraud_cases"]
    if rate:
        cols.append(f"{_pct('SUM(is_fraud)', 'COUNT(*)')} AS fraud_rate_percentage")
    cols.append(f"{_LOSS} AS total_stolen_amount")
    return ", ".join(cols)


def _breakdown(keys: str, group: str | None = None, rate: bool = True, source: str = "txn_history") -> str:
    return f"SELECT {keys}, {_measures(rate)} FROM {source} GROUP BY {group or 'ALL'}"


_HOUR = "hour(trans_date_trans_time)::INT"
_MONTH = "date_trunc('month', trans_date_trans_time)::DATE"
_AGE = ("(year(trans_date_trans_time) - year(dob) - CASE WHEN month(trans_date_trans_time) * 100 + "
        "day(trans_date_trans_time) < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END)")
_BAND = (f"CASE WHEN {_AGE} < 30 THEN 'Under 30' WHEN {_AGE} BETWEEN 30 AND 50 THEN '30 - 50' "
         "ELSE 'Over 50' END")

FRAUD_BY_CATEGORY = _breakdown("category")
FRAUD_BY_HOUR = _breakdown(f"{_HOUR} AS transaction_hour")
FRAUD_TOP_STATES = _breakdown("state") + " ORDER BY total_stolen_amount DESC NULLS FIRST, state ASC NULLS FIRST LIMIT 5"
FRAUD_RATE_TOP_STATES = (_breakdown("state") + " ORDER BY fraud_rate_percentage DESC NULLS FIRST, "
                         "total_stolen_amount DESC NULLS FIRST, state ASC NULLS FIRST LIMIT 5")
FRAUD_BY_GENDER = (
    f"SELECT gender, COUNT(*)::BIGINT AS total_transactions, {_CASES} AS total_fraud_cases, "
    f"{_pct('SUM(is_fraud)', 'COUNT(*)')} AS fraud_rate_percentage, "
    f"{_mean_cents('CASE WHEN is_fraud = 1 THEN amt ELSE 0 END')} AS avg_fraudulent_ticket_size, "
    f"{_LOSS} AS total_stolen_amount FROM txn_history GROUP BY gender"
)
FRAUD_BY_RISK_FLAG = _breakdown("high_value_risk")
AMOUNT_BY_LABEL = (
    f"SELECT is_fraud, COUNT(*)::BIGINT AS total_transactions, {_mean_cents('amt')} AS avg_transaction_amount, "
    "MAX(amt) AS max_transaction_amount FROM txn_history GROUP BY is_fraud"
)
AMOUNT_BY_LABEL_CATEGORY = (
    f"SELECT category, is_fraud, COUNT(*)::BIGINT AS total_transactions, "
    f"{_mean_cents('amt')} AS avg_transaction_amount, MAX(amt) AS max_transaction_amount "
    "FROM txn_history GROUP BY category, is_fraud"
)
FRAUD_BY_AGE_GROUP = (
    f"SELECT {_BAND} AS age_group, {_CASES} AS fraud_incidents, {_LOSS} AS total_fraud_loss "
    "FROM txn_history GROUP BY ALL"
)
FRAUD_BY_AGE_GENDER = (
    f"SELECT {_BAND} AS age_group, gender, COUNT(*)::BIGINT AS total_transactions, "
    f"{_CASES} AS fraud_incidents, {_LOSS} AS total_fraud_loss FROM txn_history GROUP BY ALL"
)
TOP_FRAUD_CATEGORIES = (_breakdown("category", rate=False)
                        + " ORDER BY total_stolen_amount DESC NULLS FIRST, category ASC NULLS FIRST LIMIT 3")
TOP_FRAUD_HOURS = (_breakdown(f"{_HOUR} AS hr", rate=False)
                   + " ORDER BY total_stolen_amount DESC NULLS FIRST, hr ASC NULLS FIRST LIMIT 3")
FRAUD_BY_CITY = (_breakdown("state, city") + " ORDER BY total_stolen_amount DESC NULLS FIRST, "
                 "state ASC NULLS FIRST, city ASC NULLS FIRST LIMIT 10")
FRAUD_TREND_DAILY = _breakdown("trans_date_trans_time::DATE AS txn_date")
FRAUD_TREND_MONTHLY = _breakdown(f"{_MONTH} AS txn_month")
FRAUD_BY_CITY_SIZE = _breakdown(
    "CASE WHEN city_pop IS NULL THEN 'unknown' WHEN city_pop < 10000 THEN 'under_10k' "
    "WHEN city_pop < 100000 THEN '10k_100k' WHEN city_pop < 1000000 THEN '100k_1m' ELSE '1m_plus' END "
    "AS city_size_band")
FRAUD_TICKET_SIZE = (
    f"SELECT gender, COUNT(*)::BIGINT AS fraud_cases, {_mean_cents('amt')} AS avg_fraud_amount "
    "FROM txn_history WHERE is_fraud = 1 GROUP BY gender"
)


def _segment(predicate: str) -> str:
    base = _breakdown(f"COALESCE({predicate}, FALSE) AS in_segment")
    total_loss_cents = "(SUM(total_stolen_amount) OVER () * 100)::HUGEINT"
    loss_cents = "(total_stolen_amount * 100)::HUGEINT"
    share_loss = (
        f"(CASE WHEN {total_loss_cents} = 0 THEN NULL "
        f"WHEN ({loss_cents} >= 0) = ({total_loss_cents} > 0) "
        f"THEN (20000 * abs({loss_cents}) + abs({total_loss_cents})) // (2 * abs({total_loss_cents})) "
        f"ELSE -((20000 * abs({loss_cents}) + abs({total_loss_cents})) // (2 * abs({total_loss_cents}))) END "
        "/ 100.0)::DOUBLE")
    return (
        f"SELECT *, {_pct('total_transactions', 'SUM(total_transactions) OVER ()')} AS share_of_transactions, "
        f"{share_loss} AS share_of_loss FROM ({base}) s"
    )


LATE_NIGHT_SEGMENT = _segment(f"{_HOUR} >= 22")
HIGH_VALUE_SEGMENT = _segment("amt > 1000")
FRAUD_BY_JOB = _breakdown("job")
FRAUD_TOP_MERCHANTS = (_breakdown("merchant") + " ORDER BY total_stolen_amount DESC NULLS FIRST, "
                       "merchant ASC NULLS FIRST LIMIT 20")
FRAUD_BY_CATEGORY_HOUR = _breakdown(f"category, {_HOUR} AS transaction_hour")
FRAUD_BY_STATE_MONTH = _breakdown(f"state, {_MONTH} AS txn_month")
FRAUD_BY_CATEGORY_MONTH = _breakdown(f"category, {_MONTH} AS txn_month")
CARD_FRAUD_EXPOSURE = (
    f"SELECT cc_num, {_measures(rate=False)}, "
    "MIN(CASE WHEN is_fraud = 1 THEN trans_date_trans_time END) AS first_fraud_time "
    "FROM txn_history GROUP BY cc_num"
)
HIGH_VALUE_THRESHOLD_SWEEP = (
    "WITH t(threshold) AS (VALUES (250), (500), (750), (1000), (1500), (2000)), "
    "total AS (SELECT SUM(CASE WHEN is_fraud = 1 THEN amt END) AS loss FROM txn_history) "
    "SELECT t.threshold::INT AS threshold, "
    "COUNT(h.amt)::BIGINT AS flagged_rows, "
    "COUNT(CASE WHEN h.is_fraud = 1 THEN 1 END)::BIGINT AS flagged_fraud, "
    "COALESCE(SUM(CASE WHEN h.is_fraud = 1 THEN h.amt END), 0)::DECIMAL(20,2) AS flagged_loss, "
    "(CASE WHEN MAX(total.loss) IS NULL OR MAX(total.loss) = 0 THEN NULL ELSE "
    "((20000 * COALESCE(SUM(CASE WHEN h.is_fraud = 1 THEN h.amt END), 0) * 100 + MAX(total.loss) * 100)::HUGEINT "
    "// (2 * MAX(total.loss) * 100)::HUGEINT) / 100.0 END)::DOUBLE AS share_of_fraud_loss "
    "FROM t CROSS JOIN total LEFT JOIN txn_history h ON h.amt > t.threshold "
    "GROUP BY t.threshold"
)
HIGH_VALUE_ROWS = "SELECT * FROM txn_history WHERE amt > 1000"
_DIGEST_RANK = "row_number() OVER (ORDER BY total_stolen_amount DESC NULLS FIRST, g ASC NULLS FIRST)"
MONTHLY_DIGEST = (
    "WITH m AS (SELECT * FROM txn_history WHERE trans_date_trans_time >= TIMESTAMP '2024-12-01 00:00:00' "
    "AND trans_date_trans_time < TIMESTAMP '2025-01-01 00:00:00'), "
    f"c AS ({_breakdown('category AS g', rate=False, source='m')}), "
    f"h AS ({_breakdown(f'{_HOUR} AS g', rate=False, source='m')}) "
    f"SELECT 'category' AS section, {_DIGEST_RANK}::INT AS rank, g AS label, total_transactions AS transactions, "
    f"total_fraud_cases AS cases, total_stolen_amount AS loss FROM c QUALIFY {_DIGEST_RANK} <= 3 "
    f"UNION ALL SELECT 'hour', {_DIGEST_RANK}::INT, g::VARCHAR, total_transactions, total_fraud_cases, "
    f"total_stolen_amount FROM h QUALIFY {_DIGEST_RANK} <= 3"
)
ISSUE_SUMMARY = (
    "SELECT error_type, column_name, COUNT(*)::BIGINT AS issues, COUNT(DISTINCT transaction_id)::BIGINT "
    "AS transactions, COUNT(DISTINCT substr(timestamp, 1, 10))::BIGINT AS runs FROM dq_issue_log GROUP BY ALL"
)
ISSUE_TREND_BY_RUN = (
    "SELECT substr(timestamp, 1, 10) AS run_date, error_type, COUNT(*)::BIGINT AS issues, "
    "COUNT(DISTINCT transaction_id)::BIGINT AS transactions FROM dq_issue_log GROUP BY ALL"
)
TABLE_SHAPE = "SELECT COUNT(*)::BIGINT AS rows, 23::INT AS columns FROM txn_landing"

_RULE_AMT = _nonpos("amt")
_RULE_CARD = _missing("cc_num")
_RULE_CAT = _missing("category")

CLEAN_ROWS = f"SELECT * FROM txn_landing WHERE NOT ({_RULE_AMT} OR {_RULE_CARD} OR {_RULE_CAT})"
ISSUE_LEDGER = (
    "SELECT src_file, row_idx, trans_num AS transaction_id, 'Negative/Zero Amount' AS error_type, "
    f"'amt' AS column_name, TRY_CAST({_trim('amt')} AS DECIMAL(38,2))::VARCHAR AS invalid_value, "
    f"'2025-07-01 06:00:00' AS timestamp FROM txn_landing WHERE {_RULE_AMT} "
    "UNION ALL SELECT src_file, row_idx, trans_num, 'Missing Credit Card Number', 'cc_num', 'NULL/EMPTY', "
    f"'2025-07-01 06:00:00' FROM txn_landing WHERE {_RULE_CARD} "
    "UNION ALL SELECT src_file, row_idx, trans_num, 'Missing Category Classification', 'category', 'NULL', "
    f"'2025-07-01 06:00:00' FROM txn_landing WHERE {_RULE_CAT}"
)

_FIELDS = ("trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, street, city, "
           "state, zip, lat, long, city_pop, job, dob, trans_num, unix_time, merch_lat, merch_long, is_fraud")

FIRST_PER_KEY = (
    f"SELECT trans_num, src_file, row_idx, amt FROM txn_landing WHERE NOT {_missing('trans_num')} "
    "QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY src_file, row_idx, amt IS NULL, amt) = 1"
)
NEW_KEYS_ONLY = (
    f"SELECT src_file, row_idx, trans_num FROM txn_landing l WHERE NOT {_missing('trans_num')} "
    "AND NOT EXISTS (SELECT 1 FROM txn_history h WHERE h.trans_num = l.trans_num)"
)
KEY_VIOLATIONS = (
    f"WITH d AS (SELECT DISTINCT {_FIELDS} FROM txn_landing), "
    f"k AS (SELECT CASE WHEN {_missing('trans_num')} THEN NULL ELSE trans_num END AS key FROM d) "
    "SELECT key AS trans_num, COUNT(*)::BIGINT AS rows FROM k GROUP BY key HAVING key IS NULL OR COUNT(*) > 1"
)
_RANKED = (
    f"SELECT *, row_number() OVER (PARTITION BY {_FIELDS} ORDER BY src_file, row_idx) AS copy_rank "
    "FROM txn_landing"
)
QUARANTINE_ROWS = (
    f"SELECT * EXCLUDE (copy_rank), {_high()}::INT AS high_value_risk FROM ({_RANKED}) r "
    f"WHERE copy_rank > 1 OR {_RULE_AMT}"
)
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def _timestamp(c: str) -> str:
    t = _trim(c)
    return f"(CASE WHEN regexp_matches({t}, '{_TS_RE}') THEN TRY_CAST({t} AS TIMESTAMP) END)"


TRANSFORM_BATCH = (
    f"SELECT src_file, row_idx, trans_num, {_timestamp('trans_date_trans_time')} AS trans_date_trans_time, "
    f"amt, {_high()}::INT AS high_value_risk, {_RULE_AMT} AS quarantined FROM ({_RANKED}) r WHERE copy_rank = 1"
)
BATCH_METRICS = (
    f"WITH r AS (SELECT {_FIELDS}, (({_RULE_AMT})::INT + ({_RULE_CARD})::INT + ({_RULE_CAT})::INT) AS issues, "
    f"({_RULE_AMT}) AS nonpos FROM txn_landing), "
    f"g AS (SELECT COUNT(*) AS n, SUM(issues) AS issues, SUM(CASE WHEN issues > 0 THEN 1 ELSE 0 END) AS rejected, "
    f"BOOL_OR(nonpos) AS nonpos FROM r GROUP BY {_FIELDS}) "
    "SELECT SUM(n)::BIGINT AS raw_rows, SUM(issues)::BIGINT AS issue_records, SUM(rejected)::BIGINT AS rejected_rows, "
    "(SUM(n) - SUM(rejected))::BIGINT AS clean_rows, (SUM(n) - COUNT(*))::BIGINT AS later_copies, "
    "SUM(CASE WHEN nonpos THEN n ELSE n - 1 END)::BIGINT AS quarantined_rows, COUNT(*)::BIGINT AS deduplicated_rows "
    "FROM g"
)
CLASS_DISTRIBUTION = (
    f"SELECT CASE WHEN {_trim('is_fraud')} = '0' THEN 'Legitimate (0)' ELSE 'Fraudulent (1)' END AS class, "
    "COUNT(*)::BIGINT AS total_records, (COUNT(*)::DOUBLE * 100.0::DOUBLE) / (SUM(COUNT(*)) OVER ())::DOUBLE AS percentage "
    f"FROM txn_landing WHERE {_trim('is_fraud')} IN ('0', '1') GROUP BY 1"
)
HIGH_VALUE_FRAUD_RATE = (
    f"SELECT COUNT(*)::BIGINT AS high_value_rows, AVG(CASE WHEN {_trim('is_fraud')} IN ('0', '1') "
    f"THEN {_trim('is_fraud')}::INT END) * 100 AS fraud_rate_percentage "
    f"FROM txn_landing WHERE COALESCE({_numeral('amt')} > 1000, FALSE)"
)
HIGH_VALUE_FRAUD_RATE = (
    "SELECT high_value_rows, fraud_rate_percentage, "
    "round(fraud_rate_percentage::DECIMAL(38,10), 2)::DECIMAL(38,2)::VARCHAR || '%' AS fraud_rate_text "
    f"FROM ({HIGH_VALUE_FRAUD_RATE}) r"
)
DESCRIBE_AMOUNT = (
    f"WITH a AS (SELECT CASE WHEN regexp_matches({_trim('amt')}, '{_NUMERAL}') THEN TRY_CAST({_trim('amt')} AS DOUBLE) END AS x, "
    f"{_numeral('amt')} AS d FROM txn_landing) "
    "SELECT COUNT(x)::BIGINT AS count, CASE WHEN COUNT(d) = COUNT(x) THEN SUM(d)::DOUBLE / COUNT(x)::DOUBLE "
    "ELSE AVG(x) END AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min, "
    "quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, MAX(x) AS max FROM a"
)
LATE_ARRIVALS_BY_FILE = (
    f"WITH t AS (SELECT src_file, {_timestamp('trans_date_trans_time')} AS ts, "
    "make_date(regexp_extract(src_file, 'tx_([0-9]{4})_([0-9]{2})', 1)::INT, "
    "regexp_extract(src_file, 'tx_([0-9]{4})_([0-9]{2})', 2)::INT, 1)::TIMESTAMP AS start FROM txn_landing) "
    "SELECT src_file, COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE ts IS NULL)::BIGINT AS unparsed_times, "
    "COUNT(*) FILTER (WHERE ts < start)::BIGINT AS late_rows, "
    "MAX(CASE WHEN ts < start THEN floor(epoch(start - ts) / 86400) END)::INT AS max_days_late "
    "FROM t GROUP BY src_file"
)
RESENT_KEY_CONFLICTS = (
    f"WITH l AS (SELECT trans_num, src_file, row_idx, "
    f"CASE WHEN regexp_matches({_trim('amt')}, '{_NUMERAL}') THEN TRY_CAST({_trim('amt')} AS DECIMAL(10,2)) END AS offered_amt, "
    f"CASE WHEN regexp_matches({_trim('cc_num')}, '^[0-9]+$') THEN TRY_CAST({_trim('cc_num')} AS BIGINT) END AS card, "
    f"CASE WHEN regexp_matches({_trim('is_fraud')}, '^[+-]?[0-9]+$') THEN TRY_CAST({_trim('is_fraud')} AS INT) END AS label "
    f"FROM txn_landing WHERE NOT {_missing('trans_num')}) "
    "SELECT l.trans_num, l.src_file, l.row_idx, h.amt AS stored_amt, l.offered_amt FROM l JOIN txn_history h "
    "ON l.trans_num = h.trans_num WHERE l.offered_amt IS DISTINCT FROM h.amt OR l.card IS DISTINCT FROM h.cc_num "
    "OR l.label IS DISTINCT FROM h.is_fraud"
)

EXPECTED_SQL = {
    "fraud_by_category": FRAUD_BY_CATEGORY,
    "fraud_by_hour": FRAUD_BY_HOUR,
    "fraud_top_states": FRAUD_TOP_STATES,
    "fraud_rate_top_states": FRAUD_RATE_TOP_STATES,
    "fraud_by_gender": FRAUD_BY_GENDER,
    "fraud_by_risk_flag": FRAUD_BY_RISK_FLAG,
    "amount_by_label": AMOUNT_BY_LABEL,
    "amount_by_label_category": AMOUNT_BY_LABEL_CATEGORY,
    "fraud_by_age_group": FRAUD_BY_AGE_GROUP,
    "fraud_by_age_gender": FRAUD_BY_AGE_GENDER,
    "top_fraud_categories": TOP_FRAUD_CATEGORIES,
    "top_fraud_hours": TOP_FRAUD_HOURS,
    "fraud_by_city": FRAUD_BY_CITY,
    "fraud_trend_daily": FRAUD_TREND_DAILY,
    "fraud_trend_monthly": FRAUD_TREND_MONTHLY,
    "fraud_by_city_size": FRAUD_BY_CITY_SIZE,
    "fraud_ticket_size": FRAUD_TICKET_SIZE,
    "late_night_segment": LATE_NIGHT_SEGMENT,
    "high_value_segment": HIGH_VALUE_SEGMENT,
    "fraud_top_merchants": FRAUD_TOP_MERCHANTS,
    "fraud_by_job": FRAUD_BY_JOB,
    "fraud_by_category_hour": FRAUD_BY_CATEGORY_HOUR,
    "fraud_by_state_month": FRAUD_BY_STATE_MONTH,
    "fraud_by_category_month": FRAUD_BY_CATEGORY_MONTH,
    "card_fraud_exposure": CARD_FRAUD_EXPOSURE,
    "high_value_threshold_sweep": HIGH_VALUE_THRESHOLD_SWEEP,
    "high_value_rows": HIGH_VALUE_ROWS,
    "high_value_fraud_rate": HIGH_VALUE_FRAUD_RATE,
    "monthly_digest": MONTHLY_DIGEST,
    "issue_summary": ISSUE_SUMMARY,
    "issue_trend_by_run": ISSUE_TREND_BY_RUN,
    "table_shape": TABLE_SHAPE,
    "clean_rows": CLEAN_ROWS,
    "issue_ledger": ISSUE_LEDGER,
    "first_per_key": FIRST_PER_KEY,
    "new_keys_only": NEW_KEYS_ONLY,
    "key_violations": KEY_VIOLATIONS,
    "quarantine_rows": QUARANTINE_ROWS,
    "transform_batch": TRANSFORM_BATCH,
    "batch_metrics": BATCH_METRICS,
    "class_distribution": CLASS_DISTRIBUTION,
    "describe_amount": DESCRIBE_AMOUNT,
    "late_arrivals_by_file": LATE_ARRIVALS_BY_FILE,
    "resent_key_conflicts": RESENT_KEY_CONFLICTS,
}


# Typed conversion of raw fields, following the stored column spec ------------------

def _limit(raw: str) -> str:
    """The VARCHAR length limit of a raw field, read from the spec (none: no limit)."""
    return (f"COALESCE((SELECT MAX(max_length) FROM field_spec WHERE csv_header = '{raw}'), "
            "2147483647)")


def _convert(raw: str, stored_type: str, max_length) -> str:
    """SQL for one raw field converted to its stored type; NULL when missing or invalid."""
    from .operators.conform import spark_type

    st = spark_type(stored_type)
    t = _trim(raw)
    present = f"NOT {_missing(raw)}"
    if st == "string":
        return f"(CASE WHEN {present} AND length({raw}) <= {_limit(raw)} THEN {raw} END)"
    if st in ("bigint", "int"):
        target = "BIGINT" if st == "bigint" else "INTEGER"
        return f"(CASE WHEN {present} AND regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {target}) END)"
    if st.startswith("decimal"):
        return f"(CASE WHEN {present} AND regexp_matches({t}, '{_NUMERAL}') THEN TRY_CAST({t} AS {st.upper()}) END)"
    if st == "timestamp_ntz":
        return f"(CASE WHEN {present} THEN {_timestamp(raw)} END)"
    if st == "date":
        return f"(CASE WHEN {present} AND regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({t} AS DATE) END)"
    raise ValueError(st)


def _file_rules():
    from .operators.conform import default_field_spec, file_fields

    return file_fields(default_field_spec())


def _typed_columns() -> str:
    """Converted stored columns and the sorted list of invalid field names."""
    rules = _file_rules()
    cols = [f"{_convert(r.csv_header, r.stored_type, r.max_length)} AS {r.column_name}" for r in rules]
    flags = ", ".join(
        f"CASE WHEN NOT {_missing(r.csv_header)} AND {_convert(r.csv_header, r.stored_type, r.max_length)} IS NULL "
        f"THEN '{r.column_name}' END" for r in rules)
    cols.append(f"list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS problems")
    return ", ".join(cols)


_STORED = ("trans_date_trans_time, cc_num, merchant, category, amt, first_name, last_name, gender, street, city, "
           "state, zip, lat, long, city_pop, job, dob, trans_num, unix_time, merch_lat, merch_long, is_fraud")
_RULES = f"({_RULE_AMT} OR {_RULE_CARD} OR {_RULE_CAT})"
_OFFSETS = (
    "offs AS (SELECT src_file, COALESCE(SUM(MAX(row_idx) + 1) OVER (ORDER BY src_file ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM txn_landing GROUP BY src_file)"
)

TYPED_LANDING = f"SELECT src_file, row_idx, {_typed_columns()} FROM txn_landing"

AUDIT_AND_LOAD = (
    f"WITH typed AS (SELECT src_file, row_idx, {_high()} AS high_value_risk, {_typed_columns()} "
    f"FROM txn_landing WHERE NOT {_RULES}), "
    "firsts AS (SELECT * FROM typed WHERE trans_num IS NOT NULL AND len(problems) = 0 "
    "QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY src_file, row_idx) = 1), "
    f"{_OFFSETS} "
    "SELECT ((SELECT MAX(index) FROM txn_history) + 1 + off + row_idx)::BIGINT AS index, "
    f"{_STORED}, high_value_risk::INT AS high_value_risk FROM firsts JOIN offs USING (src_file) "
    "WHERE NOT EXISTS (SELECT 1 FROM txn_history h WHERE h.trans_num = firsts.trans_num)"
)

_COPY_FIRST = (
    f"SELECT * FROM txn_landing QUALIFY row_number() OVER (PARTITION BY {_FIELDS} ORDER BY src_file, row_idx) = 1"
)
FULL_REFRESH_LOAD = (
    f"WITH typed AS (SELECT src_file, row_idx, {_high()} AS high_value_risk, {_typed_columns()} "
    f"FROM ({_COPY_FIRST}) c), "
    "firsts AS (SELECT * FROM typed WHERE trans_num IS NOT NULL AND len(problems) = 0 "
    "QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY src_file, row_idx) = 1), "
    f"{_OFFSETS} "
    "SELECT (1 + off + row_idx)::BIGINT AS index, "
    + _STORED.replace("trans_date_trans_time,", "date_trunc('second', trans_date_trans_time) AS trans_date_trans_time,", 1)
    + ", high_value_risk::INT AS high_value_risk FROM firsts JOIN offs USING (src_file)"
)

LOAD_RECONCILIATION = (
    f"WITH typed AS (SELECT src_file, row_idx, {_RULES} AS rejected, {_typed_columns()} FROM txn_landing), "
    "staged AS (SELECT src_file, row_idx, trans_num, CASE WHEN rejected THEN 'rejected' "
    "WHEN trans_num IS NULL OR len(problems) > 0 THEN 'invalid' END AS stage FROM typed), "
    "later AS (SELECT src_file, row_idx, CASE WHEN EXISTS (SELECT 1 FROM txn_history h WHERE h.trans_num = s.trans_num) "
    "THEN 'already_stored' WHEN row_number() OVER (PARTITION BY trans_num ORDER BY src_file, row_idx) > 1 "
    "THEN 'repeated_in_batch' ELSE 'inserted' END AS outcome FROM staged s WHERE stage IS NULL) "
    "SELECT outcome, COUNT(*)::BIGINT AS rows FROM (SELECT stage AS outcome FROM staged WHERE stage IS NOT NULL "
    "UNION ALL SELECT outcome FROM later) GROUP BY outcome"
)

SEQUENTIAL_FILE_LOADS = (
    f"WITH typed AS (SELECT src_file, row_idx, {_RULES} AS rejected, {_typed_columns()} FROM txn_landing), "
    "valid AS (SELECT src_file, trans_num FROM typed WHERE NOT rejected AND trans_num IS NOT NULL "
    "AND len(problems) = 0), "
    "first_file AS (SELECT trans_num, MIN(src_file) AS src_file FROM valid v WHERE NOT EXISTS "
    "(SELECT 1 FROM txn_history h WHERE h.trans_num = v.trans_num) GROUP BY trans_num), "
    "ins AS (SELECT src_file, COUNT(*) AS inserted FROM first_file GROUP BY src_file) "
    "SELECT t.src_file, COUNT(*)::BIGINT AS offered, COUNT(*) FILTER (WHERE rejected)::BIGINT AS rejected, "
    "COUNT(*) FILTER (WHERE NOT rejected AND (trans_num IS NULL OR len(problems) > 0))::BIGINT AS held_back, "
    "COALESCE(MAX(ins.inserted), 0)::BIGINT AS inserted FROM typed t LEFT JOIN ins USING (src_file) GROUP BY t.src_file"
)


def _schema_gate() -> str:
    parts = []
    for r in _file_rules():
        raw = r.csv_header
        if r.stored_type == "VARCHAR":
            cond = f"NOT {_missing(raw)} AND length({raw}) > {_limit(raw)}"
            parts.append(f"SELECT '{raw}' AS column, 'too_long' AS problem, COUNT(*) FILTER (WHERE {cond})::BIGINT AS rows FROM txn_landing")
        elif r.stored_type != "VARCHAR":
            cond = f"NOT {_missing(raw)} AND {_convert(raw, r.stored_type, r.max_length)} IS NULL"
            parts.append(f"SELECT '{raw}' AS column, 'uncastable' AS problem, COUNT(*) FILTER (WHERE {cond})::BIGINT AS rows FROM txn_landing")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE rows > 0"


SCHEMA_GATE = _schema_gate()


def _column_profile() -> str:
    parts = []
    for f in _FIELDS.split(", "):
        here = f"{f} IS NOT NULL AND {f} NOT IN {_TOKENS}"
        t = _trim(f)
        is_int = f"regexp_matches({t}, '^[+-]?[0-9]+$') AND TRY_CAST({t} AS BIGINT) IS NOT NULL"
        is_num = f"regexp_matches({t}, '{_NUMERAL}')"
        parts.append(
            f"SELECT '{f}' AS column_name, COUNT(*) FILTER (WHERE {here}) AS n, "
            f"COUNT(*) FILTER (WHERE {here} AND {is_int}) AS i, COUNT(*) FILTER (WHERE {here} AND {is_num}) AS m "
            "FROM txn_landing")
    return (
        "SELECT column_name, CASE WHEN n = 0 THEN 'float' WHEN i = n THEN 'integer' WHEN m = n THEN 'float' "
        "ELSE 'string' END AS inferred_type, n::BIGINT AS non_null FROM (" + " UNION ALL ".join(parts) + ")"
    )


COLUMN_PROFILE = _column_profile()

_STORED_TYPES = (
    ("index", "BIGINT"), ("trans_date_trans_time", "TIMESTAMP_NTZ"), ("cc_num", "BIGINT"),
    ("merchant", "STRING"), ("category", "STRING"), ("amt", "DECIMAL(10,2)"), ("first_name", "STRING"),
    ("last_name", "STRING"), ("gender", "STRING"), ("street", "STRING"), ("city", "STRING"),
    ("state", "STRING"), ("zip", "INT"), ("lat", "DECIMAL(10,6)"), ("long", "DECIMAL(10,6)"),
    ("city_pop", "INT"), ("job", "STRING"), ("dob", "DATE"), ("trans_num", "STRING"),
    ("unix_time", "BIGINT"), ("merch_lat", "DECIMAL(10,6)"), ("merch_long", "DECIMAL(10,6)"),
    ("is_fraud", "INT"), ("high_value_risk", "INT"),
)
STORED_COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT({c})::BIGINT AS non_null FROM txn_history"
    for c, t in _STORED_TYPES
)

MONTH_PARTITIONED_STORE = (
    "SELECT *, date_trunc('month', trans_date_trans_time)::DATE AS txn_month FROM txn_history "
    "WHERE trans_date_trans_time >= TIMESTAMP '2024-03-01 00:00:00' "
    "AND trans_date_trans_time < TIMESTAMP '2024-06-01 00:00:00'"
)

_FMT_RANK = "row_number() OVER (PARTITION BY section ORDER BY loss DESC NULLS FIRST, g ASC NULLS FIRST)"
EXECUTIVE_DIGEST = (
    f"WITH c AS ({_breakdown('category AS g', rate=False)}), h AS ({_breakdown(f'{_HOUR} AS g', rate=False)}), "
    "s AS (SELECT 'category' AS section, g, NULL::INT AS hr, total_transactions AS n, total_fraud_cases AS k, "
    "total_stolen_amount AS loss FROM c UNION ALL SELECT 'hour', NULL, g, total_transactions, total_fraud_cases, "
    "total_stolen_amount FROM h), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY section ORDER BY loss DESC NULLS FIRST, hr ASC NULLS FIRST, "
    "g ASC NULLS FIRST) AS rank FROM s) "
    "SELECT section, rank::INT AS rank, CASE WHEN section = 'hour' THEN CASE WHEN hr IS NOT NULL THEN hr::VARCHAR || ':00' END "
    "ELSE g END AS label, format('{:,}', n) AS transactions, "
    "CASE WHEN k IS NOT NULL THEN format('{:,}', k) END AS cases, '$' || format('{:,.2f}', loss) AS loss "
    "FROM r WHERE rank <= 3 AND (SELECT COUNT(DISTINCT section) FROM s) = 2"
)

STREAM_ISSUE_COUNTS = (
    f"SELECT 'Negative/Zero Amount' AS error_type, COUNT(*)::BIGINT AS issues, COUNT(DISTINCT src_file)::BIGINT AS files "
    f"FROM txn_landing WHERE {_RULE_AMT} HAVING COUNT(*) > 0 "
    f"UNION ALL SELECT 'Missing Credit Card Number', COUNT(*)::BIGINT, COUNT(DISTINCT src_file)::BIGINT "
    f"FROM txn_landing WHERE {_RULE_CARD} HAVING COUNT(*) > 0 "
    f"UNION ALL SELECT 'Missing Category Classification', COUNT(*)::BIGINT, COUNT(DISTINCT src_file)::BIGINT "
    f"FROM txn_landing WHERE {_RULE_CAT} HAVING COUNT(*) > 0"
)
STREAM_FRAUD_BY_HOUR = (
    f"WITH t AS (SELECT {_timestamp('trans_date_trans_time')} AS ts, {_trim('is_fraud')} = '1' AS fraud, "
    f"{_numeral('amt')} AS x FROM txn_landing) "
    "SELECT hour(ts)::INT AS transaction_hour, COUNT(*)::BIGINT AS total_transactions, "
    "COUNT(*) FILTER (WHERE fraud)::BIGINT AS total_fraud_cases, "
    "COALESCE(round(SUM(CASE WHEN fraud THEN x END), 2), 0)::DECIMAL(20,2) AS total_stolen_amount "
    "FROM t WHERE ts IS NOT NULL GROUP BY 1"
)
STREAM_DEDUP_KEYS = FIRST_PER_KEY

EXPECTED_SQL.update({
    "audit_and_load": AUDIT_AND_LOAD,
    "full_refresh_load": FULL_REFRESH_LOAD,
    "load_reconciliation": LOAD_RECONCILIATION,
    "sequential_file_loads": SEQUENTIAL_FILE_LOADS,
    "schema_gate_check": SCHEMA_GATE,
    "column_profile": COLUMN_PROFILE,
    "stored_column_profile": STORED_COLUMN_PROFILE,
    "month_partitioned_store": MONTH_PARTITIONED_STORE,
    "executive_digest": EXECUTIVE_DIGEST,
    "typed_landing": TYPED_LANDING,
})


# Card authorisation log, deliveries and table upkeep ---------------------------------

CARD_VELOCITY = (
    f"WITH h AS (SELECT cc_num, date_trunc('hour', auth_time) AS txn_hour, {_measures(rate=False)} FROM card_auths "
    "WHERE cc_num IS NOT NULL AND auth_time IS NOT NULL GROUP BY 1, 2) "
    "SELECT *, median(total_transactions) OVER (PARTITION BY cc_num)::DOUBLE AS median_transactions, "
    "total_transactions > 3 * median(total_transactions) OVER (PARTITION BY cc_num) AS is_burst FROM h"
)
MERCHANT_CATEGORY_DRIFT = (
    "WITH c AS (SELECT merchant, date_trunc('month', auth_time)::DATE AS txn_month, category, COUNT(*)::BIGINT AS total_transactions "
    "FROM card_auths WHERE auth_time IS NOT NULL GROUP BY ALL), "
    "m AS (SELECT merchant, txn_month, SUM(total_transactions)::BIGINT AS n, "
    "lag(txn_month) OVER (PARTITION BY merchant ORDER BY txn_month) AS before FROM c GROUP BY 1, 2) "
    f"SELECT c.merchant, c.txn_month, c.category, c.total_transactions, {_pct('c.total_transactions', 'm.n')} AS share_percentage, "
    f"CASE WHEN m.before IS NOT NULL THEN {_pct('COALESCE(p.total_transactions, 0)', 'b.n')} END AS previous_share_percentage "
    "FROM c JOIN m ON c.merchant IS NOT DISTINCT FROM m.merchant AND c.txn_month = m.txn_month "
    "LEFT JOIN m b ON b.merchant IS NOT DISTINCT FROM m.merchant AND b.txn_month = m.before "
    "LEFT JOIN c p ON p.merchant IS NOT DISTINCT FROM m.merchant AND p.txn_month = m.before "
    "AND p.category IS NOT DISTINCT FROM c.category"
)
FRAUD_EPISODES = (
    "WITH f AS (SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY auth_time) AS place FROM card_auths "
    "WHERE is_fraud = 1 AND cc_num IS NOT NULL AND auth_time IS NOT NULL), "
    "g AS (SELECT f.*, CASE WHEN p.auth_time >= f.auth_time - INTERVAL 8 HOUR THEN 0 ELSE 1 END AS opens "
    "FROM f LEFT JOIN f p ON p.cc_num = f.cc_num AND p.place = f.place - 1), "
    "e AS (SELECT *, SUM(opens) OVER (PARTITION BY cc_num ORDER BY place) AS episode FROM g) "
    "SELECT cc_num, MIN(auth_time) AS episode_start, MAX(auth_time) AS episode_end, COUNT(*)::BIGINT AS fraud_cases, "
    f"{_LOSS} AS total_stolen_amount, MAX(amt) AS largest_amount, COUNT(*) FILTER (WHERE amt > 1000) = 0 AS below_limit "
    "FROM e GROUP BY cc_num, episode"
)
_FIELDS = ("trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, street, city, state, zip, lat, "
           "long, city_pop, job, dob, trans_num, unix_time, merch_lat, merch_long, is_fraud")
DUPLICATE_CONTENT_BY_FILE = (
    f"WITH l AS (SELECT src_file, row_idx, ROW({_FIELDS})::VARCHAR AS content, COUNT(*) AS n FROM txn_landing GROUP BY ALL), "
    "s AS (SELECT src_file, regexp_extract(src_file, '^tx_([0-9]{4}_[0-9]{2})_(.+)[.]csv$', 1) AS month, "
    "regexp_extract(src_file, '^tx_([0-9]{4}_[0-9]{2})_(.+)[.]csv$', 2) AS node FROM l GROUP BY 1), "
    "p AS (SELECT src_file, CASE WHEN month <> '' THEN lag(src_file) OVER (PARTITION BY node ORDER BY month) END AS before FROM s), "
    "m AS (SELECT l.*, EXISTS (SELECT 1 FROM l o WHERE o.src_file = p.before AND o.content = l.content) AS old, "
    "row_number() OVER (PARTITION BY l.src_file, l.content ORDER BY row_idx) AS place FROM l JOIN p USING (src_file)) "
    "SELECT src_file, SUM(n)::BIGINT AS rows, COUNT(*)::BIGINT AS lines, COUNT(*) FILTER (WHERE old)::BIGINT AS copies_of_previous, "
    "COUNT(*) FILTER (WHERE NOT old AND place > 1)::BIGINT AS copies_within FROM m GROUP BY 1"
)
PREVIEW_ROWS = "SELECT trans_date_trans_time, cc_num, merchant, amt FROM txn_landing ORDER BY src_file, row_idx LIMIT 5"
BACKFILL_RISK_FLAG = (
    "SELECT * REPLACE (COALESCE(high_value_risk, CASE WHEN amt > 1000 THEN 1 ELSE 0 END)::INT AS high_value_risk) FROM txn_history"
)
FACT_TABLE_CREATE = (
    "SELECT * FROM txn_history WHERE index IS NOT NULL AND trans_num IS NOT NULL AND "
    + " AND ".join(
        f"COALESCE(length({c}) <= (SELECT max_length FROM field_spec WHERE column_name = '{c}'), TRUE)"
        for c in ("merchant", "category", "first_name", "last_name", "gender", "street", "city", "state", "job", "trans_num"))
    + " QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY index) = 1"
)

EXPECTED_SQL |= {
    "card_velocity": CARD_VELOCITY,
    "merchant_category_drift": MERCHANT_CATEGORY_DRIFT,
    "fraud_episodes": FRAUD_EPISODES,
    "duplicate_content_by_file": DUPLICATE_CONTENT_BY_FILE,
    "preview_rows": PREVIEW_ROWS,
    "backfill_risk_flag": BACKFILL_RISK_FLAG,
    "fact_table_create": FACT_TABLE_CREATE,
}


# Reports on refused rows, changed deliveries and leaking merchants --------------------

def _refused_rows() -> str:
    from .operators.conform import default_field_spec

    required = {r.csv_header for r in default_field_spec() if not r.nullable}
    parts = [f"SELECT src_file, '{r}' AS source_field, 'missing' AS reason FROM ok WHERE {_missing(r)}" for r in sorted(filter(None, required))]
    for r in _file_rules():
        reason = "too_long" if r.stored_type == "VARCHAR" else "uncastable"
        parts.append(f"SELECT src_file, '{r.csv_header}', '{reason}' FROM ok WHERE NOT {_missing(r.csv_header)} "
                     f"AND {_convert(r.csv_header, r.stored_type, r.max_length)} IS NULL")
    return (f"WITH ok AS (SELECT * FROM txn_landing WHERE NOT {_RULES}) SELECT src_file, source_field, reason, COUNT(*)::BIGINT AS rows "
            f"FROM ({' UNION ALL '.join(parts)}) GROUP BY ALL")


def _batch_drift() -> str:
    parts = []
    for r in _file_rules():
        c = r.column_name
        if c in ("trans_num", "trans_date_trans_time", "unix_time"):
            continue
        counts = f"(SELECT v, SUM(b) AS b, SUM(s) AS s FROM (SELECT {c} AS v, 1 AS b, 0 AS s FROM typed UNION ALL SELECT {c}, 0, 1 FROM txn_history) GROUP BY v)"
        known = f"(SELECT v, b::DOUBLE / SUM(b) OVER () AS b, s::DOUBLE / SUM(s) OVER () AS s FROM {counts} WHERE v IS NOT NULL)"
        if r.stored_type == "VARCHAR":
            distance = f"(SELECT SUM(abs(b - s)) / 2 FROM {known})"
        else:
            distance = f"(SELECT MAX(abs(b - s)) FROM (SELECT SUM(b) OVER (ORDER BY v) AS b, SUM(s) OVER (ORDER BY v) AS s FROM {known}))"
        share = lambda table: f"(SELECT 1 - COUNT({c})::DOUBLE / COUNT(*) FROM {table})"
        parts.append(f"SELECT '{c}' AS column_name, {share('typed')} AS batch_null_share, {share('txn_history')} AS stored_null_share, {distance} AS distance")
    return f"WITH typed AS MATERIALIZED ({TYPED_LANDING}) " + " UNION ALL ".join(parts)


COMPROMISE_POINTS = (
    "WITH r AS (SELECT cc_num, merchant, trans_date_trans_time AS t, is_fraud FROM txn_history "
    "UNION ALL SELECT cc_num, merchant, auth_time, is_fraud FROM card_auths), "
    "k AS (SELECT * FROM r WHERE cc_num IS NOT NULL AND t IS NOT NULL), "
    "f AS (SELECT cc_num, MIN(t) AS first FROM k WHERE is_fraud = 1 GROUP BY 1), "
    "c AS (SELECT merchant, cc_num, COALESCE(BOOL_OR(t < first AND t >= first - INTERVAL 720 HOUR), FALSE) AS hit "
    "FROM k LEFT JOIN f USING (cc_num) WHERE is_fraud IS DISTINCT FROM 1 GROUP BY ALL) "
    f"SELECT merchant, COUNT(*)::BIGINT AS cards, COUNT(*) FILTER (WHERE hit)::BIGINT AS cards_hit_later, "
    f"{_pct('COUNT(*) FILTER (WHERE hit)', 'COUNT(*)')} AS hit_percentage FROM c GROUP BY merchant"
)

FRAUD_RINGS = (
    "WITH RECURSIVE f AS (SELECT * FROM txn_history WHERE is_fraud = 1 AND cc_num IS NOT NULL AND merchant IS NOT NULL "
    "AND state IS NOT NULL AND trans_date_trans_time IS NOT NULL), "
    "l AS (SELECT DISTINCT a.cc_num AS a, b.cc_num AS b FROM f a JOIN f b ON a.merchant = b.merchant AND a.state = b.state "
    "AND b.trans_date_trans_time BETWEEN a.trans_date_trans_time - INTERVAL 720 HOUR AND a.trans_date_trans_time + INTERVAL 720 HOUR), "
    "r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a), "
    "g AS (SELECT a AS cc_num, MIN(b) AS ring_id FROM r GROUP BY a), "
    "t AS (SELECT ring_id, COUNT(DISTINCT cc_num)::BIGINT AS ring_cards, COUNT(*)::BIGINT AS ring_fraud_cases, "
    "COALESCE(SUM(amt), 0)::DECIMAL(20,2) AS ring_stolen_amount FROM f JOIN g USING (cc_num) GROUP BY ring_id) "
    "SELECT cc_num, ring_id, ring_cards, ring_fraud_cases, ring_stolen_amount FROM g JOIN t USING (ring_id)"
)

EXPECTED_SQL |= {
    "fraud_rings": FRAUD_RINGS,
    "refused_rows_report": _refused_rows(),
    "batch_drift_report": _batch_drift(),
    "compromise_points": COMPROMISE_POINTS,
}
