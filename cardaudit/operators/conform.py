"""Conversion of raw text fields to the stored column types.

The stored column spec (one row per stored column: name, position, CSV
header, stored type, VARCHAR length limit, nullability, key flag) drives the
conversion.  A missing field becomes null; a present field that does not
convert is *invalid* and is reported by name, never silently nulled.

Conversions: VARCHAR keeps the text as is within its length limit; BIGINT
and INT take signed digits within range; NUMERIC(p,s) takes numerals,
rounded half away from zero to s places, that fit p digits; TIMESTAMP
takes ``yyyy-MM-dd HH:mm:ss`` ('T' and a fraction allowed) as zone-less
local time; DATE takes ``yyyy-MM-dd``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..schema import FILE_COL, POSITION, RAW_FIELDS, STORED_SCHEMA


@dataclass(frozen=True)
class FieldRule:
    column_name: str
    position: int
    csv_header: str | None
    stored_type: str
    max_length: int | None
    nullable: bool
    is_key: bool

    @property
    def spark_type(self) -> str:
        return spark_type(self.stored_type)


def spark_type(stored_type: str) -> str:
    """Spark SQL type name of a stored type name."""
    t = stored_type.strip().upper()
    m = re.fullmatch(r"(?:NUMERIC|DECIMAL)\((\d+),\s*(\d+)\)", t)
    if m:
        return f"decimal({m.group(1)},{m.group(2)})"
    simple = {
        "BIGINT": "bigint", "INT": "int", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz",
        "TIMESTAMP_NTZ": "timestamp_ntz", "DATE": "date", "VARCHAR": "string", "STRING": "string",
    }
    if t not in simple:
        raise ValueError(f"unsupported stored type {stored_type!r}")
    return simple[t]


def read_field_spec(spec_df: DataFrame) -> list[FieldRule]:
    """Load the stored column spec, ordered by position.

    The spec is schema metadata (one row per stored column), so it is small
    by construction and is brought to the Spark driver to build the plan.
    """
    rows = spec_df.select(
        "column_name", "position", "csv_header", "stored_type", "max_length", "nullable", "is_key"
    ).orderBy("position").collect()
    return [FieldRule(**r.asDict()) for r in rows]


def default_field_spec() -> list[FieldRule]:
    """The spec of the standard fact table, for callers without a spec table."""
    lengths = {"merchant": 255, "category": 100, "first_name": 100, "last_name": 100,
               "gender": 10, "street": 255, "city": 100, "state": 10, "job": 255, "trans_num": 100}
    names = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INT", "date": "DATE",
             "timestamp_ntz": "TIMESTAMP"}
    headers = {f: f for f in RAW_FIELDS}
    headers.update({"first_name": "first", "last_name": "last"})
    rules = []
    for i, f in enumerate(STORED_SCHEMA.fields, start=1):
        st = f.dataType.simpleString()
        stored = names.get(st) or st.replace("decimal", "NUMERIC").upper()
        header = "" if f.name == "index" else headers.get(f.name)
        rules.append(FieldRule(f.name, i, header, stored, lengths.get(f.name),
                               f.name not in ("index", "trans_num"), f.name == "trans_num"))
    return rules


def file_fields(spec: list[FieldRule]) -> list[FieldRule]:
    """Spec entries that come from a named CSV column (not the index)."""
    return [r for r in spec if r.csv_header]


def _parse_trimmed(t: Column, st: str) -> Column:
    """Convert already trimmed, present text to a non-text stored type."""
    if st in ("bigint", "int"):
        return F.when(t.rlike(C.INTEGER_RE), t.try_cast(st))
    if st.startswith("decimal"):
        return F.when(t.rlike(C.NUMERAL_RE), t.try_cast(st))
    if st == "timestamp_ntz":
        return F.when(t.rlike(C.TIMESTAMP_RE), t.try_cast("timestamp_ntz"))
    if st == "date":
        return F.when(t.rlike(C.DATE_RE), t.try_cast("date"))
    raise ValueError(st)


def _convert_present(raw: Column, missing: Column, rule: FieldRule) -> Column:
    st = rule.spark_type
    if st == "string":
        fits = F.lit(True) if rule.max_length is None else (F.length(raw) <= rule.max_length)
        return F.when(~missing & fits, raw)
    return F.when(~missing, _parse_trimmed(C.trimmed(raw), st))


def convert(raw: Column, rule: FieldRule) -> Column:
    """The stored value of a raw text field; null when missing or invalid."""
    return _convert_present(raw, C.is_missing(raw), rule)


def is_invalid(raw: Column, rule: FieldRule) -> Column:
    """A present field that does not convert to its stored type."""
    return ~C.is_missing(raw) & convert(raw, rule).isNull()


def conform(batch: DataFrame, spec: list[FieldRule], keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Typed rows in the stored layout plus ``problems``.

    Output: ``keep`` columns, every stored column that has a CSV header (with
    invalid fields null) and ``problems``, the sorted stored names of the
    invalid fields (empty when none).  One narrow projection, no shuffle.
    """
    fields = file_fields(spec)
    values, invalid = [], {}
    for r in fields:
        raw = F.col(r.csv_header)
        missing = C.is_missing(raw)
        value = _convert_present(raw, missing, r)
        values.append(value.alias(r.column_name))
        invalid[r.column_name] = ~missing & value.isNull()
    any_invalid = F.lit(False)
    for cond in invalid.values():
        any_invalid = any_invalid | cond
    # Built in name order, so the list is sorted without sorting each row; rows
    # without problems (nearly all) skip building it.  With an array function in
    # the projection Spark compiles it as many small methods; fused into one, the
    # conversions are too long for the JVM to compile and run slower.
    listed = F.array_compact(F.array(*[F.when(invalid[n], F.lit(n)) for n in sorted(invalid)]))
    problems = F.when(any_invalid, listed).otherwise(F.array().cast("array<string>"))
    return batch.select(*keep, *values, problems.alias("problems"))


def schema_gate(batch: DataFrame, spec: list[FieldRule],
                index_column: str = "row_idx", ignore: tuple[str, ...] = ("src_file",)) -> DataFrame:
    """Problems of a batch against the spec: (column, problem, rows).

    'missing' and 'unexpected' compare column names (the index column stands
    for the empty index header); 'uncastable' counts present values of a
    non-text column that do not convert; 'too_long' counts text over its
    length limit.  All counts come from a single aggregation pass.
    """
    spark = batch.sparkSession
    headers = {(r.csv_header if r.csv_header != "" else index_column): r
               for r in spec if r.csv_header is not None}
    batch_cols = [c for c in batch.columns if c not in ignore]
    problems: list[tuple[str, str, int]] = []
    problems += [(h, "missing", 0) for h in headers if h not in batch_cols]
    problems += [(c, "unexpected", 0) for c in batch_cols if c not in headers]

    checks = []
    for col_name in batch_cols:
        rule = headers.get(col_name)
        if rule is None or col_name == index_column:
            continue
        raw = F.col(col_name)
        if rule.spark_type == "string":
            if rule.max_length is not None:
                too_long = ~C.is_missing(raw) & (F.length(raw) > rule.max_length)
                checks.append((col_name, "too_long", F.count_if(too_long)))
        else:
            checks.append((col_name, "uncastable", F.count_if(is_invalid(raw, rule))))

    fixed = spark.createDataFrame(problems, "column string, problem string, rows bigint")
    if not checks:
        return fixed
    counts = batch.agg(*[agg.alias(f"c{i}") for i, (_, _, agg) in enumerate(checks)])
    stack = ", ".join(f"'{c}', '{p}', c{i}" for i, (c, p, _) in enumerate(checks))
    measured = counts.selectExpr(f"stack({len(checks)}, {stack}) AS (column, problem, rows)")
    return fixed.unionByName(measured.where(F.col("rows") > 0))


def refused_rows_report(typed: DataFrame, spec: list[FieldRule]) -> DataFrame:
    """Per file, source field and reason, the rows of :func:`conform` that the stored table cannot take.

    ``missing``: a required field is absent; ``too_long``: a text exceeds its
    column's limit; ``uncastable``: another value does not fit its type.  A row
    with two broken fields counts under both.
    """
    fields = file_fields(spec)
    reason = lambda r, why: F.struct(F.lit(r.csv_header).alias("source_field"), F.lit(why).alias("reason"))
    required = [F.when(F.col(r.column_name).isNull() & ~F.array_contains("problems", r.column_name), reason(r, "missing"))
                for r in fields if not r.nullable]
    told = F.create_map(*(x for r in fields for x in (F.lit(r.column_name), reason(r, "too_long" if r.spark_type == "string" else "uncastable"))))
    broken = F.concat(F.array_compact(F.array(*required)), F.transform("problems", lambda name: told[name]))
    return (typed.select(FILE_COL, F.inline(broken)).groupBy(FILE_COL, "source_field", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))
