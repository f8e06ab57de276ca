"""Column names and schemas of the raw batch, the fact table and the ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 data fields of a monthly dump, in file order (after the index column).
RAW_FIELDS = (
    "trans_date_trans_time", "cc_num", "merchant", "category", "amt",
    "first", "last", "gender", "street", "city", "state", "zip",
    "lat", "long", "city_pop", "job", "dob", "trans_num", "unix_time",
    "merch_lat", "merch_long", "is_fraud",
)

# Position columns that locate a raw row: the file and its own index column.
FILE_COL = "src_file"
ROW_COL = "row_idx"
POSITION = (FILE_COL, ROW_COL)

KEY = "trans_num"

# CSV header -> stored column name, where they differ.
RENAMES = {"first": "first_name", "last": "last_name"}

# Stored fact table, in table order.
STORED_SCHEMA = T.StructType([
    T.StructField("index", T.LongType()),
    T.StructField("trans_date_trans_time", T.TimestampNTZType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DecimalType(10, 2)),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DecimalType(10, 6)),
    T.StructField("long", T.DecimalType(10, 6)),
    T.StructField("city_pop", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DecimalType(10, 6)),
    T.StructField("merch_long", T.DecimalType(10, 6)),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("high_value_risk", T.IntegerType()),
])
STORED_COLUMNS = tuple(f.name for f in STORED_SCHEMA.fields)

# Raw batch as delivered: position columns plus every field as text.
RAW_SCHEMA = T.StructType(
    [T.StructField(FILE_COL, T.StringType()), T.StructField(ROW_COL, T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_FIELDS]
)

# Schema of one dump file: the unnamed index column, then the 22 fields.
DUMP_FILE_SCHEMA = T.StructType(
    [T.StructField(ROW_COL, T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_FIELDS]
)

# Issue ledger written by an audit, with the position of the failing row.
LEDGER_SCHEMA = T.StructType([
    T.StructField(FILE_COL, T.StringType()),
    T.StructField(ROW_COL, T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("invalid_value", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])
