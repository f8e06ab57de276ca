"""CSV dumps in, CSV ledgers and quarantine out.

Monthly dumps are headed CSV files whose first column is the unnamed
index.  They are read with a declared schema (every field as text, so
nothing is guessed), quotes escaped by doubling, and leading or trailing
whitespace kept, so blank and padded values reach the quality rules as
delivered.  Files sit in ``src_file=<name>`` folders or are named by
``src_file`` through the reader's file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import DUMP_FILE_SCHEMA, FILE_COL

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def dump_schema_with_file() -> T.StructType:
    return T.StructType(DUMP_FILE_SCHEMA.fields + [T.StructField(FILE_COL, T.StringType())])


def read_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ``src_file=<name>`` dump folders as raw text rows."""
    df = spark.read.options(**CSV_OPTIONS).schema(dump_schema_with_file()).csv(folder)
    return df.select(FILE_COL, *DUMP_FILE_SCHEMA.names)


def stream_dump_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The same files as a stream: each new file is picked up once, in arrival order.

    A micro-batch takes at most ``files_per_batch`` files, or all that wait,
    so a large backlog can be worked off in steps that can each be repeated.
    The stream jobs keep the earliest row per key by (src_file, row_idx)
    inside a batch, so loading several files at once gives the same result as
    loading them one by one, if they arrive in the order of their names.
    """
    limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return (
        spark.readStream.options(**CSV_OPTIONS, **limit)
        .schema(dump_schema_with_file())
        .csv(folder)
        .select(FILE_COL, *DUMP_FILE_SCHEMA.names)
    )


def write_csv_sink(df: DataFrame, path: str, by: str | None = None) -> None:
    """Write a ledger or quarantine as headed CSV (no index), replacing the folder.

    With ``by``, each value of that column gets a folder of its own.

    An empty frame still writes a header-only file, so a clean batch leaves
    an empty ledger instead of the previous run's issues.
    """
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    (writer.partitionBy(by) if by else writer).csv(path)


def read_csv_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a sink written by :func:`write_csv_sink` with its schema; values may hold line breaks."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)
