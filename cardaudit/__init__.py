"""Spark-native data quality and fraud analytics for card transactions.

The package reads raw transaction batches (every field as text, as a CSV
reader delivers them), checks them against quality rules, keeps an issue
ledger, removes copies, flags high-value payments and loads a typed fact
table by full refresh or by an idempotent incremental append.  On the fact
table it reports fraud volume, rate and loss by many dimensions.

Every operator is a function from DataFrames to a DataFrame built from
Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation; nothing row-level is collected
to the Spark driver.
"""

__version__ = "0.1.0"
