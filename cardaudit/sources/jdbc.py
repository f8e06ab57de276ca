"""Writing the fact table into a relational database over JDBC.

Spark's JDBC writer sends rows in batches from every partition in parallel
and commits per partition; ``truncate`` keeps the target table's
definition (keys, indexes) on overwrite.  The number of partitions bounds
the number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_ROWS = 50_000


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_rows: int = BATCH_ROWS,
               max_connections: int | None = None) -> None:
    """Write ``df`` to ``table`` at ``url`` in batches of ``batch_rows`` rows."""
    out = df.coalesce(max_connections) if max_connections else df
    writer = (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_rows)
        .option("truncate", "true")
        .mode(mode)
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
