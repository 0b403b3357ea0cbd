"""Relational tables (catalog, outbox) read and appended through JDBC.

Reads are split into ``num_partitions`` range queries on a numeric, date or
timestamp column so a large table is scanned in parallel; appends are sent in
batches. The connection URL and credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, partition_column: str | None = None, lower_bound=None,
    upper_bound=None, num_partitions: int = 8, fetch_size: int = 10_000, properties: dict | None = None,
) -> DataFrame:
    """Scan a table; with a partition column the scan runs as parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def append_jdbc_table(df: DataFrame, url: str, table: str, batch_size: int = 10_000, max_connections: int = 8,
                      properties: dict | None = None) -> None:
    """Append rows in batches of ``batch_size`` over at most ``max_connections`` connections."""
    writer = (
        df.coalesce(max_connections).write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
        .option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
