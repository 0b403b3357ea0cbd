"""Distributed dense numbering of a whole DataFrame in a given order.

A window with an ORDER BY and no PARTITION BY runs in a single task. Instead
the rows are range-partitioned on the order and written once, numbered inside each
range, and shifted by the cumulative row count of the ranges before them. Spark samples
the range bounds anew whenever it partitions, so numbers and counts must come from the
same written copy. The offset
table has one row per range partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize


def number_rows(df: DataFrame, order: list[Column], out: str = "rn", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` (ties broken arbitrarily but stably)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_local") + F.coalesce("_offset", F.lit(0)))
        .drop("_range", "_local", "_offset")
    )
