"""Distributed numbering of tables that are larger than Spark's sample for range bounds."""

from pyspark.sql import functions as F

from shoplens.functions.numbering import number_rows


def test_numbers_are_dense_on_a_large_written_table(spark, tmp_path):
    path = str(tmp_path / "wide")
    spark.range(400_000).select(F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 512).alias("wide")).write.parquet(path)
    numbered = number_rows(spark.read.parquet(path), [F.asc("k")], "n", partitions=16)
    found = numbered.agg(F.count("n"), F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(found) == (400_000, 400_000, 1, 400_000)
