"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import new_work_dir, ship_package

#: Where :func:`stored` wrote each table.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

#: Makes Spark delete the shuffle files of a query when it ends, not when its driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, **settings: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and continue from that copy.

    The copy cuts the lineage, is compressed, lets later reads pick columns, and
    outlives lost executors. The shuffle files that led to it are deleted at once.
    ``settings`` of the session hold while the table is written.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/data"
    settings = {SHUFFLE_CLEANUP: "true", **settings}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    table = spark.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` wrote in this run. Nothing that is still to be computed may read them."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A text table of a data folder; its Python helpers are sent to the workers first."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
