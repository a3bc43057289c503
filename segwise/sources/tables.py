"""Access to the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Whether ``<tables_dir>/<name>.parquet`` exists (file or folder), on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
