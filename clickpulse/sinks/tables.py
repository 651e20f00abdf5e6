"""Table writers.

* ``replace_catalog_table`` drops and recreates a catalog table (optionally
  partitioned, optionally at an explicit location).
* ``append_stamped`` appends a result stamped with one task id for the run, so
  every run's rows stay apart in a shared result table.
* ``append_jdbc`` appends to a relational database with batched inserts, one
  connection per partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_task_id() -> str:
    return str(uuid.uuid4())


def replace_catalog_table(
    df: DataFrame,
    table: str,
    location: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Drop ``table`` if it exists and create it from ``df``; returns the new table.

    With ``location`` the table is external and its files go there; the
    location must not hold files yet.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location).mode("errorifexists")
    else:
        writer = writer.mode("overwrite")
    writer.saveAsTable(table)
    return spark.table(table)


def stamp_task_id(df: DataFrame, task_id: str, column: str = "taskId") -> DataFrame:
    return df.select(F.lit(task_id).alias(column), *df.columns)


def append_stamped(
    df: DataFrame,
    task_id: str,
    path: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Append ``df`` with a leading ``taskId`` column to a path or catalog table.

    Returns this run's rows read back from the written table, without the
    stamp, so callers see exactly what was stored.
    """
    if (path is None) == (table is None):
        raise ValueError("give exactly one of path or table")
    stamped = stamp_task_id(df, task_id)
    spark = df.sparkSession
    if table is not None:
        stamped.write.mode("append").format("parquet").saveAsTable(table)
        stored = spark.table(table)
    else:
        stamped.write.mode("append").parquet(path)
        stored = spark.read.parquet(path)
    return stored.filter(F.col("taskId") == F.lit(task_id)).select(*df.columns)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    batch_size: int = 1000,
) -> None:
    """Batched JDBC inserts; ``num_partitions`` caps concurrent connections."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=properties or {})
