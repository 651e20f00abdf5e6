"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import run_folder


def shared_store(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path such as ``file:/x``, ``s3a://bucket/x`` or ``hdfs://host/x``, for reading and writing inside tasks."""
    path = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path))
    return fs.FileSystem.from_uri(path)


def written(df: DataFrame, job: str) -> str:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir``; returns the folder."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a lost executor costs the tasks that read the table, not
    the work that made it.
    """
    path = written(df, job)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(docs: DataFrame, scanned: bool = False) -> DataFrame:
    """``docs`` as one struct column ``doc`` beside a ``row_id`` that stays the same however often it is read.

    With ``scanned``, ``docs`` is a Parquet table just as it was read.  Its rows are
    then numbered by file and place, and no copy of them is written; the table of
    files, one row for each, is small beside them and goes to every task.
    """
    doc = F.struct("*").alias("doc")
    if not scanned:
        return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), doc), "rows")
    files = docs.select(F.col("_metadata.file_path").alias("file")).distinct()
    files = stored(files.select("file", F.row_number().over(Window.orderBy("file")).cast("long").alias("number")), "files")
    places = docs.select(doc, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    return places.join(F.broadcast(files), "file").select((F.shiftleft("number", 40) + F.col("place")).alias("row_id"), "doc")
