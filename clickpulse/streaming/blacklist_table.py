"""The blacklist table that jobs share.

Every job adds its bans under a name of its own, in one folder for each of its
micro-batches, so jobs never write to the same place and a repeated micro-batch
replaces what it wrote before.  Readers take the entries of all writers, also
while those run.  A ban has the arrival batch that caused it and holds for the
batches after it, so a job that is behind another one, or runs again over old
clicks, comes to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.operators.blacklist import initial_bans
from clickpulse.streaming import state

_SCHEMA = T.StructType([
    T.StructField("userid", T.StringType()), T.StructField("ban_batch", T.LongType()), T.StructField("writer", T.StringType()),
    T.StructField(state.BATCH_COL, T.LongType()),
])


class BlacklistTable:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def add(self, bans: DataFrame, writer: str, batch_id: int = 0) -> None:
        """Store ``userid, ban_batch`` as what ``writer`` banned in a micro-batch."""
        state.write_batch(bans.select("userid", "ban_batch"), f"{self.root}/writer={writer}", batch_id)

    def add_entries(self, blacklist: DataFrame, writer: str = "initial") -> None:
        """Store users who are banned from the start."""
        self.add(initial_bans(blacklist), writer)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every entry: ``userid, ban_batch, writer, micro_batch``."""
        rows = state.read_folders(spark, self.root, f"writer=*/{state.SPAN_COL}=*/{state.BATCH_COL}=*", _SCHEMA)
        return spark.createDataFrame([], _SCHEMA) if rows is None else rows.select(_SCHEMA.names)

    def bans(self, spark: SparkSession, writer: str | None = None, before: int = 0) -> DataFrame:
        """Each banned user with the first ban.

        A ``writer`` that names itself gets its own bans only of the micro-batches
        ``before`` the given one, so a repeated micro-batch reads what it read at first.
        """
        rows = self.rows(spark)
        if writer is not None:
            rows = rows.filter((F.col("writer") != F.lit(writer)) | (F.col(state.BATCH_COL) < F.lit(before)))
        return rows.groupBy("userid").agg(F.min("ban_batch").alias("ban_batch"))

    def users(self, spark: SparkSession) -> DataFrame:
        return self.rows(spark).select("userid").distinct()
