"""Table scans with declared schemas.

A table is a Parquet file or folder ``<data_dir>/<name>.parquet``.  The scan
binds the declared schema, so a job reads the same types whatever the files
say, and Catalyst prunes unread columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def as_logged(loaded: DataFrame) -> DataFrame:
    """Rows of the loaded action table in the layout of the raw log, for operators that read that.

    Lists become comma-separated text again.  One that held separators only comes
    back as a comma: it is not blank, so its action keeps its kind.
    """
    def as_text(name: str):
        tokens = F.col(name)
        return F.when(tokens.isNotNull(), F.when(F.size(tokens) == 0, F.lit(",")).otherwise(F.array_join(tokens, ",")))

    def as_written(field):
        if isinstance(loaded.schema[field.name].dataType, T.ArrayType):
            return as_text(field.name)
        if field.name == "action_time":
            utc = F.to_utc_timestamp(F.col(field.name), F.current_timezone())
            return F.date_format(utc, "yyyy-MM-dd HH:mm:ss")
        return F.col(field.name).cast(field.dataType)

    return loaded.select(*(as_written(f).alias(f.name) for f in schemas.USER_VISIT_ACTION.fields))
