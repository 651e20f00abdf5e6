"""Groups of equal texts, found by splitting documents byte by byte."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.membership import Membership, without_rows
from clickpulse.llm.storage import number_rows, stored

FIRST_BYTES = 64
# Each level reads this many times the bytes of the level before.
GROWTH = 8
# Bytes of text that a task remembers while it looks for copies.
TASK_BYTES = 64 << 20


def single_spaced(text: Column) -> Column:
    """The text with every run of space and U+0009 to U+000D as one space; null is empty.

    The pattern leaves out lone spaces, which stay as they are.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def _collapse(members: Membership):
    """Texts that may have a copy; of copies within a stretch of a task, only the first keeps its text."""
    def run(batches):
        first: dict[bytes, int] = {}
        for batch in batches:
            if sum(map(len, first)) > TASK_BYTES:
                first = {}
            batch = batch.filter(members.has(batch.column("hash").to_numpy()))
            ids, texts = batch.column("row_id").to_pylist(), batch.column("bytes").to_pylist()
            leads = [first.setdefault(text, row) for row, text in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), pa.array(leads, pa.int64()),
                 pa.array([text if row == lead else None for row, lead, text in zip(ids, leads, texts)], pa.binary())],
                ["row_id", "lead", "bytes"])
    return run


def _split(rows: DataFrame, width: int) -> DataFrame:
    """Split each bucket by the next ``width`` bytes; a row left alone needs no more reading."""
    part = Window.partitionBy("bucket", "n_bytes", "part")
    return (
        rows.select("row_id", "bucket", "n_bytes", F.substring("rest", 1, width).alias("part"),
                    F.expr(f"substring(rest, {width + 1})").alias("rest"))
        .select("row_id", F.min("row_id").over(part).alias("bucket"), "n_bytes",
                F.when(F.count("*").over(part) > 1, F.col("rest")).otherwise(F.lit(b"")).alias("rest"))
    )


def equal_text_groups(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Buckets of equal texts: ``row_id``, ``bucket``; rows that are missing are alone.

    ``rows`` comes from ``number_rows``.  Texts are compared single-spaced.
    This is a most-significant-byte-first radix partitioning spread over the
    cluster.  Rows are counted by length and first bytes; those that are not
    alone split by their next bytes, each bucket again and again, until a bucket
    has one row or its texts end.  Each level reads ``GROWTH`` times the bytes
    of the one before, so a long text takes a handful of levels, and bytes that
    were read are left behind.  No digest decides equality.  Copies within a
    task collapse before the first shuffle, so a text that makes up much of the
    input costs one row a task.
    """
    data = F.encode(single_spaced(F.col(f"doc.{text_col}")), "UTF-8")
    heads = stored(rows.select("row_id", data.alias("bytes")).select(
        F.xxhash64("row_id").alias("hash"), F.octet_length("bytes").alias("n_bytes"), F.substring("bytes", 1, FIRST_BYTES).alias("part")),
        "radix-heads")
    shared = heads.groupBy("n_bytes", "part").agg(F.count("*").alias("size")).where("size > 1")
    active = stored(heads.join(shared, ["n_bytes", "part"]).select("hash", "n_bytes"), "radix-active")
    longest = active.agg(F.max("n_bytes")).first()[0] or 0

    texts = stored(rows.select("row_id", F.xxhash64("row_id").alias("hash"), data.alias("bytes")).mapInArrow(
        _collapse(Membership(active, "hash")), "row_id long, lead long, bytes binary"), "radix-texts")
    split = texts.where("row_id = lead").select(
        "row_id", F.lit(0).cast("long").alias("bucket"), F.octet_length("bytes").alias("n_bytes"), F.col("bytes").alias("rest"))
    start, width = 0, FIRST_BYTES * GROWTH
    while start == 0 or start < longest:
        split = _split(split, width)
        start, width = start + width, width * GROWTH
    return texts.select("row_id", "lead").join(split.select(F.col("row_id").alias("lead"), "bucket"), "lead").select("row_id", "bucket")


def group_equal_texts(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every numbered row with its group of equal texts.

    Returns ``row_id``, ``doc_id``, ``keep_id`` (the smallest id of the group),
    ``group_size`` and ``kept``.  One row of a group stays: the one with the
    smallest id; among repeated ids, the first row; a null id comes last.  Null
    and empty texts are equal.  An empty table gives no rows.
    """
    ids = rows.select("row_id", F.col(f"doc.{id_col}").alias("doc_id"))
    named = ids.join(equal_text_groups(rows, text_col), "row_id", "left").withColumn("bucket", F.coalesce("bucket", "row_id"))
    stays = named.groupBy("bucket").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")).alias("first"),
        F.count("*").alias("group_size"))
    return named.join(stays, "bucket").select(
        "row_id", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("first.row_id")).alias("kept"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scanned: bool = False) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    For ``scanned`` see ``number_rows``.
    """
    rows = number_rows(docs, scanned)
    return without_rows(rows, group_equal_texts(rows, id_col, text_col).where("not kept")).select("doc.*")
