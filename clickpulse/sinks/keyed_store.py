"""Writing counter fields and documents to a keyed store (a Redis-like hash store).

Rows come as ``store_key, field, value``.  Values are absolute totals or whole
documents, so writing a row twice leaves the store unchanged: a retried task
or a replayed micro-batch is harmless.  Each partition opens one client from
``client_factory`` (for example ``lambda: redis.Redis(host=...)``) on the
executor, writes its rows with ``hset`` in pipelined chunks when the client
offers ``pipeline()``, and closes it.  No client library is imported here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

CHUNK = 1000


def write_entries(df: DataFrame, client_factory: Callable[[], object]) -> None:
    """``HSET store_key field value`` for every row, whatever it holds."""
    rows = df.select("store_key", "field", "value")

    def write_partition(partition):
        client = client_factory()
        target = client.pipeline() if hasattr(client, "pipeline") else client
        pending = 0
        for row in partition:
            target.hset(row.store_key, row.field, row.value)
            pending += 1
            if pending >= CHUNK and target is not client:
                target.execute()
                pending = 0
        if target is not client:
            target.execute()
        if hasattr(client, "close"):
            client.close()

    rows.foreachPartition(write_partition)


def write_counter_fields(df: DataFrame, client_factory: Callable[[], object]) -> None:
    """``HSET store_key field total`` for every counter row."""
    write_entries(df, client_factory)


def write_documents(df: DataFrame, client_factory: Callable[[], object]) -> None:
    """``HSET store_key field document``: replaces the stored document."""
    write_entries(df, client_factory)
