"""Write tables as numbered Parquet files for stream replays, oldest first."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_files(folder: str, tables: list[pa.Table], start_index: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, table in enumerate(tables, start=start_index):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table, path)
        # Ascending modification times fix the order the file source offers them in.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def split_by(table: pa.Table, column: str, parts: int) -> list[pa.Table]:
    ordered = table.sort_by(column)
    size = -(-ordered.num_rows // parts)
    return [ordered.slice(i * size, size) for i in range(parts) if i * size < ordered.num_rows]


def ads_records(rows) -> pa.Table:
    """``rows`` of (log_offset, arrival epoch ms, value)."""
    offsets, arrivals, values = zip(*rows) if rows else ((), (), ())
    return pa.table(
        {
            "log_offset": pa.array(offsets, pa.int64()),
            "log_shard": pa.array([0] * len(offsets), pa.int32()),
            "arrival_ts": pa.array(arrivals, pa.timestamp("ms", tz="UTC")).cast(pa.timestamp("us", tz="UTC")),
            "value": pa.array(values, pa.string()),
        }
    )
