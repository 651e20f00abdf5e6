"""Web archives with an index that is written first and read first."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.storage import shared_store, stored
from clickpulse.session import run_folder

# Payloads under this size are always stored in full.
REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
# Neighbouring records are fetched by one read of up to READ_BYTES, across gaps of up to GAP_BYTES.
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
# Records of so many bytes of an archive are read by one task.
TASK_BYTES = 32 << 20

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, date: str) -> bytes:
    """One gzip member with a response, or with a revisit that has the HTTP head only."""
    payload = page["payload"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = head if revisit else head + payload
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or "")
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Date", date), ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha256:{page['digest']}"),
        *([("WARC-Profile", _REVISIT), ("WARC-Refers-To-Page", page["refers_to"])] if revisit else []),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _write(folder: str, date: str):
    def run(batches):
        store, root = shared_store(folder)
        store.create_dir(root, recursive=True)
        out, name = None, None
        try:
            for batch in batches:
                places = []
                for page in batch.to_pylist():
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"  # a repeated task writes files of its own
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    record = _record(page, date)
                    places.append((name, out.tell(), len(record)))
                    out.write(record)
                archives, offsets, lengths = zip(*places) if places else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), batch.column("digest"), pa.array(archives, pa.string()),
                     pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    ["page_id", "url", "digest", "archive", "offset", "length"])
        finally:
            if out is not None:
                out.close()
    return run


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> tuple[DataFrame, str]:
    """Write a WARC record for every page; returns the index and the folder.

    The index has ``page_id, url, digest, archive, offset, length`` of every
    record.  Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one
    with the smallest id is stored and the others refer to it.  Where that id is
    repeated, each of its rows is stored; rows with a null id are stored too.  A
    null page is empty, a null URL stays null in the index.

    ``folder`` must be one that all executors reach, by default a new one under
    ``spark.checkpoint.dir``.  Archives that no index row names come from tasks
    that were run again and can be ignored.
    """
    spark = pages.sparkSession
    folder = folder or run_folder(spark, "archives")
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    repeats = rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    repeats = stored(repeats, "archive-repeats")
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    rows = rows.join(repeats, "digest", "left").select("page_id", "url", "digest", refers, "payload")
    kind = pages.schema[id_col].dataType
    index = rows.mapInArrow(_write(folder, date), T.StructType([
        T.StructField("page_id", kind), *(T.StructField(c, T.StringType()) for c in ("url", "digest", "archive")),
        T.StructField("offset", T.LongType()), T.StructField("length", T.LongType())]))
    return stored(index, "archive-index"), folder


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """The WARC header fields, the HTTP head and the payload of one gzip member."""
    header, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    head, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, head, payload


def _runs(rows: list[dict]) -> Iterator[list[dict]]:
    """Cut rows in order of archive and offset into runs that one read fetches."""
    run: list[dict] = []
    for row in rows:
        if run and (row["archive"] != run[0]["archive"] or row["offset"] > run[-1]["offset"] + run[-1]["length"] + GAP_BYTES
                    or row["offset"] + row["length"] > run[0]["offset"] + READ_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def _read(folder: str, with_payload: bool):
    def run(batches):
        store, root = shared_store(folder)
        name, source = None, None
        for batch in batches:
            for wanted in _runs(batch.to_pylist()):
                if wanted[0]["archive"] != name:
                    name = wanted[0]["archive"]
                    source = store.open_input_file(f"{root}/{name}")
                start = wanted[0]["offset"]
                data = source.read_at(wanted[-1]["offset"] + wanted[-1]["length"] - start, start)
                records = []
                for row in wanted:
                    at = row["offset"] - start
                    fields, head, payload = parse_record(data[at:at + row["length"]])
                    full = fields["WARC-Type"] == "response"
                    if full:
                        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                    else:
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    records.append((fields["WARC-Target-URI"], fields["WARC-Type"], digest, size, fields.get("WARC-Refers-To-Page"),
                                    payload if with_payload and full else None))
                columns = list(zip(*records))
                kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["page_id"] for r in wanted], batch.schema.field("page_id").type),
                     *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["page_id", "target_uri", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"])
    return run


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` selects, by byte ranges.

    Tasks take stretches of archives, sort their records by offset and fetch
    neighbours together.  ``payload_digest`` and ``payload_bytes`` are those of
    the payload as read.  A revisit has none: there both come from its header,
    ``payload`` is null and ``refers_to`` names the page that has it.  An empty
    selection gives no rows.
    """
    kind = index.schema["page_id"].dataType
    # The index is small beside what it points to, so tasks are counted by archive bytes.
    tasks = int(index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    return (
        index.select("page_id", "archive", "offset", "length", F.floor(F.col("offset") / TASK_BYTES).alias("stretch"))
        .repartition(tasks, "archive", "stretch").sortWithinPartitions("archive", "offset")
        .mapInArrow(_read(folder, with_payload), T.StructType([
            T.StructField("page_id", kind), *(T.StructField(c, T.StringType()) for c in ("target_uri", "record_type", "payload_digest")),
            T.StructField("payload_bytes", T.LongType()), T.StructField("refers_to", T.StringType()), T.StructField("payload", T.BinaryType())]))
        .withColumn("refers_to", F.col("refers_to").cast(kind))
    )
