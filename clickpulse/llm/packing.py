"""Packing tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import base64
import itertools
import json
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.storage import stored
from clickpulse.llm.words import slices

# How byte-level BPE cuts text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OPEN_BINS = 4096
# Pieces packed by one task; each task leaves at most OPEN_BINS bins part full.
TASK_PIECES = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_special_tokens(path: str) -> dict[str, int]:
    """The added tokens of a tokenizer's JSON file, which text is cut at before anything else."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def _blank_bytes(*more: int) -> np.ndarray:
    """Marks ASCII white space and controls, and the bytes given, in a table of all bytes."""
    table = np.zeros(256, bool)
    table[[*range(9, 14), *range(28, 33), *more]] = True
    return table


# Bytes that may end or start white space; characters of two bytes that start with 0xC3 to 0xDF are none.
_ENDS_BLANK, _STARTS_BLANK = _blank_bytes(*range(0x80, 0x100)), _blank_bytes(0xC2, 0xE1, 0xE2, 0xE3)


def _safe_cuts(data: np.ndarray) -> np.ndarray:
    """Offsets of the spaces before which text can be cut without changing its tokens.

    That is a space between two characters that are no white space.
    """
    at = np.flatnonzero(data[2:-1] == 32) + 2
    letter = (data[at - 2] >= 0xC3) & (data[at - 2] < 0xE0) & (data[at - 1] >= 0x80)
    return at[(letter | ~_ENDS_BLANK[data[at - 1]]) & ~_STARTS_BLANK[data[at + 1]]]


class ChunkEncoder:
    """Token ids of whole texts, encoding each distinct chunk of a slice once.

    Special tokens hold no space, since texts are cut into chunks there.
    """

    def __init__(self, ranks: dict[bytes, int], special_tokens: dict[str, int]):
        if any(" " in token for token in special_tokens):
            raise ValueError("special tokens with a space are not supported")
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens)

    def ids(self, texts: pa.Array):
        """Yield the ids of each text as a uint32 array; a null text has none."""
        texts = pa.array(pc.fill_null(texts, "").to_pylist(), pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[:len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[:ends[-1]] if raw else np.empty(0, np.uint8)
        cuts = np.sort(np.concatenate([_safe_cuts(data), ends]), kind="stable")
        cuts = cuts[np.concatenate([[True], cuts[1:] != cuts[:-1]])]
        chunks = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), raw or pa.py_buffer(b""))
        coded = chunks.dictionary_encode()
        encoded = [self.encoding.encode(c, allowed_special="all") for c in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        starts, codes, bounds = np.cumsum(sizes) - sizes, coded.indices.to_numpy(), np.searchsorted(cuts, ends)
        for first, last in itertools.pairwise(bounds):
            own = codes[first:last]
            places = np.cumsum(sizes[own]) - sizes[own]
            yield flat[np.repeat(starts[own] - places, sizes[own]) + np.arange(int(sizes[own].sum()))]


def _cut(ranks: dict[bytes, int], special_tokens: dict[str, int], length: int, end_id: int):
    def run(batches):
        encoder = ChunkEncoder(ranks, special_tokens)
        for batch in slices(batches):
            rows, out = [], []
            for row, ids in enumerate(encoder.ids(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                first = len(ids) % length or length
                starts = [0, *range(first, len(ids), length)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append(row)
                    out.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], special_tokens: dict[str, int], length: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole documents, end each with ``end_id`` and cut those over ``length``.

    Returns ``doc_id, piece, start, length, ids_crc32`` (the checksum of the
    piece's ids as little-endian 32-bit numbers).  All pieces of a cut document
    but the first are full.  A null text is empty: one piece with the end alone.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_cut(ranks, special_tokens, length, end_id), T.StructType([
        docs.schema["doc_id"], T.StructField("piece", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))]))


class BestFit:
    """Online best fit with a bounded number of open bins.

    Bins are kept by their free space, and a bitset marks the free spaces that
    some open bin has: a piece goes to the lowest set bit that is large enough.
    When too many bins are open, the fullest closes.
    """

    def __init__(self, length: int, open_bins: int):
        self.length, self.open_bins = length, open_bins
        self.bits, self.bins, self.count, self.made = 0, [[] for _ in range(length + 1)], 0, 0

    def _take(self, free: int) -> int:
        number = self.bins[free].pop()
        if not self.bins[free]:
            self.bits ^= 1 << free
        self.count -= 1
        return number

    def add(self, size: int) -> tuple[int, int]:
        """Place a piece; returns its bin and its offset there."""
        fitting = self.bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.length, self.made
            self.made += 1
        left = free - size
        if left:
            self.bins[left].append(number)
            self.bits |= 1 << left
            self.count += 1
            if self.count > self.open_bins:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return number, self.length - free


def _place(length: int, open_bins: int):
    def run(frames):
        packer = BestFit(length, open_bins)
        for frame in frames:
            places = [packer.add(size) for size in frame["length"].tolist()]
            numbers = np.array([p[0] for p in places], np.int64)
            yield frame.assign(sequence_id=(frame["task"].to_numpy(np.int64) << 40) + numbers,
                               offset=np.array([p[1] for p in places], np.int64)).drop(columns="task")
    return run


def pack_pieces(pieces: DataFrame, length: int = 2048, open_bins: int = OPEN_BINS) -> DataFrame:
    """Put pieces (column ``length``) into as few sequences of ``length`` as best fit can.

    Adds ``sequence_id`` and ``offset``; pieces fill a sequence from 0 without
    gaps.  Pieces are dealt evenly over tasks of about ``TASK_PIECES`` each, so
    the sequences that stay part full don't grow with the cluster.  An empty
    table gives no rows.
    """
    pieces = stored(pieces, "pieces")
    tasks = pieces.count() // TASK_PIECES + 1
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return (
        pieces.repartition(tasks).withColumn("task", F.spark_partition_id())
        .mapInPandas(_place(length, open_bins), schema)
    )


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], special_tokens: dict[str, int], length: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise, cut and pack whole documents; one row for each piece."""
    return pack_pieces(token_pieces(docs, ranks, special_tokens, length, end_id, id_col, text_col), length)
