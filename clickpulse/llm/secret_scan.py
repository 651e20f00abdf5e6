"""Secrets in texts, also where they lie under layers of encoding."""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.multibyte import MultibyteIndex, utf8_bytes
from clickpulse.llm.words import slices

# What secrets look like, and the fewest characters of the last group that count.
KINDS = {
    "assign": (re.compile(rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 8),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(rb"([0-9a-f]{32,})"), 32),
}
# Every text with a secret or an encoded part has one of these.
CUES = r"(?i)password|passwd|secret|token|api_?key|akia|[0-9a-z+/_-]{16}|%[0-9a-f]{2}|\\[ux]|&#"
# What the layers of one text may add up to, beside eight times its own size.  Layers
# beyond that, as of data made to fill a machine, are counted and not read.
UNPACKED_BYTES = 16 << 20

_URL = re.compile(rb"%([0-9A-Fa-f]{2})")
_UNICODE = re.compile(
    rb"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
# A run of base64, which may go on over full lines.
_BASE64 = re.compile(rb"(?:[A-Za-z0-9+/_-]{60,76}\r?\n)+[A-Za-z0-9+/_-]*|[A-Za-z0-9+/_-]{16,}")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00|\x28\xb5\x2f\xfd")
_OPENERS = {
    b"\x1f": lambda: zlib.decompressobj(31), b"\x78": lambda: zlib.decompressobj(15), b"B": bz2.BZ2Decompressor,
    b"\xfd": lzma.LZMADecompressor,
}


@dataclass(frozen=True)
class Layer:
    """Bytes found under ``path`` encodings, each with the place in the text that it comes from."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    path: str = ""

    def under(self, data: bytes, starts: np.ndarray, ends: np.ndarray, encoding: str) -> Layer:
        return Layer(data, starts, ends, f"{self.path}>{encoding}".removeprefix(">"))


def _character(match: re.Match) -> bytes:
    digits = match[match.lastindex]
    code = int(digits, 10 if match.lastindex == 6 else 16)
    return chr(code).encode("utf-8", "replace") if code < 0x110000 else b"?"


def _unescaped(layer: Layer, escape: re.Pattern, decode, name: str) -> Iterator[Layer]:
    """The whole layer with its escapes replaced, so that what they are part of can be read."""
    data, starts, ends = bytearray(layer.data), layer.starts, layer.ends
    keep = None
    for match in escape.finditer(layer.data):
        if keep is None:
            keep, starts, ends = np.ones(len(data), bool), starts.copy(), ends.copy()
        start, end = match.span()
        plain = decode(match)  # never longer than the escape
        data[start:start + len(plain)] = plain
        keep[start + len(plain):end] = False
        starts[start:end], ends[start:end] = starts[start], ends[end - 1]
    if keep is not None:
        yield layer.under(np.frombuffer(data, np.uint8)[keep].tobytes(), starts[keep], ends[keep], name)


def _from_base64(layer: Layer) -> Iterator[Layer]:
    for match in _BASE64.finditer(layer.data):
        run = np.frombuffer(match[0], np.uint8)
        places = np.flatnonzero(run > 32)
        places = places[:len(places) - (len(places) % 4 == 1)]
        digits = run[places].tobytes().replace(b"-", b"+").replace(b"_", b"/")
        data = base64.b64decode(digits + b"=" * (-len(digits) % 4))
        places, byte = match.start() + places, np.arange(len(data))
        yield layer.under(data, layer.starts[places[byte * 8 // 6]], layer.ends[places[(byte * 8 + 7) // 6]], "base64")


def _unpacked(layer: Layer, room: int) -> Iterator[Layer | None]:
    """What compressed data in the layer unpacks to; None for more than ``room`` bytes."""
    at = 0
    while found := _PACKED.search(layer.data, at):
        packed, at = layer.data[found.start():], found.end()
        opener = _OPENERS.get(packed[:1])
        try:
            if opener:
                tool = opener()
                data, used = tool.decompress(packed, room + 1), len(packed) - len(tool.unused_data if tool.eof else b"")
            else:
                with zstandard.ZstdDecompressor().stream_reader(packed) as reader:
                    data, used = reader.read(room + 1), len(packed)
        except (zlib.error, OSError, EOFError, lzma.LZMAError, zstandard.ZstdError):
            continue
        if len(data) > room:
            yield None
        elif data:
            at = found.start() + used
            ends = layer.starts[found.start()], layer.ends[at - 1]
            yield layer.under(data, *(np.broadcast_to(end, len(data)) for end in ends), "compressed")


def _inner_layers(layer: Layer, room: int) -> Iterator[Layer | None]:
    yield from _unescaped(layer, _URL, lambda match: bytes([int(match[1], 16)]), "url")
    yield from _unescaped(layer, _UNICODE, _character, "unicode")
    yield from _from_base64(layer)
    if layer.path:  # text itself can't hold compressed data
        yield from _unpacked(layer, room)


def find_secrets(text: bytes, unpacked_bytes: int = UNPACKED_BYTES) -> tuple[list[tuple[int, int, int, str]], int]:
    """Secrets of a UTF-8 text as (start, kind's number, end, path) in order, and how many layers were left closed.

    A worklist holds the layers to read, at first the text.  Each is scanned for
    secrets and unwrapped by one more encoding wherever it has any; what comes out
    joins the list.  Data that came from the same place before does not, so data
    that unpacks to itself ends.
    """
    places, room = np.arange(len(text), dtype=np.int32), unpacked_bytes + 8 * len(text)
    waiting, seen, found, closed = [Layer(text, places, places + 1)], set(), {}, 0
    while waiting:
        layer = waiting.pop()
        for number, (pattern, least) in enumerate(KINDS.values()):
            for match in pattern.finditer(layer.data):
                if len(match[match.lastindex]) >= least:
                    span = int(layer.starts[match.start()]), number, int(layer.ends[match.end() - 1])
                    found[span] = min(found.get(span, layer.path), layer.path, key=lambda path: (len(path), path))
        for inner in _inner_layers(layer, room):
            if inner is None or len(inner.data) > room:
                closed += 1
                continue
            if not inner.data:
                continue
            name = xxhash.xxh3_128_digest(inner.data), int(inner.starts[0]), int(inner.ends[-1])
            if name not in seen:
                seen.add(name)
                room -= len(inner.data)
                waiting.append(inner)
    return [(*span, path) for span, path in sorted(found.items())], closed


def _scan(batches):
    names = list(KINDS)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("path", pa.string())]))
    for batch in slices(batches):
        texts = pc.fill_null(batch.column("text"), "")
        secrets: list[list[dict]] = [[] for _ in range(len(texts))]
        closed = np.zeros(len(texts), np.int64)
        for row in pc.indices_nonzero(pc.match_substring_regex(texts, CUES)).to_pylist():
            data, _ = utf8_bytes(texts.slice(row, 1))
            found, closed[row] = find_secrets(data.tobytes())
            if found:
                index = MultibyteIndex(data)
                starts, ends = (index.to_chars(np.array([f[k] for f in found])).tolist() for k in (0, 2))
                secrets[row] = [{"kind": names[f[1]], "start": a, "end": b, "path": f[3]} for f, a, b in zip(found, starts, ends)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(secrets, kind), pa.array(closed)], ["doc_id", "secrets", "n_closed"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text: ``doc_id``, ``secrets`` and ``n_closed``.

    A secret has its ``kind`` (of ``KINDS``), ``start`` and ``end`` (exclusive) in
    code points of the text, and the ``path`` of encodings it lies under, as in
    ``url>base64``; those in plain sight have an empty path.  URL escapes, Unicode
    escapes, base64 and compressed data are unwrapped as deep as they go.  Under
    an encoding, the place is that of the encoded characters; in compressed data
    it is the whole of it.  ``n_closed`` counts layers over the limit of
    ``UNPACKED_BYTES``.  Null and empty texts have no secrets; repeated rows are
    scanned each.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_scan, T.StructType([
        docs.schema["doc_id"], T.StructField("secrets", T.ArrayType(T.StructType([
            T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
            T.StructField("path", T.StringType())]))), T.StructField("n_closed", T.LongType())]))


def listed(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas; a place once for each kind."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
