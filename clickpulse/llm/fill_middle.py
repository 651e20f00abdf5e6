"""Texts rearranged for training a model to fill in their middle."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.multibyte import MultibyteIndex, utf8_bytes
from clickpulse.llm.words import slices

# What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


def _check_marks(marks: tuple[str, str, str]) -> None:
    """A text without marks must not gain one where it meets the marks."""
    for mark in marks:
        if not mark or any(mark[0] in other[1:] or (other is not mark and other.startswith(mark)) for other in marks):
            raise ValueError(f"marks must start with a character that no mark holds later, and none may start another: {marks}")


def _draws(ids: list, seed: int) -> np.ndarray:
    """Four numbers for each id, the same wherever and whenever it is handled."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").astype(np.int64).reshape(-1, 4)


class _Lines:
    """Places between lines; a line ends after its line feed or with its text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, index: MultibyteIndex):
        self.starts, self.ends = bounds[:-1], bounds[1:]
        self.breaks = np.flatnonzero(data == 10)
        self.first = np.searchsorted(self.breaks, self.starts)
        self.whole = np.searchsorted(self.breaks, self.ends) - self.first
        open_end = np.zeros(len(self.starts), bool)
        filled = self.ends > self.starts
        open_end[filled] = data[self.ends[filled] - 1] != 10
        self.count = self.whole + open_end

    def after(self, units: np.ndarray) -> np.ndarray:
        """The byte after so many units of each text."""
        inside = (units > 0) & (units <= self.whole)
        places = np.where(units > 0, self.ends, self.starts)
        places[inside] = self.breaks[(self.first + units)[inside] - 1] + 1
        return places


class _Characters:
    """Places between code points."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, index: MultibyteIndex):
        self.index, chars = index, index.to_chars(bounds)
        self.starts, self.count = chars[:-1], np.diff(chars)

    def after(self, units: np.ndarray) -> np.ndarray:
        return self.index.to_bytes(self.starts + units)


UNITS = {"lines": _Lines, "characters": _Characters}


def _rearrange(unit: str, seed: int, percent: int, suffix_first: int, marks: tuple[str, str, str]):
    p, s, m = (mark.encode() for mark in marks)
    marked = re.compile(b"|".join(map(re.escape, (p, s, m))))

    def run(batches):
        for batch in slices(batches):
            data, bounds = utf8_bytes(batch.column("text"))
            index = MultibyteIndex(data)
            cutter = UNITS[unit](data, bounds, index)
            draws = _draws(batch.column("doc_id").to_pylist(), seed)
            units = np.sort(draws[:, :2] % (cutter.count + 1)[:, None], axis=1)
            first, second = cutter.after(units[:, 0]), cutter.after(units[:, 1])
            forms = np.where(draws[:, 2] % 100 >= percent, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm")).tolist()
            raw, out = data.tobytes(), []
            for row, (start, a, b, end) in enumerate(zip(*(c.tolist() for c in (bounds[:-1], first, second, bounds[1:])))):
                if start == end or forms[row] != "plain" and marked.search(raw, start, end):
                    forms[row] = "plain"
                if forms[row] == "plain":
                    out.append(raw[start:end])
                elif forms[row] == "psm":
                    out.append(b"".join((p, raw[start:a], s, raw[b:end], m, raw[a:b])))
                else:
                    out.append(b"".join((s, raw[b:end], p, raw[start:a], m, raw[a:b])))
            chars = [index.to_chars(c) for c in (bounds[:-1], first, second)]
            plain = np.array([form == "plain" for form in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(cutter.count, pa.int64()), pa.array(forms, pa.string()),
                 *(pa.array(np.diff(chars, axis=0)[k], pa.int64(), mask=plain) for k in (0, 1)), pa.array(out, pa.binary()).cast(pa.string())],
                ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])
    return run


def fill_in_middle(docs: DataFrame, unit: str = "lines", seed: int = 7, percent: int = 100, suffix_first: int = 50,
                   marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut whole texts into prefix, middle and suffix and put the middle last.

    Texts are cut between ``unit`` s, ``lines`` or ``characters``, at two places
    drawn from a hash of ``seed`` and the id, so a document is always cut alike.
    Of all texts, ``percent`` are rearranged; of these, ``suffix_first`` percent
    get the form ``spm`` (suffix, prefix, middle), the others ``psm``.  ``marks``
    stand before the parts.  Texts that are empty or hold a mark stay ``plain``.

    Returns for each row ``doc_id, n_units, form, prefix_chars, middle_chars,
    output``; the two lengths are in code points, and null where the form is
    plain.  A null text counts as empty, a null id draws like an empty one;
    repeated rows are cut alike.  An empty table gives no rows.
    """
    _check_marks(marks)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_rearrange(unit, seed, percent, suffix_first, marks), T.StructType([
        docs.schema["doc_id"], T.StructField("n_units", T.LongType()), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())]))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
