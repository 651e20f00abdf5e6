"""Positions in UTF-8 text, by byte and by code point."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and ends.  A null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


class MultibyteIndex:
    """Converts places between code points and bytes.

    Only characters of several bytes are recorded: where each starts, and how many
    bytes all of them up to it have beyond their first.  Between two of them, and so
    in all of an ASCII text, the two kinds of places differ by a constant.
    """

    def __init__(self, data: np.ndarray):
        self.by_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.by_byte]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.by_char = self.by_byte - self.excess[:-1]

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        """Code points before each byte place; the places are character starts or the end."""
        return places - self.excess[np.searchsorted(self.by_byte, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before each code point place."""
        return places + self.excess[np.searchsorted(self.by_char, places)]
