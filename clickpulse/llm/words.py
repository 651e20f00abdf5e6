"""Words of whole texts as Arrow and numpy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at a time inside a task; one longer text is a slice alone.
SLICE_BYTES = 8 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start, done = 0, 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start, done = end, int(ends[end - 1])


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and where each text's words start and end.

    A word is a run of characters other than space and U+0009 to U+000D; only
    A-Z are lower-cased.  A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    filled = pc.greater(pc.binary_length(flat), 0)
    if pc.all(filled).as_py() is False:
        before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
        flat, bounds = flat.filter(filled), before[bounds]
    return flat, bounds


def hash_strings(values: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each string."""
    if not len(values):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and the texts' bounds."""
    flat, bounds = split_words(texts)
    codes = flat.dictionary_encode()
    return hash_strings(codes.dictionary)[codes.indices.to_numpy()], bounds


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` consecutive word hashes."""
    count = max(0, len(hashes) - width + 1)
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = out * _MIX + hashes[k:k + count]
    return mixed(out)
