"""A fixed-size filter that spares a shuffle most rows a join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

# 2**26 bits are 8 MB, whatever the number of ids.
FILTER_BITS = 26
_PAGE_BITS = 15  # Spark's bitmap functions fill pages of 32,768 bits


class Membership:
    """Says of a hashed id "not in the set" (always right) or "maybe".

    Ids are 64-bit hashes; their low bits choose the filter's bit.  The filter has one hash function and a fixed size, so it can be sent to
    every task.  With very many ids it lets more rows through; callers must
    stay correct when it lets all of them through, and ``crowded`` tells when
    an exact join is worth its shuffle.
    """

    def __init__(self, ids: DataFrame, column: str):
        pages = (
            ids.select(F.col(column).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot"))
            .groupBy(F.shiftright("slot", _PAGE_BITS).alias("page"))
            .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit((1 << _PAGE_BITS) - 1))).alias("bits"))
            .collect()
        )
        self.bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        page_bytes = 1 << (_PAGE_BITS - 3)
        for page, bits in pages:
            self.bits[page * page_bytes:(page + 1) * page_bytes] = np.frombuffer(bits, np.uint8)
        self.crowded = float(np.bitwise_count(self.bits).sum()) > 0.1 * (1 << FILTER_BITS)

    def has(self, ids: np.ndarray) -> np.ndarray:
        slots = ids & ((1 << FILTER_BITS) - 1)
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _slot() -> Column:
    return F.xxhash64("row_id").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))


def _marks(ids: DataFrame) -> DataFrame:
    """The bits of the ids' slots, 64 to a row; ``2**FILTER_BITS / 64`` rows at most, so any task can hold them."""
    return stored(
        ids.groupBy(F.shiftright(_slot(), 6).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _slot().bitwiseAND(F.lit(63)).cast("int"))).alias("bits")), "marks")


def _marked(rows: DataFrame, marks: DataFrame, marked: bool) -> DataFrame:
    """The rows whose slot is marked, or those whose slot is not."""
    bit = F.call_function("shiftright", F.coalesce("bits", F.lit(0).cast("long")), _slot().bitwiseAND(F.lit(63)).cast("int")).bitwiseAND(F.lit(1))
    found = rows.join(F.broadcast(marks), F.shiftright(_slot(), 6) == F.col("word"), "left")
    return found.where(bit == int(marked)).select(*rows.columns)


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose ``row_id`` is in ``dropped``, moving few of them.

    A first filter holds the ids to drop, so what it does not know stays where it
    is.  Of the others, a join of ids alone finds the ones that it marks by chance.
    A second filter holds these, and only rows that both mark are joined whole.
    With more ids than the filters have room for, more rows are joined.
    """
    dropped = stored(dropped.select("row_id"), "dropped")
    first = _marks(dropped)
    spared = stored(_marked(rows.select("row_id"), first, True).join(dropped, "row_id", "left_anti"), "spared")
    both = _marked(_marked(rows, first, True), _marks(spared), True)
    return _marked(rows, first, False).unionByName(both.join(spared, "row_id", "left_semi"))
