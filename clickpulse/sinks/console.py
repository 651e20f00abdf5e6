"""Printing whole results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_rows(df: DataFrame) -> None:
    """Print every row of ``df`` in order, tab-separated under a header.

    Partitions come to the driver one at a time, so a long result is printed
    whole without being held at once.
    """
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if value is None else str(value) for value in row))
