"""Repeated deliveries: rows that share a record key (``seq``, or ``path`` for
image files) are one record delivered more than once, equal in every column."""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_delivery(df: DataFrame, key: str = "seq") -> DataFrame:
    """Keep one row per record.

    In a batch this is ``distinct()``: copies are equal in every column, and a
    plain distinct runs as a hash aggregation that collapses copies map-side
    (``dropDuplicates`` on one column would sort every partition to take the
    first row). On a stream it is ``dropDuplicates([key])``, so the state
    keeps only the key of each record seen.
    """
    if df.isStreaming:
        return df.dropDuplicates([key])
    return df.distinct()
