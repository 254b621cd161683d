"""Materialising a small intermediate table that several branches of a
plan read.

Catalyst reuses an exchange only when two subtrees are identical; a filter
pushed into one branch makes them differ, and the expensive work under them
(e.g. aggregating every invoice line) would run once per branch.  A reliable
checkpoint computes the table once, stores it in the session's shared
checkpoint folder and cuts the lineage, so a lost executor re-reads it
instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tillroll.session import shared_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored result."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


@contextmanager
def persisted(df: DataFrame) -> Iterator[None]:
    """Keep ``df`` in memory, spilling to disk, while it is read several times."""
    if df.storageLevel.useMemory:  # The caller keeps it already.
        yield
        return
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield
    finally:
        df.unpersist()
