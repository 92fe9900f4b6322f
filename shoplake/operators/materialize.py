"""Materializing an intermediate result that several branches of a job read.

Without it, each branch re-derives the intermediate from its sources (for a
request set: a full scan and parse of the request log per branch).  A
reliable checkpoint writes it once to the session's shared checkpoint folder
and cuts the lineage, so a lost executor recomputes from the written copy.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from shoplake.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# What is kept at the moment, by number, and how many of the newest are kept at most.
_SHARED: dict[int, DataFrame] = {}
_NUMBERS = count()
KEPT = 64


def share(df: DataFrame) -> DataFrame:
    """Keep an intermediate that several branches of one plan read, computing
    it once.  Lazy: it is built by the first action and kept in memory with
    spill to disk; lost blocks are recomputed from the lineage.  Callers free what a
    stage of work shared with ``shared_mark`` and ``release_shared``; beyond ``KEPT``
    the oldest are freed, which a plan that still reads them recomputes."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    _SHARED[next(_NUMBERS)] = kept
    while len(_SHARED) > KEPT:
        _SHARED.pop(min(_SHARED)).unpersist()
    return kept


def shared_mark() -> int:
    return next(_NUMBERS)


def release_shared(mark: int = 0) -> None:
    """Unpersist every intermediate shared since ``mark``."""
    for number in [n for n in _SHARED if n >= mark]:
        _SHARED.pop(number).unpersist()
