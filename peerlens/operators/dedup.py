"""Keeping one row per key by an explicit order.

DataFrames have no arrival order, so every dedup names its ordering columns. The
kept row is found with ``min``/``max`` over a struct that leads with the ordering
columns: a hash-partitioned aggregate that reduces each key inside every map task
before the shuffle, so a key holding a third of all rows still moves only one row
per task. A window ``row_number`` would instead sort every row of a hot key in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__picked"


def keep_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    latest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the smallest by ``order``, or the largest if ``latest``.

    Ties on ``order`` are broken by the remaining columns, so the result is
    deterministic. Column order and types are kept.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    pick = F.max(packed) if latest else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias(_PICK))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"{_PICK}.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def dedup_first_seen(raw: DataFrame, order: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """The first landed line of each video across all segments.

    Lines with a NULL ``video_id`` are dropped. Idempotent, and independent of how
    the input is partitioned.
    """
    return keep_extreme(raw.where(F.col("video_id").isNotNull()), ["video_id"], order)


def dedup_per_segment(raw: DataFrame, order: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """The first landed line of each (video, segment); a video may stay in several."""
    return keep_extreme(
        raw.where(F.col("video_id").isNotNull()), ["video_id", "strategy_segment"], order
    )
