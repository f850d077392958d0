"""Keeping one copy per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: str | list[str], order_by: str | list[str]) -> DataFrame:
    """The row with the greatest ``order_by`` value(s) for each key.

    Built as ``max_by`` over a struct of the row, which aggregates partially
    before the shuffle, so a key with many copies never gathers them in one
    task.  Ties between identical copies are harmless.  Idempotent.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), rank).alias("_row"))
            .select(*[F.col(c) for c in keys], *[F.col(f"_row.{c}").alias(c) for c in rest])
            .select(*df.columns))
