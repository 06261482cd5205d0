"""Joins whose small side is broadcast only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes of ``df`` (the length of each row written as JSON), in one pass."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", small_rows: int | None = None,
               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
               max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is measured to be small.

    The measurement counts rows and bytes of ``small`` (``small_rows`` may pass a row count already
    known; above the row bound the bytes are not measured). Beyond either bound the join is a
    shuffle join, where adaptive execution splits skewed keys of ``big``.
    """
    fits = small_rows is None or small_rows <= max_broadcast_rows
    if fits:
        n, nbytes = measured_size(small)
        fits = n <= max_broadcast_rows and nbytes <= max_broadcast_bytes
    side = F.broadcast(small) if fits else small
    return big.join(side, on, how)
