"""Arrival-time windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sliding_windows(
    df: DataFrame, time_col: str, length: str = "6 seconds", slide: str = "3 seconds", cols: Sequence[str] | None = None
) -> DataFrame:
    """One row per input row and window ``[s, s + length)`` holding its time.

    Window starts are whole multiples of ``slide`` since the epoch, so with a
    6-second length and a 3-second slide every row lands in exactly two
    windows.  Rows are expanded in place, with no shuffle, and the same call
    works on a stream.
    """
    cols = list(cols) if cols is not None else [c for c in df.columns]
    w = F.window(F.col(time_col), length, slide)
    out = df.select(w.alias("_w"), *cols)
    return out.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *cols)
