"""Order-dependent steps that stay distributed when one key is huge.

A topic partition or a job's progress log can hold a large share of all rows,
so "the next row in order within a key" is not computed with one window over
the whole key.  Rows are cut into fixed blocks of the order value; the next
row is found inside the block, and for a block's last row it is the first row
of the key's next non-empty block, found over the much smaller table of block
heads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str] = (), block: int = 1 << 16
) -> DataFrame:
    """Adds ``next_<order>`` and ``next_<c>`` for each ``carry`` column.

    The next row is the following one within ``keys`` by ``(order, *carry)``;
    NULL on the last row of a key.  ``order`` is an integer column.
    """
    keys, carry = list(keys), list(carry)
    fields = [order, *carry]
    b = F.floor(F.col(order) / F.lit(block)).alias("_blk")
    d = df.select(*df.columns, b)
    w = Window.partitionBy(*keys, "_blk").orderBy(*[F.col(c) for c in fields])
    d = d.withColumn("_next", F.lead(F.struct(*fields)).over(w))
    # A plain minimum is aggregated by hash before the shuffle; one over a struct has to be sorted.
    least = F.min(F.struct(*fields)) if carry else F.struct(F.min(order).alias(order))
    heads = d.groupBy(*keys, "_blk").agg(least.alias("_head"))
    wb = Window.partitionBy(*keys).orderBy("_blk")
    heads = heads.select(*keys, "_blk", F.lead("_head").over(wb).alias("_next_head"))
    d = d.join(heads, on=[*keys, "_blk"], how="left")
    nxt = F.coalesce(F.col("_next"), F.col("_next_head"))
    return d.select(*df.columns, *[nxt[c].alias(f"next_{c}") for c in fields])


def missing_runs(present: DataFrame, keys: Sequence[str], pos: str, step: int = 1, block: int = 1 << 16) -> DataFrame:
    """Maximal runs of absent positions between a key's least and greatest present one.

    ``present`` holds integer positions ``pos`` (repeats allowed).  Returns
    ``keys`` plus ``gap_start`` and ``gap_end`` (inclusive), in units of
    ``step``.
    """
    keys = list(keys)
    distinct = present.select(*keys, pos).distinct()
    nxt = with_next(distinct, keys, pos, block=block)
    return nxt.where(F.col(f"next_{pos}") > F.col(pos) + step).select(
        *keys, (F.col(pos) + step).alias("gap_start"), (F.col(f"next_{pos}") - step).alias("gap_end")
    )
