"""Stored intermediate tables, distributed numbering and connected components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.streaming.workspace import run_folder

# Rows numbered by one window at a time are those of 2**BLOCK_BITS stored rows.
BLOCK_BITS = 16
# Bytes of text that a Python task works on at a time; a longer text comes alone.
SLICE_BYTES = 16 << 20


def stored(df: DataFrame, name: str, row: str | None = None) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint directory and read back.

    Cuts the lineage: a lost executor costs no more than the reading tasks,
    and values that differ between attempts of a task are fixed once written.
    ``row`` names a column to add that numbers the rows uniquely, with gaps.
    """
    if row is not None:
        df = df.withColumn(row, F.monotonically_increasing_id())
    path = run_folder(df.sparkSession, name).output("rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: Sequence[str], row: str, out: str) -> DataFrame:
    """Adds ``out``, numbers from 0 without gaps within ``group``.

    ``row`` is the unique number that :func:`stored` adds, and the groups are
    not null. A group of any size is spread over blocks of stored rows: rows
    are numbered inside their block, and each block starts after the rows of
    the group's earlier blocks.
    """
    group = list(group)
    blocks = df.withColumn("_block", F.shiftright(row, BLOCK_BITS))
    within = F.row_number().over(Window.partitionBy(*group, "_block").orderBy(row)) - 1
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.groupBy(*group, "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*group, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    return (
        blocks.withColumn("_within", within)
        .join(starts, [*group, "_block"])
        .select(*df.columns, (F.col("_start") + F.col("_within")).alias(out))
    )


def followed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``next``: the ``order`` columns of the row after it, and for the last row those of the first.

    Rows are dealt to tasks by ranges of ``order``, however its values are
    spread. Each task orders its own range, and only the first rows of the
    ranges are put in order together.
    """
    at = F.struct(*order)
    placed = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered-rows")
    ranges = Window.orderBy("_range")
    heads = placed.groupBy("_range").agg(F.min(at).alias("_head"))
    after = heads.select("_range", F.coalesce(F.lead("_head").over(ranges), F.first("_head").over(ranges)).alias("_after"))
    inside = F.lead(at).over(Window.partitionBy("_range").orderBy(*order))
    # There is one row for each task.
    found = placed.withColumn("_inside", inside).join(F.broadcast(after), "_range")
    return found.withColumn("next", F.coalesce("_inside", "_after")).drop("_range", "_inside", "_after")


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``most`` bytes of the column ``text``, one row at least.

    Batches are cut by rows, so a few with very long texts would otherwise
    need a lot of memory at once.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(size):
            before = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, before + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of ``n`` rows by the links between rows ``a`` and ``b``."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        after = least.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == least).all():
            return least
        least = after


def by_group(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """The batches cut anew between groups: rows sorted by ``group`` come with all others of theirs."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(group).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(group)[-1].as_py() != keys[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def tiled(rows: DataFrame, key: str, spread: str, tile: int) -> DataFrame:
    """``rows`` dealt to groups in which all rows of one ``key`` meet, at most ``2 * tile`` or so at a time.

    A key with more than ``tile`` rows is cut into tiles by the hash of the
    column ``spread``, and each pair of tiles is a group. Adds ``group``, by
    which :func:`met` brings rows together, and ``side``: rows of a group with
    sides 1 and 2 need only meet rows of the other side; 0 means all.
    """
    large = rows.groupBy(key).count().where(F.col("count") > tile).withColumn("_tiles", F.ceil(F.col("count") / tile)).drop("count")
    own = F.pmod(F.xxhash64(spread), F.coalesce("_tiles", F.lit(1)))
    every = F.sequence(F.lit(0).cast("long"), F.coalesce("_tiles", F.lit(1)) - 1)
    dealt = rows.join(large, key, "left").withColumn("_own", own).withColumn("_other", F.explode(every))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    side = F.when(F.col("_own") == F.col("_other"), 0).when(F.col("_own") < F.col("_other"), 1).otherwise(2)
    return dealt.withColumns({"group": F.xxhash64(key, low, high), "side": side}).drop("_tiles", "_own", "_other")


def met(dealt: DataFrame) -> DataFrame:
    """``dealt`` with the rows of each ``group`` side by side in one partition."""
    return dealt.repartition("group").sortWithinPartitions("group")


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)`` between long ids.

    Returns ``(node, component)`` for every id that occurs in a link with
    another id; the component is its smallest id. Links point in either
    direction and may repeat. Every round joins each id's neighbours to the
    smallest of them (large-star, then small-star), with only minima
    aggregated, so a node with very many links never gathers them in one
    place. Rounds end when the links no longer change, and each is stored.
    """
    edges = stored(links.where("a != b").select("a", "b").distinct(), "component-links")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        # Every link now points from the larger id to the smaller one.
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("_m"))
        small = (
            large.join(least, "a").where("b != _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
            .union(least.select("a", F.col("_m").alias("b")))
            .distinct()
        )
        edges = stored(small, "component-links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
