"""Documents dealt to shards of nearly equal size, equal texts together.

Longest-processing-time scheduling: bundles, the largest first, each go to
the shard with the least in it. The groups that must stay together are as many
as there are texts, so all but the large ones are first gathered by hash into a
fixed number of bundles; the schedule then needs the same memory for any corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.tables import numbered, stored

# Bundles of groups that the schedule deals out; a group with more than a bundle's even share is dealt by itself.
BUNDLES = 1 << 14


def longest_first(sizes: dict[tuple[bool, int], int], shards: int) -> dict[tuple[bool, int], int]:
    """The shard of each key of ``sizes``: the largest first, each to the least-loaded shard."""
    heap = [(0, s) for s in range(shards)]
    dealt = {}
    for key, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        dealt[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return dealt


def sharded(rows: DataFrame, group: Column, size: Column, shards: int, bundles: int = BUNDLES) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its place there, from 0 without gaps.

    Rows of equal ``group`` (nulls too) share a shard, and the shards' sums
    of ``size`` are as near to equal as the largest groups let them be. Only
    the sizes of bundles and large groups reach the driver. Columns of those names are replaced.
    """
    rows = stored(rows.withColumns({"_group": F.xxhash64(group), "_size": size.cast("long")}).drop("shard", "slot"), "sharding", row="_row")
    bundle = F.pmod("_group", F.lit(bundles))
    share = (rows.agg(F.sum("_size")).first()[0] or 0) / bundles
    large = F.col("_size") > F.lit(share)
    # Fewer groups than there are bundles can be large.
    groups = rows.groupBy("_group").agg(F.sum("_size").alias("_size"))
    units = groups.groupBy(large.alias("alone"), F.when(large, F.col("_group")).otherwise(bundle).alias("unit")).agg(F.sum("_size"))
    dealt = longest_first({(r[0], r[1]): r[2] for r in units.collect()}, shards)
    table = lambda alone, key, shard: F.broadcast(
        rows.sparkSession.createDataFrame([(u, s) for (a, u), s in dealt.items() if a == alone], f"{key} long, {shard} int")
    )
    rows = rows.withColumn("_bundle", bundle).join(table(True, "_group", "_alone"), "_group", "left").join(table(False, "_bundle", "_bundled"), "_bundle", "left")
    rows = rows.withColumn("shard", F.coalesce("_alone", "_bundled")).drop("_group", "_bundle", "_size", "_alone", "_bundled")
    return numbered(rows, ["shard"], "_row", "slot").drop("_row")
