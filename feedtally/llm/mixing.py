"""Sources mixed to target weights by weighted sampling without replacement.

Every source gets a share of the words of the whole corpus. A source whose
share exceeds its size is repeated: whole epochs come first, and the rest is
sampled by the Efraimidis-Spirakis method, in which each document draws an
exponential key scaled by its quality weight and the smallest keys win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
# Ranges of the sampling key that are summed by themselves in each source.
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    """The number of words in ``text``; 0 when it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, source: str = "source", weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources``, one row for each, with ``weight``: ``weights`` in turn, by source name, null last."""
    nth = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, F.pmod(nth, F.lit(len(weights)))))


def source_targets(sources: DataFrame, most: float = MOST_EPOCHS) -> DataFrame:
    """``sources`` (with ``source_size`` and ``weight``) with ``target``, words to take from each.

    Targets are in proportion to the weights and add up to all sizes. None is
    above ``most`` times its source's size; what such a source leaves over is
    shared by the others in the same proportion. Sources enter in the order
    in which a rising common level would fill them: those that fill before
    the level their successors need are full, and the others share the rest.
    """
    limit = F.lit(float(most)) * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source_size"), F.col("weight"))
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) - full) / weights
    return (
        sources.withColumn("_level", level)
        .withColumn("_level", F.max(F.when(limit > F.col("_level") * F.col("weight"), F.col("_level"))).over(everywhere))
        .withColumn("target", F.coalesce(F.least(limit, F.col("_level") * F.col("weight")), limit))
        .drop("_level")
    )


def sampling_key(quality: Column, *identity: Column, seed: int = 42) -> Column:
    """Each row's exponential key; the same rows always draw the same keys.

    A row of twice the ``quality`` is twice as likely to come next.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / quality


def _cuts(rows: DataFrame, gaps: DataFrame, source: str, size: str) -> DataFrame:
    """Where documents, taken in the order of their keys, don't fit in what their source still misses.

    ``gaps`` has the words ``_gap`` to take from each source ``_of``. Each
    round leaves out the documents larger than the gap and sums the others up
    to the first that no longer fits. That one is the round's cut, and the
    next round goes on behind it with the smaller gap, until all that are left
    fit. Adds ``_cuts``, the place ``at`` of each cut and the ``gap`` of its
    round; ``_gap`` becomes what was missing after the last cut.
    """
    none = F.array().cast("array<struct<gap:bigint,at:struct<_key:double,_row:bigint>>>")
    state = gaps.withColumns({"_cuts": none, "_open": F.lit(True)})
    ranges = Window.partitionBy("_of").orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, 0)
    within = Window.partitionBy("_of").orderBy("_key", "_row").rowsBetween(Window.unboundedPreceding, 0)
    while True:
        now = state.where("_open").select("_of", "_gap", F.get("_cuts", F.size("_cuts") - 1)["at"].alias("_last"))
        left = (
            rows.select(F.col(source).alias("_from"), F.col(size).alias("_size"), "_key", "_row", "_range")
            .join(now, F.col("_from").eqNullSafe(F.col("_of")))
            .where("_size > 0 AND _size <= _gap").where(F.col("_last").isNull() | (F.struct("_key", "_row") > F.col("_last")))
        )
        # The keys' ranges are summed first, so only the rows of the range with the cut are put in order.
        cut_range = (
            left.groupBy("_of", "_gap", "_range").agg(F.sum("_size").alias("_size"))
            .withColumn("_sum", F.sum("_size").over(ranges)).where("_sum > _gap")
            .groupBy("_of").agg(F.max(F.struct("_range", (F.col("_sum") - F.col("_size")).alias("before"))).alias("_cut"))
            .select(F.col("_of").alias("_cut_of"), "_cut")
        )
        cut = (
            left.join(cut_range, F.col("_of").eqNullSafe(F.col("_cut_of")) & (F.col("_range") == F.col("_cut._range")))
            .withColumn("_sum", F.col("_cut.before") + F.sum("_size").over(within)).where("_sum > _gap")
            .groupBy("_of").agg(F.min(F.struct("_key", "_row", (F.col("_sum") - F.col("_size")).alias("taken"))).alias("_first"))
            .select(F.col("_of").alias("_cut_of"), "_first")
        )
        found = F.struct(F.col("_gap").alias("gap"), F.struct("_first._key", "_first._row").alias("at"))
        state = stored(
            state.join(cut, F.col("_of").eqNullSafe(F.col("_cut_of")), "left").select(
                "_of", (F.col("_gap") - F.coalesce("_first.taken", F.lit(0))).alias("_gap"),
                F.when(F.col("_first").isNotNull(), F.array_append("_cuts", found)).otherwise(F.col("_cuts")).alias("_cuts"),
                F.col("_first").isNotNull().alias("_open"),
            ),
            "mixing-cuts",
        )
        if state.where("_open").isEmpty():
            return state.drop("_open")


def mixed(
    rows: DataFrame, identity: list[str], quality: Column | None = None, source: str = "source", size: str = "size",
    weights: tuple[float, ...] = WEIGHTS, most: int = MOST_EPOCHS,
) -> DataFrame:
    """How much of each document the mix takes.

    ``rows`` has one row for each document, with its ``size`` in words and its
    ``source``; the columns ``identity`` tell documents apart, and random keys
    are drawn from them. Adds ``source_size``, ``target`` (its source's) and
    ``taken``: a multiple of ``size``, as documents are taken whole, at most
    ``most`` times. After the whole epochs, documents are taken in the order
    of their keys, and those that don't fit in what is still missing are
    passed over; so in the end none is left that would fit. ``quality`` is a
    positive weight (null or none: 1). A null source is a source of its own, and
    a repeated row is a document of its own. Columns of those names are replaced.
    """
    quality = F.lit(1.0) if quality is None else F.coalesce(quality.cast("double"), F.lit(1.0))
    key = sampling_key(quality, *[F.col(c) for c in identity])
    kept = [c for c in rows.columns if c not in ("source_size", "target", "taken")]
    rows = stored(rows.select(*kept, key.alias("_key"), F.floor(F.exp(-key) * KEY_RANGES).alias("_range")), "mixing", row="_row")
    sizes = rows.groupBy(source).agg(F.sum(size).alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        source_targets(cycled_weights(sizes, source, weights), most)
        .withColumn("_epochs", F.least(epochs, F.lit(most)))
        .withColumn("_rest", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))
        .withColumnRenamed(source, "_source"),
        "mixing-targets",
    )
    cuts = _cuts(rows, targets.select(F.col("_source").alias("_of"), F.col("_rest").alias("_gap")), source, size)
    # The first cut at or behind a document tells how much was missing when its turn came.
    place = F.struct("_key", "_row")
    cut = F.get(F.filter("_cuts", lambda c: c["at"] >= place), 0)
    fits = (F.col(size) <= F.coalesce(cut["gap"], F.col("_gap"))) & ~F.coalesce(cut["at"] == place, F.lit(False))
    taken = (F.col("_epochs") + F.when(fits, 1).otherwise(0)) * F.col(size)
    of_source = targets.join(cuts, F.col("_source").eqNullSafe(F.col("_of"))).select("_source", "source_size", "target", "_epochs", "_gap", "_cuts")
    return rows.join(of_source, F.col(source).eqNullSafe(F.col("_source"))).select(*kept, "source_size", "target", taken.alias("taken"))
