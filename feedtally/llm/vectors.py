"""Near-duplicate embeddings: exact cosine links inside each label, found tile by tile.

Vectors are turned to their principal axes, so that a few leading dimensions
carry most of a product. Tiles of vectors are compared on those first. What
the other dimensions can still add is at most the product of the two vectors'
remaining norms; pairs that cannot reach the threshold are dropped, and the
rest go on to the next dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.tables import by_group, components, local_components, met, stored, tiled

THRESHOLD = 0.93
TILE = 4096
# Rows of a tile that are compared with the others at a time.
STRIP = 512
# Leading dimensions after which pairs are dropped, as parts of all.
STEPS = (0.25, 0.5)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of dimensions, the axes of the unit vectors ``unit``, the widest first.

    Tasks add up products, and one square matrix for each number of
    dimensions reaches the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column("unit")
            sizes = np.diff(column.offsets.to_numpy())
            for d in np.unique(sizes):
                rows = np.stack(column.filter(pa.array(sizes == d)).to_numpy(zero_copy_only=False))
                sums[int(d)] = sums.get(int(d), 0) + rows.T @ rows
        for d, s in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([d] * d * d), pa.array(range(d * d)), pa.array(s.ravel())], names=["d", "i", "s"])

    summed = vectors.select("unit").mapInArrow(products, "d long, i long, s double").groupBy("d", "i").agg(F.sum("s").alias("s"))
    axes = {}
    for row in summed.groupBy("d").agg(F.sort_array(F.collect_list(F.struct("i", "s"))).alias("m")).collect():
        matrix = np.array([x["s"] for x in row["m"]]).reshape(row["d"], row["d"])
        axes[row["d"]] = np.linalg.eigh(matrix)[1][:, ::-1].copy()
    return axes


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``a`` and ``b``, unit vectors on their principal axes, whose product may reach ``threshold``."""
    d = a.shape[1]
    cuts = [max(1, int(d * s)) for s in STEPS] + [d]
    rest = [[np.sqrt((x[:, k:] ** 2).sum(axis=1)) for x in (a, b)] for k in cuts]
    left, right = rest[0]
    product = a[:, : cuts[0]] @ b[:, : cuts[0]].T
    i, j = np.nonzero(product + np.outer(left, right) >= threshold)
    product = product[i, j]
    for (k, end), norms in zip(zip(cuts, cuts[1:], strict=False), rest[1:], strict=True):
        left, right = norms
        product = product + np.einsum("ij,ij->i", a[i, k:end], b[j, k:end])
        able = product + left[i] * right[j] >= threshold
        i, j, product = i[able], j[able], product[able]
    return i, j


def near_duplicates(
    rows: DataFrame, vec: str = "vec_id", embedding: str = "embedding", label: str = "label", threshold: float = THRESHOLD,
) -> DataFrame:
    """Each vector's ``n_links``, ``component_id`` and whether it is ``kept``.

    Two vectors link when their labels are equal and their cosine, in double
    precision, is at least ``threshold``. ``n_links`` counts the others linked
    directly; the component is the smallest ``vec`` that links reach, and that
    vector is kept. Vectors without a label, null, zero, or with a null or
    non-finite component link with nothing, nor do vectors of different
    lengths. Repeated rows are vectors of their own; equal vectors of a label
    are compared once for all of them.
    """
    values = F.col(embedding).cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    sound = F.col(label).isNotNull() & (F.size(embedding) > 0) & (norm > 0) & (norm < float("inf"))
    every = stored(
        rows.select(F.col(vec).alias("vec"), F.when(sound, F.struct(F.col(label).alias("label"), F.col(embedding).alias("v"))).alias("of")),
        "vectors", row="row",
    )
    same = stored(
        every.where("of is not null").groupBy("of").agg(F.min("row").alias("id"), F.min("vec").alias("least"), F.count(F.lit(1)).alias("copies")),
        "vector-classes",
    )
    values = F.col("of.v").cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    units = same.select(
        "id", "copies", F.xxhash64("of.label", F.size("of.v")).alias("key"), F.transform(values, lambda x: x / norm).alias("unit")
    )
    axes = units.sparkSession.sparkContext.broadcast(principal_axes(units))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_group(batches, "group"):
            part = part.combine_chunks()
            ids, copies, groups, sides = (part[c].to_numpy() for c in ("id", "copies", "group", "side"))
            bounds = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
            for low, high in zip(bounds, bounds[1:], strict=False):
                if high - low < 2:
                    continue
                unit = np.stack(part["unit"].slice(low, high - low).to_numpy())
                turned = unit @ axes.value[unit.shape[1]]
                own, times, side = ids[low:high], copies[low:high], sides[low:high]
                pairs, links = [], np.zeros(high - low, np.int64)
                first = np.flatnonzero(side != 2)
                second = np.flatnonzero(side != 1)
                for at in range(0, len(first), STRIP):
                    strip = first[at : at + STRIP]
                    i, j = close_pairs(turned[strip], turned[second], threshold - 1e-9)
                    i, j = strip[i], second[j]
                    once = (i < j) | (side[i] != 0)
                    i, j = i[once], j[once]
                    exact = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
                    i, j = i[exact], j[exact]
                    links += np.bincount(i, times[j], high - low).astype(np.int64) + np.bincount(j, times[i], high - low).astype(np.int64)
                    least = local_components(high - low, i, j)
                    moved = np.flatnonzero(least != np.arange(high - low))
                    pairs.append((moved, least[moved]))
                least = local_components(high - low, *map(np.concatenate, zip(*pairs, strict=True)))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[linked]), pa.array(own[least[linked]]), pa.array(links[linked])], names=["a", "b", "links"]
                )

    dealt = tiled(units, "key", "id", TILE).select("group", "side", "id", "copies", "unit")
    found = stored(met(dealt).mapInArrow(compare, "a long, b long, links long"), "vector-links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    reached = components(found.select("a", "b"))
    classes = (
        same.join(links, "id", "left").join(reached, F.col("id") == F.col("node"), "left")
        .select("of", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(smallest, "component").select("of", "n_links", "component_id")
    return every.join(named, "of", "left").select(
        F.col("vec").alias(vec), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(vec) == F.col("component_id"), F.lit(False)))
