"""How quality filters interact: what each one removes under every order in which they could run.

A document passes or fails each filter whatever the others say, so one count per
combination of outcomes tells everything about every order. Spark counts the
combinations; their number depends on the filters, not on the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#$%&*|]"
FILTERS = "ABCDE"

# What a filter's axis of outcomes (pass, fail) is multiplied with.
PASS, FAIL, ANY = (1, 0), (0, 1), (1, 1)


def text_failures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with whether each text (null: empty) fails the filters ``A`` to ``D``.

    A: fewer than 100 words. B: under 80 % of the words are distinct. C: over
    10 % of the characters are the capitals A to Z. D: holds any of ``#$%&*|``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = docs.withColumn("_words", F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)))
    counted = words.withColumns({"_n": F.size("_words"), "_distinct": F.size(F.array_distinct("_words"))})
    return counted.withColumns({
        "A": F.col("_n") < 100,
        "B": F.col("_distinct") * 100 < F.col("_n") * 80,
        "C": F.regexp_count(whole, F.lit("[A-Z]")) * 100 > F.length(whole) * 10,
        "D": whole.rlike(SYMBOL),
    }).drop("_words", "_n", "_distinct")


def outcome_counts(
    rows: DataFrame, part: str, same: str, order: str, filters: Sequence[str] = FILTERS[:-1], copies: str = FILTERS[-1],
    tallies: Sequence[str] = ("good", "toxic"),
) -> DataFrame:
    """Documents per ``part`` and combination of outcomes, with one more filter that fails copies.

    Of the rows equal in ``same``, wherever they are, one with the least
    ``order`` (null last) passes the filter ``copies``; the others fail it, rows
    that repeat the least included. The boolean ``filters`` are the same for
    equal rows. Adds ``documents`` and the number of true values of each of
    ``tallies``. Equal rows are counted before they are shuffled, so a text
    that fills a third of the table arrives as a few rows.
    """
    alike = rows.groupBy(same, part, *filters, *tallies).agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"))
    place = F.row_number().over(Window.partitionBy(same).orderBy(F.col("_first").asc_nulls_last(), part, *tallies))
    original = F.when(place == 1, 1).otherwise(0)
    split = alike.withColumn("_original", original).select(
        part, *filters, *tallies, F.inline(F.array(
            F.struct(F.lit(False).alias(copies), F.col("_original").cast("long").alias("_m")),
            F.struct(F.lit(True).alias(copies), (F.col("_n") - F.col("_original")).alias("_m")),
        )),
    ).where("_m > 0")

    def total(tally: str) -> Column:
        return F.sum(F.when(F.col(tally), F.col("_m")).otherwise(0)).alias(tally)

    return split.groupBy(part, *filters, copies).agg(F.sum("_m").alias("documents"), *map(total, tallies))


def selectors(filters: Sequence[str]) -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every order's steps, and for each step what to multiply the axes with to count one kind of document."""
    steps, chosen = [], {"kept": [], "removed": [], "fails": [], "unique_fails": []}
    for order in permutations(range(len(filters))):
        for step, own in enumerate(order):
            steps.append(("".join(filters[i] for i in order), step + 1))
            earlier = {i: PASS for i in order[:step]}
            others = {i: PASS for i in order if i != own}
            for name, axes in {
                "kept": {**earlier, own: PASS}, "removed": {**earlier, own: FAIL}, "fails": {own: FAIL}, "unique_fails": {**others, own: FAIL},
            }.items():
                chosen[name].append([axes.get(i, ANY) for i in range(len(filters))])
    return steps, {k: np.array(v) for k, v in chosen.items()}


def interactions(counts: DataFrame, part: str, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What every filter does at every step of every order, for each ``part`` of :func:`outcome_counts`.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and, for the filter
    at that step, the documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (it fails them, but an earlier one removed them),
    ``unique_fails`` (it alone fails them), ``good_lost`` and ``toxic_lost``
    (such documents among the removed) and ``shapley`` (what it removes, summed
    over all orders). A part's counts form a tensor with one axis for each
    filter; every figure is a contraction of it. No documents give no rows.
    """
    k = len(filters)
    steps, chosen = selectors(filters)
    own = [order[step - 1] for order, step in steps]

    def contract(table: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((3, *[2] * k), np.int64)
        at = tuple(table[f].to_numpy().astype(int) for f in filters)
        for cell, name in zip(cells, ("documents", "good", "toxic"), strict=True):
            cell[at] = table[name]

        def counted(name: str) -> np.ndarray:
            axes = [x for i in range(k) for x in (chosen[name][:, i], [k + 1, i])]
            return np.einsum(cells, [k, *range(k)], *axes, [k, k + 1], optimize=True)

        removed = counted("removed")
        made = pd.DataFrame({"part": table[part].iloc[0], "filter_order": [s[0] for s in steps], "step": [s[1] for s in steps]})
        made["kept"], made["removed"] = counted("kept")[0], removed[0]
        made["redundant"] = counted("fails")[0] - removed[0]
        made["unique_fails"] = counted("unique_fails")[0]
        made["good_lost"], made["toxic_lost"] = removed[1:]
        made["shapley"] = made.groupby(pd.Series(own))["removed"].transform("sum")
        return made

    figures = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    found = counts.groupBy(part).applyInPandas(contract, f"part string, filter_order string, step int, {figures}")
    return found.withColumnRenamed("part", part)
