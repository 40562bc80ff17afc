"""How many visitors go on from one kind of click to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.time import MS_PER_DAY, MS_PER_HOUR, utc_wall_clock

STEPS = ("firstPage", "search", "addToCart", "checkout")
WINDOW_MS = 7 * MS_PER_DAY


def _among(values: list[Column]) -> Column:
    """Whether a click's time is one of ``values``, some of which may be null."""
    found = F.lit(False)
    for value in values:
        found = found | F.coalesce(F.col("event_ms") == value, F.lit(False))
    return found


def _telling_clicks(clicks: DataFrame, steps: int) -> DataFrame:
    """The few clicks of each visitor and block of time that decide how far anyone gets.

    A way that enters a block goes on with the first click of its next step,
    then the first click of the step after that, and so on. Of the ways that
    begin in a block and get equally far in it, the latest is the best: it is
    the last click before the last click of the next step. No other click matters.
    """
    block = Window.partitionBy("visitor", "_day", "_block")
    is_step = lambda k: F.col("step") == k
    earliest, latest = {}, {}
    found = clicks
    for length in range(steps):
        new = {}
        for first in range(2, steps + 1 - length):
            last = first + length
            allowed = is_step(last) if not length else is_step(last) & (F.col("event_ms") >= F.col(earliest[first, last - 1]))
            earliest[first, last] = f"_earliest_{first}_{last}"
            new[earliest[first, last]] = F.min(F.when(allowed, F.col("event_ms"))).over(block)
        for first in range(1, steps + 1 - length):
            last = first + length
            allowed = is_step(first) if not length else is_step(first) & (F.col("event_ms") <= F.col(latest[first + 1, last]))
            latest[first, last] = f"_latest_{first}_{last}"
            new[latest[first, last]] = F.max(F.when(allowed, F.col("event_ms"))).over(block)
        found = found.withColumns(new)
    telling = F.lit(False)
    for k in range(1, steps + 1):
        ends = [F.col(name) for (_, last), name in earliest.items() if last == k]
        starts = [F.col(name) for (first, _), name in latest.items() if first == k]
        telling = telling | (is_step(k) & _among(ends + starts))
    return found.where(telling).select("visitor", "event_ms", "step").distinct()


def conversion_funnel(clicks: DataFrame, steps: Sequence[str] = STEPS, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per day of landing and step: the visitors who get that far within ``window_ms``.

    ``clicks`` has ``visitor``, ``event_ms`` and ``category``. A visitor gets
    to a step with one click for each step up to it, none earlier than the one
    before. Clicks without a visitor are left out. Days on which nobody makes
    the first step have no row; later steps that nobody reaches have 0.

    A visitor with a third of all clicks is no burden: their clicks are first
    thinned out in blocks of an hour, each by itself, and at most
    ``len(steps) ** 2`` of a block are left to be put in order.
    """
    n = len(steps)
    step = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("category")).cast("int")
    # A way within one block must never take longer than the window.
    length = min(MS_PER_HOUR, window_ms + 1)
    of_steps = clicks.where(F.col("visitor").isNotNull() & F.col("category").isin(*steps)).select(
        "visitor", "event_ms", step.alias("step"),
        F.floor(F.col("event_ms") / MS_PER_DAY).alias("_day"), F.floor(F.col("event_ms") / length).alias("_block"),
    )
    onward = Window.partitionBy("visitor").orderBy("event_ms").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    reached = _telling_clicks(of_steps, n)
    # When a way that goes on from here with step `first` gets to step `last` at the earliest.
    for first in range(n, 1, -1):
        reached = reached.withColumns({
            f"_{first}_{last}": F.min(F.when(F.col("step") == first, F.col("event_ms" if first == last else f"_{first + 1}_{last}"))).over(onward)
            for last in range(first, n + 1)
        })
    far = F.lit(1)
    for last in range(2, n + 1):
        far = F.when(F.col(f"_2_{last}") - F.col("event_ms") <= window_ms, last).otherwise(far)
    day = F.to_date(utc_wall_clock(F.col("event_ms"))).alias("landing_date")
    visitors = reached.where(F.col("step") == 1).groupBy("visitor", day).agg(F.max(far).alias("_far"))
    per_day = visitors.groupBy("landing_date").agg(*[F.count_if(F.col("_far") >= k).alias(f"_{k}") for k in range(1, n + 1)])
    rows = [F.struct(F.lit(k).alias("step"), F.lit(s).alias("category"), F.col(f"_{k}").alias("visitors")) for k, s in enumerate(steps, 1)]
    return per_day.select("landing_date", F.inline(F.array(*rows)))
