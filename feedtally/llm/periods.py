"""Stretches of text that repeat with a period: a phrase, line or table row said over and over.

A run is a stretch of words with smallest period ``q`` that goes round at least
three times, over at least 24 words, and that no neighbouring word extends.
Seen ``q`` words apart, a run equals itself over at least ``max(24 - q, 2 * q)``
words, so it holds pairs of equal k-grams at that distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtally.llm.tables import slices

LEAST_WORDS = 24
LEAST_ROUNDS = 3
# The overlap that runs of every period up to 16 are sure of.
LEAST_GRAM = 16

RUNS = "array<struct<start: long, length: long, period: long>>"


def joined_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of stretches from those of their halves."""
    mixed = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0xD1B54A32D192ED03)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    return mixed * np.uint64(0x94D049BB133111EB)


def equal_for(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, going right (``step`` 1) or left (-1)."""
    done, size = 0, 64
    room = len(words) - max(a, b) if step > 0 else min(a, b) + 1
    while done < room:
        n = min(size, room - done)
        if step > 0:
            same = words[a + done : a + done + n] == words[b + done : b + done + n]
        else:
            same = (words[a - done - n + 1 : a - done + 1] == words[b - done - n + 1 : b - done + 1])[::-1]
        if not same.all():
            return done + int(same.argmin())
        done, size = done + n, size * 2
    return done


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs in numbered ``words``, as rows ``(start, length, period)`` by start and period.

    ``bounds`` are the starts of the documents and the end of the last one.
    Every document ends with a number that no other place has, so nothing
    matches across documents.

    Grams of ``k`` words find the periods from ``k / 2`` to ``k``: inside a run,
    a gram at least as long as the period comes back after exactly one
    period. Each gram therefore only has to be compared with its next
    occurrence, and a text takes a number of pairs in proportion to its
    length for each ``k``, however often it repeats itself.
    """
    found = []
    grams, at = joined_hash(words.astype(np.uint64), np.zeros(1, np.uint64)), np.arange(len(words))
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sizes = np.diff(bounds)
    k = 1
    while len(grams):
        grams = joined_hash(grams, np.append(grams[k:], np.arange(min(k, len(grams)), dtype=np.uint64)))
        k *= 2
        if k < LEAST_GRAM:
            continue
        order = np.argsort(grams, kind="stable")
        again = (grams[order[1:]] == grams[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
        first, lag = order[:-1][again], np.diff(order)[again]
        near = (lag <= k) & ((lag > k // 2) | (k == LEAST_GRAM))
        lags = np.zeros(len(grams) + 1, np.int64)
        lags[first[near]] = lag[near]
        # A pair behind another one on the same diagonal lies in what that one extends to.
        seeds = np.flatnonzero((lags[:-1] > 0) & (lags[:-1] != np.roll(lags, 1)[:-1]))
        covered: dict[int, int] = {}
        for i, q in zip(at[seeds].tolist(), lags[seeds].tolist(), strict=True):
            if i < covered.get(q, 0):
                continue
            end = i + equal_for(words, i, i + q, 1)
            start = i - equal_for(words, i - 1, i + q - 1, -1)
            covered[q] = end
            if end - start + q >= max(LEAST_WORDS, LEAST_ROUNDS * q):
                found.append((start, end - start + q, q))
        # Longer periods need documents that repeat a gram of this length and have room for three rounds.
        alive = np.zeros(len(sizes), bool)
        alive[doc[first]] = True
        alive &= sizes > LEAST_ROUNDS * k
        kept = alive[doc]
        grams, at, doc = grams[kept], at[kept], doc[kept]
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def collapsed(docs: DataFrame, text: str = "text") -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first round.

    Words are separated by ASCII white space and numbered from 0. Returns the
    columns of ``docs`` but ``text``, then ``runs`` (by start, then period) and
    ``collapsed``: the words left, joined by one space. A word goes if any run
    has it behind the run's first period. Null and empty texts have no runs
    and an empty ``collapsed``. Columns of those two names are replaced.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            split = pc.ascii_split_whitespace(part.column("_text"))
            words = split.flatten()
            real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(real))[split.offsets.to_numpy() - split.offsets[0].as_py()]
            words = words.filter(pa.array(real))
            coded = words.dictionary_encode()
            docs = len(part)
            # One more place behind each document, which holds a number of its own.
            own = np.arange(len(words)) + np.repeat(np.arange(docs), np.diff(ends))
            bounds = ends + np.arange(docs + 1)
            numbers = np.empty(len(words) + docs, np.int64)
            numbers[bounds[1:] - 1] = len(coded.dictionary) + np.arange(docs)
            numbers[own] = coded.indices.to_numpy()
            runs = periodic_runs(numbers, bounds)
            dropped = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(dropped)[own] == 0
            left = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[ends], pa.int32()), words.filter(pa.array(kept)))
            of = np.searchsorted(bounds, runs[:, 0], side="right") - 1
            fields = [pa.array(runs[:, 0] - bounds[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(of, np.arange(docs + 1)), pa.int32()), pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
            )
            rest = part.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, lists.cast(kind), pc.binary_join(left, " ").cast(pa.string())], names=[*rest.schema.names, "runs", "collapsed"]
            )

    kept = docs.drop(text, "runs", "collapsed")
    rows = docs.select(*kept.columns, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    added = StructType.fromDDL(f"runs {RUNS}, collapsed string")
    return rows.mapInArrow(read, StructType([*kept.schema.fields, *added.fields]))
