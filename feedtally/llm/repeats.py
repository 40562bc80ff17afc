"""Passages that occur more than once, found in a suffix order of what may repeat, and cut out.

A string of ``length`` bytes repeats if it also starts anywhere else, in the
same text or another. Every text's places are cut into stretches by the
smallest hash that the short strings inside each window have, so equal windows
always lie in stretches of equal hash. Stretches that are equal as a whole
repeat as a whole. The rest meet by their hash, and their suffixes are put in
order by deep-shallow sorting: by a few leading bytes first, then, where long
prefixes are shared, by blind tries that jump to the next byte that differs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtally.llm.tables import by_group, met, slices, stored, tiled

LENGTH = 400
# Length of the short strings whose smallest hash names a stretch.
GRAM = 100
# Places of texts that are looked at together; each needs some 130 bytes of memory meanwhile.
REACH = 1 << 18
# Bytes by which suffixes are sorted before blind tries take over.
SHALLOW = 16
# Stretches of one hash that are sorted together; more are dealt over several groups.
TILE = 1024
# Bytes of stretches that are sorted at a time, or one group if that has more.
TOGETHER = 1 << 18
# Stands behind short words that are filled up; UTF-8 has no such byte.
FILLER = 0xFF
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers from 0 to ``n - 1``, modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Hashes:
    """Hashes of all substrings of ``data``, from sums over its beginnings."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, (len(data) + 1).bit_length())
        self.up = powers(BASE, size)
        mixed = (data.astype(np.uint64) + np.uint64(1)) * MIX
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((mixed ^ mixed >> np.uint64(29)) * self.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]`` that don't depend on the place."""
        down = powers(pow(BASE, -1, 1 << 64), len(self.up))
        h = (self.sums[end] - self.sums[start]) * down[start]
        return (h ^ h >> np.uint64(32)) * MIX

    def equal(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether ``n`` bytes from ``a`` and from ``b`` are the same."""
        return (self.sums[a + n] - self.sums[a]) * self.up[b] == (self.sums[b + n] - self.sums[b]) * self.up[a]


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def stretches(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The stretches of windows in ``texts``.

    For each: its text, first and last window, the hash that names it, the
    hash of its bytes, and whether the short string behind the name occurs
    in it more than once, so that it may hold equal windows itself.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.bool_))
    hashes = Hashes(data)
    places = np.arange(len(data) - gram + 1)
    width = length - gram + 1
    short = hashes.of(places, places + gram)
    named = smallest(short, width)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(named)]
    inside = np.flatnonzero(np.arange(len(named)) + length <= ends[text])
    new = np.ones(len(inside), bool)
    new[1:] = (named[inside[1:]] != named[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]])
    first = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:], len(inside)) - 1] if len(inside) else first
    begin = (ends - sizes)[text[first]]
    # Short strings that are the smallest of a window; between two equal ones of a stretch there is no other.
    padded = np.concatenate([np.full(width - 1, named[0]), named, np.full(width - 1, named[-1])])
    chosen = np.flatnonzero(~smallest(~padded, width) == short)
    pairs = np.append(0, np.cumsum(short[chosen[1:]] == short[chosen[:-1]])) if len(chosen) else np.zeros(1, np.int64)
    low, high = np.searchsorted(chosen, first), np.searchsorted(chosen, last + width) - 1
    twice = pairs[np.maximum(low, high)] > pairs[np.minimum(low, len(pairs) - 1)]
    return text[first], first - begin, last - begin, named[first], hashes.of(first, last + length), twice


def repeated_windows(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each of ``starts`` also begin at another start of its group.

    Sorts the suffixes of each group by deep-shallow sorting, cut off at
    ``length``: suffixes that are alone with their first bytes leave at once,
    and those that are still together at the end are equal.
    """
    wide = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data) + 1, np.uint64)
    for i in range(8):
        words |= wide[i : len(words) + i] << np.uint64(56 - 8 * i) if i else wide[: len(words)] << np.uint64(56)
    found = np.zeros(len(starts), bool)
    here, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    group = groups.astype(np.int64)
    hashes = None
    while len(here):
        # One step of a multikey quicksort: by group, then by the next eight bytes.
        word = words[np.minimum(starts[here] + depth, len(data))]
        short = length - depth
        word = np.where(short < 8, word >> (8 * (8 - np.clip(short, 1, 8))).astype(np.uint64), word)
        order = np.lexsort((word, group))
        here, depth, group, word = here[order], depth[order] + 8, group[order], word[order]
        new = np.ones(len(here), bool)
        new[1:] = (group[1:] != group[:-1]) | (word[1:] != word[:-1])
        group = np.cumsum(new) - 1
        shared = np.bincount(group)[group] > 1
        here, depth, group = here[shared], depth[shared], group[shared]
        if not len(here):
            break
        if depth.min() >= SHALLOW:
            # A blind trie's step: each group jumps over all that its members share.
            hashes = hashes or Hashes(data)
            heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            at = np.cumsum(np.append(True, group[1:] != group[:-1])) - 1
            one = starts[here[heads]][at]
            low, high = np.minimum(depth, length), np.full(len(here), length)
            while (low < high).any():
                middle = (low + high + 1) // 2
                same = hashes.equal(starts[here], one, middle)
                low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
            depth = np.minimum.reduceat(low, heads)[at]
        done = depth >= length
        found[here[done]] = True
        here, depth, group = here[~done], depth[~done], group[~done]
    return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def widened(text: bytes, least: int) -> bytes:
    """``text`` with short words filled up, so that each takes ``least`` bytes with one of white space."""
    if least <= 2:
        return text
    data = np.frombuffer(text, np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    edges = np.flatnonzero(space[1:] != space[:-1])
    missing = np.maximum(least - 1 - (edges[1::2] - edges[::2]), 0)
    return np.insert(data, np.repeat(edges[1::2], missing), FILLER).tobytes()


def places_before(wide: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where the ordered ``spans`` of a :func:`widened` text lie in the text itself."""
    at = filled = 0
    found = []
    for edge in (e for span in spans for e in span):
        filled += wide.count(FILLER, at, edge)
        at = edge
        found.append(edge - filled)
    return list(zip(found[::2], found[1::2], strict=True))


def repeated_spans(rows: DataFrame, text: str, length: int = LENGTH, gram: int = GRAM, least: int = 0) -> DataFrame:
    """Spans ``(doc, hash, start, end)`` that cover the repeated bytes of the column ``text``, :func:`widened` to ``least``.

    The columns ``_doc`` and ``_hash`` of ``rows`` tell texts apart; rows equal
    in both are repeats of each other. Spans may overlap.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "data", REACH):
            parts, owner, offset, size = [], [], [], 0
            for i, t in enumerate(part.column("data").to_pylist()):
                t = widened(t, least)
                for at in range(0, max(1, len(t) - length + 1), REACH):
                    piece = t[at : at + REACH + length - 1]
                    if parts and size + len(piece) > REACH:
                        yield rows_of(part, parts, owner, offset)
                        parts, owner, offset, size = [], [], [], 0
                    parts.append(piece)
                    owner.append(i)
                    offset.append(at)
                    size += len(piece)
            if parts:
                yield rows_of(part, parts, owner, offset)

    def rows_of(part: pa.RecordBatch, parts: list[bytes], owner: list[int], offset: list[int]) -> pa.RecordBatch:
        text, first, last, name, content, twice = stretches(parts, length, gram)
        at = np.array(offset)[text]
        of = pa.array(np.array(owner)[text])
        columns = [part.column("doc").take(of), part.column("hash").take(of), pa.array(first + at), pa.array(last + at)]
        columns += [pa.array(name.view(np.int64)), pa.array(content.view(np.int64)), pa.array(twice)]
        return pa.RecordBatch.from_arrays(columns, names=["doc", "hash", "first", "last", "name", "content", "twice"])

    texts = rows.select(F.col("_doc").alias("doc"), F.col("_hash").alias("hash"), F.coalesce(text, F.lit("")).cast("binary").alias("data"))
    found = stored(texts.mapInArrow(cut, "doc long, hash long, first long, last long, name long, content long, twice boolean"), "stretches")
    # Most names occur once, and their stretches are done with.
    shared = found.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice").select("name")
    found = stored(found.join(shared, "name"), "shared-stretches")
    kinds = stored(
        found.groupBy("name", "content").agg(
            F.count(F.lit(1)).alias("times"), F.max("twice").alias("twice"), F.min(F.struct("doc", "hash", "first", "last")).alias("one")
        ),
        "stretch-kinds",
    )
    whole = found.join(kinds.where("times > 1").select("name", "content"), ["name", "content"]).select(
        "doc", "hash", F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )

    # Stretches that share a name but differ may still have windows in common, and one may repeat itself.
    several = kinds.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"))
    several = several.where("n > 1 or twice").select("name")
    asked = tiled(kinds.join(several, "name"), "name", "content", TILE).groupBy(F.col("one.doc").alias("_doc"), F.col("one.hash").alias("_hash"))
    asked = asked.agg(F.collect_list(F.struct("one.first", "one.last", "group", "content", "times")).alias("_asked"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, TOGETHER):
            texts = [widened(t or b"", least) for t in part.column(text).cast(pa.binary()).to_pylist()]
            lists = part.column("_asked")
            owner = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
            asked = pa.RecordBatch.from_struct_array(lists.flatten())
            first, end = asked["first"].to_numpy(), asked["last"].to_numpy() + length
            share = np.cumsum(end - first) // TOGETHER
            for some in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(share)) + 1):
                of = pa.array(owner[some])
                data = pa.array([texts[owner[i]][first[i] : end[i]] for i in some], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part["_doc"].take(of), part["_hash"].take(of), *asked.take(pa.array(some)).columns, data],
                    names=["doc", "hash", *asked.schema.names, "data"],
                )

    # The rows come with all their columns, so that the caller's own join by the same keys reuses their shuffle.
    pieces = rows.join(asked, ["_doc", "_hash"]).mapInArrow(
        pick, "doc long, hash long, first long, last long, group long, content long, times long, data binary"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_group(slices(batches, "data", TOGETHER), "group"):
            part = part.combine_chunks()
            group, content = part["group"].to_numpy(), part["content"].to_numpy()
            # A repeated row sends its pieces twice.
            _, once = np.unique(np.stack([group, content]), axis=1, return_index=True)
            part = part.take(pa.array(np.sort(once)))
            first, last = part["first"].to_numpy(), part["last"].to_numpy()
            windows = last - first + 1
            data = np.frombuffer(b"".join(part["data"].to_pylist()), np.uint8)
            begin = np.cumsum(windows + length - 1) - (windows + length - 1)
            row = np.repeat(np.arange(len(windows)), windows)
            inner = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            _, ids = np.unique(part["group"].to_numpy(), return_inverse=True)
            again = repeated_windows(data, begin[row] + inner, ids[row], length) & (part["times"].to_numpy() == 1)[row]
            at = np.flatnonzero(again)
            if not len(at):
                continue
            new = np.append(True, (np.diff(at) > 1) | (np.diff(row[at]) > 0))
            low, high = at[new], at[np.append(np.flatnonzero(new)[1:], len(at)) - 1]
            of = pa.array(row[low])
            yield pa.RecordBatch.from_arrays(
                [part["doc"].take(of).combine_chunks(), part["hash"].take(of).combine_chunks(),
                 pa.array(first[row[low]] + inner[low]), pa.array(first[row[low]] + inner[high] + length)],
                names=["doc", "hash", "start", "end"],
            )

    return whole.union(met(pieces).mapInArrow(compare, "doc long, hash long, start long, end long"))


def whole_characters(text: bytes, cuts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``cuts`` narrowed to the whole characters of the UTF-8 ``text`` inside them."""
    inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
    narrowed = []
    for a, b in cuts:
        while inside(a):
            a += 1
        while inside(b):
            b -= 1
        if a < b:
            narrowed.append((a, b))
    return narrowed


def without_repeats(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", length: int = LENGTH, characters: bool = False, words: int | None = None
) -> DataFrame:
    """``docs`` with the repeated bytes of their texts removed.

    A byte goes when a string of ``length`` bytes that covers it also starts
    anywhere else in the texts, before anything is removed; so all copies of a
    passage go. Adds ``kept``, the UTF-8 bytes that are left (they may begin or
    end inside a character), ``n_bytes`` and ``removed``, the ordered spans
    ``(start, end)`` that were cut out. Null texts are empty. Columns of those
    names are replaced. With ``characters``, cuts leave out the characters
    that they hold only a part of, so ``kept`` is valid text.

    With ``words``, so many words in a row are also a passage, however few
    bytes they have. Short words are then filled up for the search. A word
    that a passage begins or ends inside of may stay, and one word less is
    enough where the white space and the ends of the words around are the
    same too.
    """
    least = -(-length // words) if words else 0
    # The words alone have one byte of white space less, and a word cut at the front may be filled up otherwise.
    search = length - max(least - 2, 0)
    kept = docs.drop("kept", "n_bytes", "removed")
    keys = {"_doc": F.coalesce(F.col(doc).cast("long"), F.lit(-1)), "_hash": F.xxhash64(text)}
    rows = kept.withColumns(keys)
    spans = repeated_spans(rows, text, search, least=least).distinct().groupBy(F.col("doc").alias("_doc"), F.col("hash").alias("_hash")).agg(
        F.collect_list(F.struct("start", "end")).alias("_spans")
    )
    rows = rows.join(spans, ["_doc", "_hash"], "left").drop("_doc", "_hash")
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 4 * TOGETHER):
            left, gone = [], []
            texts = [t or b"" for t in part.column(text).cast(pa.binary()).to_pylist()]
            for t, found in zip(texts, part.column("_spans").to_pylist(), strict=True):
                cuts = merged([(s["start"], s["end"]) for s in found or []])
                cuts = merged(places_before(widened(t, least), cuts)) if least and cuts else cuts
                cuts = whole_characters(t, cuts) if characters else cuts
                edges = [0, *(x for c in cuts for x in c), len(t)]
                left.append(b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                gone.append([{"start": a, "end": b} for a, b in cuts])
            sizes = pa.array([len(t) for t in texts], pa.int64())
            same = part.drop_columns(["_spans"])
            yield pa.RecordBatch.from_arrays(
                [*same.columns, pa.array(left, pa.binary()), sizes, pa.array(gone, span)],
                names=[*same.schema.names, "kept", "n_bytes", "removed"],
            )

    added = StructType.fromDDL("kept binary, n_bytes long, removed array<struct<start: long, end: long>>")
    return rows.mapInArrow(remove, StructType([*kept.schema.fields, *added.fields]))
