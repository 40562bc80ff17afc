"""Token pieces packed into fixed-length training sequences by minimum bin slack.

Texts become token ids, long ones are cut into pieces, and pieces are packed
so that as few sequences as possible are begun. The search for full sequences
only needs to know how many pieces there are of each length, which is at most
``capacity`` numbers however large the corpus is.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.tables import numbered, slices, stored

CAPACITY = 1024
END_OF_TEXT = 2

# How byte-level BPE vocabularies of this family cut text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space that the pattern can't take in one piece.
LONG_SPACE = re.compile(r"\s{10000}")

# Nothing, or white space at the end.
SPACE_END = r"^\z|[\s\p{Z}\x{1c}-\x{1f}\x{85}\x{0b}]\z"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Token ids of texts under a byte-level BPE vocabulary (a ``tokenizers`` JSON file's text).

    Merges never cross the start of a word, so each distinct word of a batch
    is encoded once. Texts in which a space follows other white space, or that
    hold a special token or very long white space, are encoded whole.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        self.vocabulary = vocabulary
        spec, symbols = json.loads(vocabulary), byte_symbols()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in k): v for k, v in spec["model"]["vocab"].items() if k not in special}
        self.bpe = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = "|".join(map(re.escape, special)) or r"\A\z."
        self.widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, rank in ranks.items():
            self.widths[rank] = len(token)

    @cached_property
    def library(self):
        """The vocabulary in the library that defines it: slower, but no text is too much for it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.vocabulary)

    def whole_ids(self, text: str) -> np.ndarray:
        """The ids of ``text``, special tokens and any white space included."""
        if LONG_SPACE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.bpe.encode(text, allowed_special="all"), np.uint32)

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, each encoded as after a space, and where each word's begin."""
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        line = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_py()
        ids = np.array(self.bpe.encode_ordinary(" " + line), np.uint32)
        ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        return ids, np.append(0, np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        loose = pc.match_substring_regex(coded.dictionary, SPACE_END).to_numpy(zero_copy_only=False).copy()
        for i in np.flatnonzero(pc.binary_length(coded.dictionary).to_numpy() >= 10_000):
            loose[i] |= bool(LONG_SPACE.search(coded.dictionary[i].as_py()))
        ids, starts = self.word_ids(coded.dictionary.filter(pa.array(~loose)))
        place = np.where(loose, -1, np.cumsum(~loose) - 1)[coded.indices.to_numpy()]
        special = pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False)
        out = []
        for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            at = place[a + 1 : b]
            if special[i] or (b - a > 1 and min(place[a], at.min()) < 0):
                out.append(self.whole_ids(texts[i].as_py()))
                continue
            first = self.whole_ids(coded.dictionary[coded.indices[a].as_py()].as_py())
            begin, n = starts[at], starts[at + 1] - starts[at]
            take = np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)
            out.append(np.concatenate([first, ids[take]]))
        return out


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """This process's encoder of ``vocabulary``, built once for all its tasks."""
    return WordEncoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END_OF_TEXT,
    doc: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The documents' token ids, in pieces of at most ``capacity``.

    Every text (null: empty) is followed by the id ``end``. A document longer
    than ``capacity`` is cut into full pieces, and what they leave over is its
    first piece. Returns ``doc``, ``piece`` (from 0), ``start`` (its
    document's ids before it), ``length`` and ``ids`` (unsigned 32-bit
    little-endian numbers). Repeated documents give repeated pieces.
    """
    schema = pa.schema([("k", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        for part in slices(batches, "t"):
            rows = []
            for key, ids in zip(part.column("k").to_pylist(), coder.encode(part.column("t")), strict=True):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append((key, i, a, b - a, ids[a:b].tobytes()))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = docs.select(F.col(doc).cast("long").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    pieces = rows.mapInArrow(cut, "k long, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("k", doc)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The available lengths, with repeats, that fill ``capacity`` best.

    The longest length is always part of it. Bit ``s`` of a Python integer
    tells whether some choice adds up to ``s``; lengths enter from the longest
    down, so the choice read back uses long ones and leaves short ones.
    """
    order = sorted((n for n, c in counts.items() if c), reverse=True)
    mask, steps = (1 << capacity + 1) - 1, []
    reach = 1 << order[0]
    for i, n in enumerate(order):
        base = reach
        for k in range(1, min(counts[n] - (i == 0), capacity // n) + 1):
            new = (base << k * n) & mask & ~reach
            if new:
                steps.append((new, n, k))
                reach |= new
        if reach >> capacity:
            break
    at, chosen = reach.bit_length() - 1, {order[0]: 1}
    for new, n, k in reversed(steps):
        if new >> at & 1:
            chosen[n] = chosen.get(n, 0) + k
            at -= k * n
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, lo, hi, sequence, each, offset)``.

    Of the pieces of a length, those numbered ``lo`` to ``hi - 1`` go ``each``
    at a time into the sequences from ``sequence`` on, side by side from
    ``offset``. The fullest combination is found, used as often as the pieces
    allow, and removed; each time, some length runs short, so the number of
    rows depends on ``capacity`` and not on the number of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        chosen = fullest(left, capacity)
        times, offset = min(left[n] // k for n, k in chosen.items()), 0
        for n, k in chosen.items():
            plan.append((n, used[n], used[n] + times * k, sequence, k, offset))
            offset += n * k
            used[n] += times * k
            left[n] -= times * k
            if not left[n]:
                del left[n]
        sequence += times
    return plan


def packed(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: at most ``capacity`` tokens a sequence.

    Lengths lie between 1 and ``capacity``. The pieces of one length are
    interchangeable: they are numbered, and the plan tells each number its
    place. Only the counts per length reach the driver. Columns of those two
    names are replaced; the others are carried along.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "packing", row="_row")
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        packing_plan(counts, capacity), f"`{length}` long, _lo long, _hi long, _sequence long, _each long, _offset long"
    )
    nth = F.col("_nth") - F.col("_lo")
    return (
        numbered(pieces, [length], "_row", "_nth")
        # At most a few thousand rows, whatever the number of pieces.
        .join(F.broadcast(plan), length)
        .where("_nth >= _lo and _nth < _hi")
        .select(
            *[c for c in pieces.columns if c != "_row"],
            (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + F.pmod(nth, "_each") * F.col(length)).alias("offset"),
        )
    )
