"""Byte-pair encoding by guessing tokens and checking the guess.

Merging a word pair by pair in rank order is the definition, but slow. Here the
longest token that fits is proposed at every place, and each two neighbours are
checked: merging leaves a row of tokens as it is exactly if it leaves each
neighbouring pair of them as it is. Only words with a pair that fails are merged.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtally.llm.packing import byte_symbols
from feedtally.llm.tables import slices

# Symbols: bytes inside a word, bytes that end one, special tokens.
WORD_END = 256
SPECIAL = 512
SYMBOL_BITS = 10
# The characters that stand for special tokens in rows of words.
STAND_IN = 0xE000
NEVER = np.iinfo(np.int64).max
SLICE_BYTES = 8 << 20


class SortedTable:
    """Whole numbers looked up by whole-number keys, many at once."""

    def __init__(self, entries: dict[int, int]):
        keys = np.fromiter(entries.keys(), np.int64, len(entries))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NEVER)
        self.values = np.append(np.fromiter(entries.values(), np.int64, len(entries))[order], 0)

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], default)


class PairCheckedEncoder:
    """Token ids of texts, and texts of token ids, under a ``tokenizers`` JSON file's text.

    The vocabulary is a byte-level BPE with marked word ends whose normalizer
    and word pattern never look across ASCII white space.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(vocabulary)
        self.normalizer, self.splitter, self.model = library.normalizer, library.pre_tokenizer, library.model
        spec = json.loads(vocabulary)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: chr(STAND_IN + i) for i, text in enumerate(special)}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")" if special else r"(?!)()")
        self.texts = pa.array([text for text, _ in sorted((ids | special).items(), key=lambda item: item[1])])

        self.symbols = np.zeros(STAND_IN + len(special), np.int64)
        for char, byte in byte_symbols().items():
            self.symbols[ord(char)] = byte
        self.symbols[STAND_IN:] = SPECIAL + np.arange(len(special))

        self.width = len(self.texts)
        self.left, self.right = np.full(self.width, -1), np.full(self.width, -1)
        self.made = np.full(self.width, -1)
        pairs = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            made = ids[a + b]
            self.left[made], self.right[made], self.made[made] = ids[a], ids[b], rank
            pairs[ids[a] * self.width + ids[b]] = rank
        self.ranks = SortedTable(pairs)
        self._build_tree({t: i for t, i in ids.items() if self._whole()[i]}, end, special)

    def _whole(self) -> np.ndarray:
        """Which tokens merging makes out of their own text; no other token is ever the result of merging."""
        if not hasattr(self, "_whole_tokens"):
            merged = np.flatnonzero(self.made >= 0)
            a, b, rank = self.left[merged], self.right[merged], self.made[merged]
            good = np.ones(self.width, bool)
            good[merged] = self.stay_apart(a, b, rank) & (self.made[a] < rank) & (self.made[b] < rank)
            for token in merged[np.argsort(rank)].tolist():
                good[token] &= good[self.left[token]] and good[self.right[token]]
            self._whole_tokens = good
        return self._whole_tokens

    def _build_tree(self, ids: dict[str, int], end: str, special: dict[str, int]) -> None:
        """A tree of the tokens' symbols, as a table from (node, symbol) to node."""
        edges: dict[int, int] = {}
        tokens = [-1]
        spelled = [(self.symbols[[ord(c) for c in t.removesuffix(end)]] + [*[0] * (len(t.removesuffix(end)) - 1), WORD_END * t.endswith(end)], i) for t, i in ids.items()]
        spelled += [(self.symbols[[ord(self.special[t])]] + WORD_END, i) for t, i in special.items()]
        for symbols, token in spelled:
            node = 0
            for symbol in symbols.tolist():
                node = edges.setdefault(node << SYMBOL_BITS | symbol, len(tokens))
                if node == len(tokens):
                    tokens.append(-1)
            tokens[node] = token
        self.edges, self.tokens = SortedTable(edges), np.array(tokens)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging the text of tokens ``a`` and ``b``, up to rank ``until``, joins nothing across their border.

        Before a token is complete, its parts lie at the border, each until the
        merge that takes it up. Two parts merge across the border if their own
        merge comes before both of those; of equal merges, the left one is first.
        """
        apart = np.ones(len(a), bool)
        row = np.arange(len(a))
        p, p_until = a, np.broadcast_to(until, len(a))
        while len(row):
            inner, q, q_until = np.arange(len(row)), b[row], np.broadcast_to(until, len(a))[row]
            while len(inner):
                rank = self.ranks.get(p[inner] * self.width + q, NEVER)
                apart[row[inner[(rank < p_until[inner]) & (rank <= q_until) & (rank < NEVER)]]] = False
                deeper = self.left[q] >= 0
                inner, q, q_until = inner[deeper], self.left[q][deeper], self.made[q][deeper]
            deeper = (self.right[p] >= 0) & apart[row]
            row, p, p_until = row[deeper], self.right[p][deeper], self.made[p][deeper]
        return apart

    def longest(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token that begins at each place, and where it ends."""
        token, end = np.full(len(symbols), -1), np.arange(1, len(symbols) + 1)
        at, node, depth = np.arange(len(symbols)), np.zeros(len(symbols), np.int64), 0
        while len(at):
            node = self.edges.get(node << SYMBOL_BITS | symbols[at + depth], -1)
            at, node, depth = at[node >= 0], node[node >= 0], depth + 1
            found = self.tokens[node]
            token[at[found >= 0]], end[at[found >= 0]] = found[found >= 0], at[found >= 0] + depth
            inside = at + depth < len(symbols)
            at, node = at[inside], node[inside]
        return token, end

    def words(self, text: str) -> list[str]:
        """The words of ``text`` as the vocabulary spells them; special tokens are words of their own."""
        parts = self.special_pattern.split(text) if self.special_pattern.search(text) else [text]
        return [
            word
            for part in parts
            for word in ([self.special[part]] if part in self.special else [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))])
        ]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, and where each word's begin; the last bound is their end."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        ends = np.cumsum([len(w) for w in words])
        symbols = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        symbols[ends - 1] += WORD_END
        token, end = self.longest(symbols)
        # Symbols that end a word stand only at the end of tokens, so no step leaves its word.
        steps, places, at = end.tolist(), [], 0
        while at < len(steps):
            places.append(at)
            at = steps[at]
        places = np.array(places)
        ids, word = token[places], np.searchsorted(ends, places, side="right")
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, pair = np.unique(ids[inside] * self.width + ids[inside + 1], return_inverse=True)
        joined = ~self.stay_apart(pairs // self.width, pairs % self.width)
        failing = np.unique(word[inside[joined[pair]]])
        bounds = np.searchsorted(word, np.arange(len(words) + 1))
        if not len(failing):
            return ids, bounds
        rows = np.split(ids, bounds[1:-1])
        for i in failing.tolist():
            rows[i] = np.array([t.id for t in self.model.tokenize(words[i])])
        return np.concatenate(rows), np.append(0, np.cumsum([len(r) for r in rows]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, and where each text's begin. What stands between white space is encoded once."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words, count = [], [0]
        for piece in coded.dictionary.to_pylist():
            words += self.words(piece)
            count.append(len(words))
        ids, bounds = self.encode_words(words)
        starts = bounds[count]
        at = coded.indices.to_numpy()
        n = np.diff(starts)[at]
        ends = np.append(0, np.cumsum(n))
        take = np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], n)
        return ids[take].astype("<u4"), ends[split.offsets.to_numpy() - split.offsets[0].as_py()]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The tokens' texts, joined by spaces as for vocabularies without a decoder; unknown ids are left out."""
        known = ids < self.width
        bounds = np.append(0, np.cumsum(known))[bounds]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.texts.take(pa.array(ids[known]))), " ")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> PairCheckedEncoder:
    """This process's encoder of ``vocabulary``, built once for all its tasks."""
    return PairCheckedEncoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encoded(docs: DataFrame, vocabulary: str, text: str = "text", read_back: bool = False) -> DataFrame:
    """The columns of ``docs`` but ``text``, then ``ids``: the text's token ids (unsigned 32-bit little-endian numbers).

    With ``read_back``, also ``decoded``, the text that the ids give. Null and
    empty texts have no ids and an empty ``decoded``. Columns of those two
    names are replaced.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        for part in slices(batches, "_text", SLICE_BYTES):
            ids, bounds = coder.encode(part.column("_text"))
            made = [pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])]
            if read_back:
                made.append(coder.decode(ids, bounds))
            rest = part.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *made], names=[*rest.schema.names, "ids", "decoded"][: len(rest.columns) + len(made)])

    kept = docs.drop(text, "ids", "decoded")
    rows = docs.select(*kept.columns, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    added = StructType.fromDDL("ids binary, decoded string" if read_back else "ids binary")
    return rows.mapInArrow(encode, StructType([*kept.schema.fields, *added.fields]))
