"""Near-duplicate texts: 64-bit SimHash fingerprints that differ in few bits.

Two fingerprints that differ in at most four bits agree in at least four of
their eight bytes. Triples of byte positions are chosen so that any four
positions contain one of them; an inverted index on the bytes at each triple
then brings together all pairs that can link. Pairs with fewer than four equal
bytes are dropped by counting, and the others are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.tables import by_group, components, local_components, met, slices, stored, tiled

SHINGLE_WORDS = 4
MAX_BITS = 4
BYTES = 8
# Shingles hashed at a time, however long a text is.
STRETCH = 1 << 17
# Fingerprints of one index entry that are compared in one group; larger entries are dealt over several.
TILE = 1024
UPPER_TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of UTF-8 ``text``: each bit as in most of its shingles' hashes.

    A-Z count as lower case, and words are separated by ASCII white space. A
    text of fewer ``words`` is one shingle; one without words has fingerprint 0.
    """
    found = text.translate(UPPER_TO_LOWER).split()
    if not found:
        return 0
    line = memoryview(b" ".join(found))
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(found) - words + 1)
    starts, ends = starts[:n].tolist(), ends[min(words, len(found)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, STRETCH):
        span = slice(at, at + STRETCH)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[span], ends[span], strict=True)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, doc: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc`` and ``fingerprint`` (a signed long) of every whole text; null texts have none and get 0."""
    schema = pa.schema([("k", pa.int64()), ("fingerprint", pa.int64())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "t"):
            prints = np.array([simhash(t or b"", words) for t in part.column("t").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("k"), pa.array(prints.view(np.int64))], schema=schema)

    rows = docs.select(F.col(doc).cast("long").alias("k"), F.col(text).cast("binary").alias("t"))
    return rows.mapInArrow(hashed, "k long, fingerprint long").withColumnRenamed("k", doc)


def index_positions() -> list[tuple[int, ...]]:
    """Triples of the byte positions such that any four positions contain one.

    The positions are dealt to three groups in a circle. A triple has all its
    positions in one group, or two in a group and one in the next.
    """
    triples = []
    for triple in combinations(range(BYTES), 3):
        groups = [p % 3 for p in triple]
        most = max(groups, key=groups.count)
        if groups.count(most) == 3 or groups.count(most) == 2 and (most + 1) % 3 in groups:
            triples.append(triple)
    return triples


def links_in(groups: np.ndarray, sides: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of equal ``groups`` (in order) that differ in few bits, with one linked row of their component.

    All groups are compared at once: each row with the next, then the one
    after that, and so on, as long as the group lasts.
    """
    split = prints.view(np.uint8).reshape(-1, BYTES)
    here, pairs = np.arange(len(groups)), []
    for step in range(1, len(groups)):
        here = here[: np.searchsorted(here, len(groups) - step)]
        here = here[groups[here] == groups[here + step]]
        if not len(here):
            break
        a = here[(sides[here] == 0) | (sides[here] != sides[here + step])]
        a = a[(split[a] == split[a + step]).sum(axis=1) >= BYTES - max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        pairs.append((a, a + step))
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = local_components(len(groups), *map(np.concatenate, zip(*pairs, strict=True)))
    linked = np.flatnonzero(least != np.arange(len(least)))
    return linked, least[linked]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between the distinct longs in ``fingerprint`` that connect what lies within ``max_bits``.

    Chains of links reach all that direct links reach; of the links inside a
    cluster only as many are returned as connect it.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the index finds fingerprints that differ in at most {MAX_BITS} bits")
    masks = [sum(255 << 8 * p for p in t) for t in index_positions()]
    entries = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for i, m in enumerate(masks)
    ]
    index = prints.select("fingerprint", F.explode(F.array(*entries)).alias("entry"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_group(batches, "group"):
            found = part["fingerprint"].to_numpy().view(np.uint64)
            a, b = links_in(part["group"].to_numpy(), part["side"].to_numpy(), found, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(found[a].view(np.int64)), pa.array(found[b].view(np.int64))], names=["a", "b"])

    dealt = tiled(index, "entry", "fingerprint", TILE).select("group", "side", "fingerprint")
    return met(dealt).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's ``fingerprint`` (a signed long) and ``component_id``.

    Fingerprints that differ in at most ``max_bits`` bits link, and the
    component is the smallest ``doc`` that chains of links reach, the
    document's own included. Null texts and texts without words share
    fingerprint 0. Repeated rows give repeated rows; null ids don't become a
    component's id unless it has no other.
    """
    prints = stored(fingerprints(docs, doc, text, words), "fingerprints")
    # Copies share a fingerprint, and only distinct ones are compared.
    distinct = prints.groupBy("fingerprint").agg(F.min(doc).alias("_first"))
    linked = components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    within = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_component")
    )
    first = within.groupBy("_component").agg(F.min("_first").alias("component_id"))
    found = within.join(first, "_component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(doc, "fingerprint", "component_id")
