"""Order min-hash fingerprints of made-up texts that are edited and moved."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from feedtally.llm.ordered import fingerprint, likeness
from feedtally.llm.tables import followed


def xxhash64(*values: str | int) -> int:
    """A row's hash as Spark makes it, signed: each value is hashed with the hash before it as seed."""
    seed = 42
    for v in values:
        seed = xxhash.xxh64(v.encode() if isinstance(v, str) else v.to_bytes(8, "little", signed=True), seed=seed).intdigest()
    return seed - (seed >> 63 << 64)


def plain_fingerprint(text: str | None) -> str:
    """Every tuple ranks all k-mers of the text, one by one."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, packed = Counter(), []
    for at in range(max(1, len(words) - 1) if words else 0):
        kmer = xxhash64(*words[at : at + 2]) >> 31
        if seen[kmer]:
            number = (seen[kmer] - 1).to_bytes(4, "little")
            again = xxhash.xxh64(number, seed=xxhash64(kmer) % (1 << 64)).intdigest()
            packed.append((again - (again >> 63 << 64)) >> 31 << 31 | at)
        else:
            packed.append(kmer << 31 | at)
        seen[kmer] += 1
    out = []
    for t in range(64) if packed else ():
        turn = lambda k: (((k >> 58) % 64 - t) * (2 * t + 1)) % 64
        first = sorted(packed, key=lambda k: (turn(k), k))[:2]
        in_order = [k >> 31 for k in sorted(first, key=lambda k: k % (1 << 31))]
        out.append(f"{t:02x}{xxhash64(*in_order) % (1 << 64):016x}"[:10])
    return "".join(out)


def test_fingerprints_equal_a_plain_ranking(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(n)) for n in (*range(12), 40, 300, 2000)]
    texts += [None, " \t", "one", "a " * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    for r in rows.select("i", fingerprint(F.col("t")).alias("f")).collect():
        assert r["f"] == plain_fingerprint(texts[r["i"]]), texts[r["i"]]


def test_next_rows_over_many_ranges(spark):
    ids = random.Random(4).sample(range(-(1 << 60), 1 << 60), 500)
    found = followed(spark.createDataFrame([(i, str(i)) for i in ids], "id long, name string").repartition(7), ["id"])
    ids.sort()
    assert {r["id"]: r["next"]["id"] for r in found.collect()} == dict(zip(ids, ids[1:] + ids[:1], strict=True))
    assert found.columns == ["id", "name", "next"]


def alike(spark, pairs: list[tuple[str, str]]) -> list[float]:
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    found = rows.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return [r[0] for r in found.orderBy("i").select(likeness(F.col("a"), F.col("b"))).collect()]


@pytest.mark.parametrize("first, last", [(0x4E00, 0x9FA5), (0x3041, 0x30FA), (0x0E01, 0x0E4E), (0x61, 0x7A)])
def test_texts_without_spaces_stay_alike(spark, first, last):
    # Random characters of one script, made up for the test.
    rng = random.Random(1)
    text = "".join(chr(rng.randint(first, last)) for _ in range(3000))
    spaced = " ".join(f"w{rng.randint(0, 999)}" for _ in range(100))
    one_more, half_replaced, other = alike(spark, [(text, text[0] + text), (text, text[:1500] + " " + spaced), (text, spaced)])
    assert one_more > 0.9
    assert half_replaced > 0.1
    assert other == 0


def test_moved_sentences_make_short_texts_unlike(spark):
    pairs = []
    for seed in range(20):
        rng = random.Random(seed)
        sentences = [" ".join(f"w{rng.randint(0, 10**9)}" for _ in range(10)) for _ in range(4 if seed % 2 else 8)]
        pairs.append((" ".join(sentences), " ".join(reversed(sentences))))
    found = alike(spark, pairs)
    assert sum(found[1::2]) / 10 < 0.3
    assert sum(found[::2]) / 10 < 0.15
    assert alike(spark, [("one two three", "one two three"), ("one", "two"), ("", " "), ("", "one")]) == [1, 0, 1, 0]
