"""Repeated passages against a search of every string in every text."""

from __future__ import annotations

import random
import tracemalloc

from feedtally.llm import repeats


def brute(texts: list[str | None], length: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = [i for i in range(len(d) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(d) else 0)]
        out.append((bytes(b for b, g in zip(d, gone, strict=True) if not g), list(zip(edges[::2], edges[1::2], strict=True))))
    return out


def check(spark, texts: list[str | None], length: int, ids: list[int | None] | None = None) -> None:
    rows = [(ids[i] if ids else i, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, nth int, kept string").repartition(3)
    found = {r["nth"]: r for r in repeats.without_repeats(docs, length=length).collect()}
    assert len(found) == len(texts)
    for i, (kept, spans) in enumerate(brute(texts, length)):
        assert [tuple(s) for s in found[i]["removed"]] == spans
        assert bytes(found[i]["kept"]) == kept
        assert found[i]["n_bytes"] == len((texts[i] or "").encode())


def test_shared_passages_periods_and_odd_rows(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7)))
    line = lambda n: " ".join(word() for _ in range(n))
    passage, other = line(150), line(120)
    texts = [line(80) + passage + line(rng.randint(0, 60)) for _ in range(12)]
    texts += [passage[20:] + other, other + line(30) + other, "ab" * 500, "ab" * 300 + "c", "z" * 399, "z" * 400, "y" * 401]
    texts += [None, "", "short", line(400), line(400)]
    texts += [texts[0], texts[0], texts[-1]]
    check(spark, texts, 400)
    # Repeated ids, repeated rows and rows without an id.
    check(spark, texts, 400, [None if i % 5 == 0 else i % 4 for i in range(len(texts))])


def test_names_shared_by_many_stretches_are_dealt_over_several_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TILE", 4)
    rng = random.Random(6)
    line = lambda n: "".join(rng.choice("ab ") for _ in range(n))
    passage = line(430)
    check(spark, [line(rng.randint(0, 40)) + passage + line(rng.randint(0, 40)) for _ in range(40)], 400)


def test_long_texts_are_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "REACH", 700)
    rng = random.Random(7)
    line = lambda n: "".join(rng.choice("abcd ") for _ in range(n))
    passage = line(1500)
    check(spark, [line(n) + passage + line(900) for n in (0, 350, 1100)] + [line(650) + passage[:420], "ab" * 1200, line(1099)], 400)


def test_texts_read_together_need_little_memory():
    data = random.Random(8).randbytes(repeats.REACH + repeats.LENGTH - 1)
    repeats.powers.cache_clear()
    tracemalloc.start()
    try:
        repeats.stretches([data], repeats.LENGTH, repeats.GRAM)
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(docs).collect() == []
