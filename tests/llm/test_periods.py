"""Periodic runs against a search through every period and start."""

from __future__ import annotations

import random
import re

import numpy as np

from feedtally.llm.periods import collapsed


def brute(words: list[str]) -> list[tuple[int, int, int]]:
    """For each period, its longest stretches, unless a smaller period holds for them."""
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            part = words[i : i + length]
            if length >= max(24, 3 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts() -> list[str | None]:
    rng = random.Random(7)
    made: list[str | None] = [None, "", " \t\n", "a", "a " * 23, "a " * 24, "x " + "a b " * 12, "a b " * 30, "\x1c " * 40]
    for _ in range(400):
        words: list[str] = []
        for _ in range(rng.randint(1, 5)):
            few = rng.choice(["ab", "abc", "abcdefghijklmnopqrstuvwxyz"])
            unit = [rng.choice(few) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 31, 33, 64, 70]))]
            many = rng.randint(1, 5) * len(unit) + rng.randint(0, len(unit))
            words += (unit * 7)[:many]
            words += [rng.choice(few) for _ in range(rng.randint(0, 6))]
        made.append(rng.choice([" ", "\n", " \t "]).join(words))
    nested = ["a"] * 30 + ["b"]
    return made + [" ".join(nested * 4), " ".join(nested * 4)]


def test_runs_and_texts_without_them(spark):
    docs = [(i, t, "kept", "old") for i, t in enumerate(texts())]
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string, runs string").repartition(3)
    found = collapsed(rows)
    assert found.columns == ["doc_id", "lang", "runs", "collapsed"]
    found = {r["doc_id"]: r for r in found.collect()}
    assert len(found) == len(docs)
    some = 0
    for i, text, *_ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute(words)
        some += len(runs)
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert some > 300


def test_very_long_run_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "la " * 1_000_000), (2, " ".join(map(str, np.arange(50_000) % 16_000)))], "doc_id long, text string")
    found = {r["doc_id"]: r for r in collapsed(rows).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 1_000_000, 1)] and found[1]["collapsed"] == "la"
    assert [tuple(r) for r in found[2]["runs"]] == [(0, 50_000, 16_000)]
    assert collapsed(rows.where("doc_id > 2")).collect() == []
