"""The pipeline's stages, each against a plain version of what it does."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline as stages
from test_corpus_queries import WORD, simhash, smallest_reached
from test_language import sentence
from test_repeats import brute

# Names that operators give to columns of their own, here on the documents.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row long, score int, removed int"


def frame(spark, texts: list[str | None], langs: str = "a"):
    rows = [(i, t, langs[i % len(langs)], ("web", "news", None)[i % 3], len(t or ""), f"kept {i}", 7, i, -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows


def test_languages(spark):
    rng = random.Random(1)
    texts = [sentence(rng, "ab"[i % 2], 40) for i in range(60)] + [None, "", "12 34", "...", "a" * 5]
    docs, rows = frame(spark, texts, "ab")
    found = stages.keep_known_languages(spark, docs, "")
    assert found.schema == docs.schema
    kept = [tuple(r) for r in found.collect()]
    assert set(kept) <= set(rows) and len(kept) == len(set(kept))
    assert {r[0] for r in kept} - {64} == set(range(60))


def test_near_duplicates(spark):
    rng = random.Random(2)
    line = lambda n: " ".join(f"w{rng.randint(0, 999)}" for _ in range(n))
    base = line(500)
    texts = [line(80) for _ in range(20)] + [base, base + " end", "x " + base, base, None, "", None] + [line(80)] * 9
    docs, rows = frame(spark, texts)
    docs = docs.union(docs.where("doc_id < 3"))
    found = stages.keep_one_of_near_duplicates(spark, docs, "")
    assert found.schema == docs.schema
    kept = [tuple(r) for r in found.collect()]
    assert set(kept) <= set(rows)
    prints = [simhash(t) for t in texts]
    group = smallest_reached(list(range(len(texts))), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert Counter(group[r[0]] for r in kept) == Counter(set(group))


def test_repeated_passages(spark):
    rng = random.Random(3)
    line = lambda n: " ".join("".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7))) for _ in range(n))
    passage = line(150)
    texts = [f"�{line(60)}" + passage + line(40) for _ in range(6)] + [None, "", line(50)]
    # The bytes that both share begin and end inside characters, whose halves would make another one.
    texts += ["ĩ" + "ÿ" * 300 + "Ã end", "©" + "ÿ" * 300 + "ă"]
    docs, rows = frame(spark, texts)
    found = stages.cut_repeated_passages(spark, docs, "")
    assert found.schema == docs.schema
    found = {r["doc_id"]: r for r in found.collect()}
    assert len(found) == len(texts)
    # Each word takes 8 bytes at least, with the white space behind it, so that 50 words are as long as 400 bytes.
    wide = [WORD.sub(lambda w: w[0] + "\0" * (7 - len(w[0].encode())), t or "") for t in texts]
    for i, (_, filled) in enumerate(brute(wide, 394)):
        letters = lambda end: end - wide[i].encode()[:end].count(0)
        spans = [(letters(a), letters(b)) for a, b in filled]
        left, at = [], 0
        for char in texts[i] or "":
            end = at + len(char.encode())
            if not any(a <= at and end <= b for a, b in spans):
                left.append(char)
            at = end
        assert found[i]["text"] == ("".join(left) if texts[i] is not None else None)
        assert found[i]["n_chars"] == (len(left) if texts[i] is not None else None)
        assert tuple(found[i])[5:] == rows[i][5:]


def test_passages_of_fifty_words(spark):
    rng = random.Random(9)
    line = lambda n, size=5: " ".join("".join(rng.choice("abcdefgh") for _ in range(size)) for _ in range(n))
    fifty, fewer, long_words = line(50), line(45), line(20, 24)
    assert len(fifty) < 400 < len(long_words)
    parts = [(line(30), passage, line(20)) for passage in (fifty, fewer, long_words) for _ in range(3)]
    docs, _ = frame(spark, [" ".join(p) for p in parts] + [fifty, "x\n" + fifty])
    found = {r["doc_id"]: r["text"] for r in stages.cut_repeated_passages(spark, docs, "").collect()}
    for i, (before, passage, after) in enumerate(parts):
        assert (passage in found[i]) == (passage == fewer)
        assert found[i].startswith(before[:-6]) and found[i].endswith(after[6:])
        assert passage == fewer or len(found[i]) <= len(before + after) + 2
    assert (found[9], found[10].strip()) == ("", "x")


def test_source_mix(spark, tmp_path):
    rng = random.Random(4)
    texts = [" ".join("w" for _ in range(rng.randint(1, 50))) for _ in range(600)] + [None, " "]
    docs, rows = frame(spark, texts)
    spark.createDataFrame([(i, i % 2, 0) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = stages.mix_sources(spark, docs, str(tmp_path))
    assert found.schema == docs.schema
    taken = Counter(tuple(r) for r in found.collect())
    assert set(taken) <= set(rows) and max(taken.values()) <= 3
    words = lambda r: len(WORD.findall(r[1] or ""))
    total = sum(map(words, rows))
    own = Counter()
    for r in rows:
        own[r[3]] += words(r)
    got = Counter()
    for r, n in taken.items():
        got[r[3]] += n * words(r)
    # Sources weigh 5, 2 and 1 by name, null last; none is above three times its size.
    for source, weight in (("news", 5), ("web", 2), (None, 1)):
        assert got[source] == pytest.approx(min(3 * own[source], total * weight / 8), abs=60)


def test_packing(spark):
    texts = ["one two three " * 700, None, "", "short", "x\n" * 900]
    docs, _ = frame(spark, texts)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in stages.pack_sequences(spark, docs, "").collect():
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(range(len(texts)))
    for places in [*pieces.values(), *sequences.values()]:
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]]
    assert all(sum(n for _, n in places) <= 1024 for places in sequences.values())


def test_all_stages_without_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert stages.run(spark, str(tmp_path)).collect() == []
