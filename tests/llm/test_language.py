"""Language identification against a plain naive Bayes over dictionaries of n-grams."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import pytest

from feedtally.llm import language, queries

# Syllables of made-up languages that share some of them.
SYLLABLES = {"a": "ka ri to mu se ne".split(), "b": "schl ung ei ke ne to".split(), "c": "ção es il mu ar o".split()}


def sentence(rng: random.Random, name: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[name]) for _ in range(rng.randint(1, 3))) for _ in range(words)).capitalize()


def grams(text: str) -> Counter:
    text = text.lower()
    return Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))


def posterior(text: str, taught: dict[str, Counter], texts: Counter) -> dict[str, float]:
    fit = {
        k: math.log(texts[k] / sum(texts.values()))
        + sum(n * math.log((c[g] + 0.5) / (sum(c.values()) + 0.5 * language.BUCKETS)) for g, n in grams(text).items())
        for k, c in taught.items()
    }
    best = max(fit.values())
    return {k: math.exp(v - best) / sum(math.exp(w - best) for w in fit.values()) for k, v in fit.items()}


def test_plain_naive_bayes_agrees(spark):
    rng = random.Random(4)
    taught = [(i, sentence(rng, "aabc"[i % 4], rng.randint(1, 80)), "aabc"[i % 4]) for i in range(200)]
    counts, texts = {k: Counter() for k in "abc"}, Counter(k for _, _, k in taught)
    for _, text, k in taught:
        counts[k] += grams(text)
    odd = [(1000, None, "a"), (1001, "", "b"), (1002, "12 34 .", None), (1003, "ne" * 700_000, None), (1004, "to", None), (1005, sentence(rng, "b", 90), None)]
    asked = [(2000 + i, sentence(rng, "abc"[i % 3], 1 + i % 12), None) for i in range(150)] + odd
    schema = "doc_id long, text string, lang string"
    model = language.fit(spark.createDataFrame([*taught, (9, None, "a"), (9, "x", None)], schema).repartition(3))
    found = {r["doc_id"]: r for r in language.identified(spark.createDataFrame(asked, schema), model).collect()}
    assert len(found) == len(asked)
    for doc, text, _ in asked:
        if not any(c.isalpha() for c in text or ""):
            assert (found[doc]["lang_pred"], found[doc]["score"]) == ("und", 0)
            continue
        want = posterior(text, counts, texts)
        # The operator's n-grams share hash buckets, which moves close calls a little.
        assert found[doc]["score"] == pytest.approx(want[found[doc]["lang_pred"]], abs=0.1), text[:60]
        if max(want.values()) > 0.6:
            assert found[doc]["lang_pred"] == max(want, key=want.get)


def test_accuracy_on_documents_that_taught_nothing(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in queries.document_languages(spark, folder).collect() if r["held_out"] and lang[r["doc_id"]] and r["lang_pred"] != "und"]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1 for r in rows)
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in rows) / len(rows) > 0.98


def test_no_documents_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.fit(none)
    found = language.identified(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0)]
