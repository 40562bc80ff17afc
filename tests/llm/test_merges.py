"""Token ids and decoded texts against the tokenizers library, on texts made up to be awkward."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedtally.llm import merges


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(merges.read_vocabulary())


def texts() -> list[str | None]:
    rng = random.Random(1)
    odd = "aabbcde  '\t\n<>|ÀéÉΣσς İıßẞ123٣।中文가각́̈ \x85\x1c  😀👍🏽"
    made = ["".join(rng.choice(odd) for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    made += ["".join(rng.choice(string.ascii_letters) for _ in range(rng.randint(1, 40))) for _ in range(2000)]
    return made + [
        None, "", " ", "x<|endoftext|>y <|startoftext|><|endoftext|>", "<|ENDOFTEXT|>", "a" * 50_000, "ab" * 20_000, "0" * 999,
        " " * 1_000_000 + "end", "don't DON'T we'LL", "̸= ≠ ä", "same text", "same text",
    ]


def test_ids_and_texts_equal_the_library(spark, library):
    docs = [(i, t, "kept") for i, t in enumerate(texts())]
    rows = spark.createDataFrame(docs, "doc_id long, text string, ids string")
    found = merges.encoded(rows.withColumnRenamed("ids", "_ids"), merges.read_vocabulary(), read_back=True)
    assert found.columns == ["doc_id", "_ids", "ids", "decoded"]
    found = {r["doc_id"]: r for r in found.collect()}
    assert len(found) == len(docs)
    for i, text, _ in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids, repr(text)[:80]
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_columns_of_the_same_names_are_replaced(spark):
    rows = spark.createDataFrame([(1, "a", "old", "old")], "doc_id long, text string, ids string, decoded string")
    assert merges.encoded(rows, merges.read_vocabulary()).columns == ["doc_id", "ids"]
    none = merges.encoded(rows.where("doc_id > 1"), merges.read_vocabulary(), read_back=True)
    assert none.collect() == []


def test_pairs_that_merging_joins(library):
    """Two tokens stay apart exactly if the library keeps them so in one word."""
    coder, rng = merges.encoder(merges.read_vocabulary()), random.Random(2)
    plain = [i for i, t in enumerate(coder.texts.to_pylist()) if t.removesuffix("</w>").isalpha() and t.isascii()]
    inner = [i for i in plain if not coder.texts[i].as_py().endswith("</w>")]
    last = [i for i in plain if coder.texts[i].as_py().endswith("</w>")]
    a, b = np.array([(rng.choice(inner), rng.choice(last)) for _ in range(20_000)]).T
    apart = coder.stay_apart(a, b)
    words = [coder.texts[i].as_py() + coder.texts[j].as_py().removesuffix("</w>") for i, j in zip(a.tolist(), b.tolist(), strict=True)]
    for i, word in enumerate(words):
        assert apart[i] == ([t.id for t in library.model.tokenize(word)] == [a[i], b[i]]), word
    assert 0 < apart.sum() < len(apart)
