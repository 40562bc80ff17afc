"""Filter interactions against filters that are really applied one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

from feedtally.llm.queries import filter_interactions

FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failures(docs: list[tuple]) -> dict[int, set[str]]:
    out = {}
    for doc, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[doc] = {
            name for name, fails in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(d < doc and (t or "") == text for d, t, _ in docs),
            }.items() if fails
        }
    return out


def applied(docs: list[tuple], good: set[int], toxic: set[int]) -> dict[tuple, tuple]:
    """Every step of every order, by filtering lists of documents."""
    fails, out, sums = failures(docs), {}, {}
    for part in {lang or "" for _, _, lang in docs}:
        own = [d for d, _, lang in docs if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in fails[d]]
                failing = [d for d in own if name in fails[d]]
                left = [d for d in left if name not in fails[d]]
                sums[part, name] = sums.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(fails[d] == {name} for d in own), len(good & set(gone)), len(toxic & set(gone)),
                )
    return {k: (*v, sums[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def found(spark, folder: str) -> dict[tuple, tuple]:
    rows = filter_interactions(spark, folder).collect()
    made = {(r["part"], r["filter_order"], r["step"]): (*[r[f] for f in FIGURES], r["shapley"]) for r in rows}
    assert len(made) == len(rows)
    return made


def write(spark, folder: str, docs: list[tuple], labels: list[tuple]) -> None:
    spark.createDataFrame(docs, "doc_id long, text string, part string").withColumnRenamed("part", "lang").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_order(spark, tmp_path):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + [f"CAPITALS{i}" for i in range(40)]
    texts = []
    for _ in range(90):
        n = rng.choice([3, 99, 100, 150])
        pool = words[: rng.choice([30, 300, 340])]
        texts.append(" ".join(rng.choice(pool) for _ in range(n)) + rng.choice(["", "", " #", "|"]))
    texts += [texts[0]] * 40 + [None, "", None, " ", "é" * 9 + "A", "Ab" * 5, "x" * 9 + "A", "x" * 8 + "A"] + texts[5:9]
    docs = [(1000 - i, t, ("en", "de", None, "")[i % 4]) for i, t in enumerate(texts)]
    labels = [(1000 - i, i % 2, i % 3 == 0) for i in range(0, 140, 2)] + [(None, 1, 1), (5, 1, 1), (999, None, None)]
    labels = [(d, q, None if t is None else int(t)) for d, q, t in labels]
    write(spark, str(tmp_path), docs, labels)
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    assert found(spark, str(tmp_path)) == applied(docs, good, toxic)


def test_rows_without_ids_and_repeated_rows(spark, tmp_path):
    # One of equal texts stays: a row with the least id, or any if none has one.
    write(spark, str(tmp_path), [(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (None, "b", "en"), (None, "b", "en")], [])
    assert found(spark, str(tmp_path))["en", "EABCD", 1][:2] == (2, 3)


def test_no_documents(spark, tmp_path):
    write(spark, str(tmp_path), [], [])
    assert found(spark, str(tmp_path)) == {}
