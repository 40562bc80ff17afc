"""The corpus queries against brute-force versions, on small tables with odd rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedtally.llm import mixing, packing, queries, sharding, warc
from test_repeats import brute

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = 1 << 62


def documents() -> list[tuple]:
    """Made-up documents: near and exact copies, a hot source, nulls, empty and long texts, repeated rows."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(400)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [line(rng.randint(1, 300)) for _ in range(60)]
    base = line(400)
    texts += [base, base, base + " tail", "head " + base, base.lower(), line(6000), None, "", " \t\n", "one two", "ONE two", "12 34", "  a  b\u00a0c "]
    sources = ["web", "web", "web", "books", "news", None, "wiki"]
    rows = [(10 + i, t, ("en", "de", None)[i % 3], sources[i % 7], len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[0], (None, "no id at all", None, "web", 12)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    made = str(tmp_path_factory.mktemp("tables"))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(documents(), schema).repartition(3).write.parquet(f"{made}/documents.parquet")
    labels = [(10 + i, i % 2, 0) for i in range(30)] + [(10, 0, 1), (None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{made}/labels.parquet")
    return made


def smallest_reached(keys: list, linked) -> list:
    """For each item, the least key that links between items reach."""
    left, out = set(range(len(keys))), [None] * len(keys)
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            i = todo.pop()
            group.add(i)
            near = {j for j in left if linked(i, j)}
            left -= near
            todo += near
        least = min((keys[i] for i in group if keys[i] is not None), default=None)
        for i in group:
            out[i] = least
    return out


def test_packing(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [(d[0], [*coder.encode(d[1] or "", add_special_tokens=False).ids, 2]) for d in documents()]
    rows = queries.packed_documents(spark, folder).collect()
    tokens = {doc: i for doc, i in ids}
    assert sum(r["length"] for r in rows) == sum(len(i) for _, i in ids)
    sequences = defaultdict(list)
    for r in rows:
        part = tokens[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(part) == r["length"] and r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        assert r["length"] == 1024 or r["piece"] == 0
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= -(-sum(len(i) for _, i in ids) // 1024) + 1


def test_packing_very_long_white_space(spark):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_str(packing.read_vocabulary())
    texts = [f"a{c * 1_000_000}b <|endoftext|>" for c in " \t\n"] + ["\t" * 1_000_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for r in packing.token_pieces(rows, packing.read_vocabulary()).orderBy("doc_id", "piece").collect():
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    for i, text in enumerate(texts):
        assert found[i] == [*coder.encode(text, add_special_tokens=False).ids, 2]


def test_mixing(spark, folder):
    rows = queries.mixed_sources(spark, folder).collect()
    sizes = Counter((d[0], len(WORD.findall(d[1] or "")), d[3]) for d in documents())
    assert Counter((r["doc_id"], r["size"], r["source"]) for r in rows) == sizes
    total = Counter()
    for (_, size, source), n in sizes.items():
        total[source] += size * n
    names = sorted((s for s in total if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = sum(total.values()) - sum(3 * total[s] for s in full)
        share = {s: 3 * total[s] if s in full else rest * weight[s] / sum(weight[o] for o in names if o not in full) for s in names}
        over = {s for s in names if share[s] > 3 * total[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["taken"]
        assert r["source_size"] == total[r["source"]]
        assert r["target"] == pytest.approx(share[r["source"]])
        assert r["taken"] <= 3 * r["size"] and (r["taken"] == 0 or r["taken"] % r["size"] == 0)
    # Documents are taken whole, and each source here has only ten or so.
    assert {s: taken[s] for s in names} == {s: pytest.approx(share[s], rel=0.05) for s in names}
    again = queries.mixed_sources(spark, folder).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_mixing_leaves_out_only_what_does_not_fit(spark):
    rng = random.Random(5)
    rows = [(i, f"s{i % 5}", rng.randint(20, 900)) for i in range(10000)]
    rows += [(20000 + i, f"s{i}", 1_000_000) for i in range(5)] + [(30000 + i, "small", 500) for i in range(6300)]
    sizes = spark.createDataFrame(rows, "id long, source string, size long")
    # The small source is taken three times, which leaves each of the others about a third of its words.
    found = mixing.mixed(sizes, ["id"], weights=(1, 1, 1, 1, 1, 100)).collect()
    assert len(found) == len(rows)
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        missing = round(own[0]["target"]) - sum(r["taken"] for r in own)
        assert 0 <= missing < min((r["size"] for r in own if r["taken"] == 0), default=1)


def test_sharding(spark, folder):
    rows = queries.sharded_documents(spark, folder).collect()
    want = Counter((d[0], len((d[1] or "").encode()) + 1, zlib.crc32((d[1] or "").encode())) for d in documents())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == want
    homes = defaultdict(set)
    slots = defaultdict(list)
    for r in rows:
        homes[r["text_crc32"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(h) == 1 for h in homes.values()) and set(slots) <= set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Longest first leaves no shard further above the mean than the largest group that could still move.
    loads, groups = Counter(), Counter()
    for r in rows:
        loads[r["shard"]] += r["size"]
        groups[r["text_crc32"]] += r["size"]
    assert max(loads.values()) <= max(sum(loads.values()) / 8, max(groups.values())) + sorted(groups.values())[-9]


def test_repeated_passages_digests(spark, folder):
    docs = documents()
    want = Counter()
    for (doc, text, *_), (kept, spans) in zip(docs, brute([d[1] for d in docs], 400), strict=True):
        want[doc, len((text or "").encode()), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, queries.documents_without_repeats(spark, folder).collect())) == want


def test_sharding_parts_large_groups(spark):
    rows = [(f"large {i}", 10) for i in range(8) for _ in range(10)] + [(f"small {i}", 1) for i in range(64)]
    dealt = sharding.sharded(spark.createDataFrame(rows, "name string, size long"), F.col("name"), F.col("size"), 8, bundles=16).collect()
    assert Counter((r["name"], r["size"]) for r in dealt) == Counter(rows)
    shards = {(r["name"], r["shard"]) for r in dealt}
    assert len(shards) == 72
    assert len({s for name, s in shards if name.startswith("large")}) == 8


def simhash(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), 42).intdigest() for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, folder):
    docs = documents()
    prints = [simhash(d[1]) for d in docs]
    group = smallest_reached([d[0] for d in docs], lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    want = Counter((d[0], f"{p:016x}", g) for d, p, g in zip(docs, prints, group, strict=True))
    assert Counter(map(tuple, queries.near_duplicate_documents(spark, folder).collect())) == want


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    rows = [(i, f"http://a/{i}", f"page {i}", hashlib.sha256(f"page {i}".encode()).hexdigest(), None) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, refers_to long").repartition(6)
    archives = warc.write_archives(pages, "page_id", "url", "html", f"{tmp_path}/archives")
    records = warc.read_archives(archives).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r["page_id"] for r in records) == list(range(40))
    assert len({r["task"] for r in records}) == archives.count() == 6


def test_near_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 16))
    rows = [(i + 1, [float(x) for x in (centres[i % 6] + rng.normal(size=16) * 0.3).astype("f4")], i % 2) for i in range(120)]
    odd = [None, [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [1.0] * 15 + [float("inf")], [], [1.0] * 3]
    rows += [(200 + i, v, 1) for i, v in enumerate(odd)] + [(300, rows[0][1], None), (301, rows[0][1], None), (302, rows[4][1], rows[4][2])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")

    def unit(v):
        good = v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        return np.array(v) / np.linalg.norm(v) if good else None

    units = [unit(v) for _, v, _ in rows]

    def linked(i, j):
        a, b = units[i], units[j]
        alike = rows[i][2] is not None and rows[i][2] == rows[j][2] and a is not None and b is not None and len(a) == len(b)
        return alike and a @ b >= 0.93

    group = smallest_reached([r[0] for r in rows], linked)
    links = [sum(linked(i, j) for j in range(len(rows)) if j != i) for i in range(len(rows))]
    want = {(r[0], n, g, r[0] == g) for r, n, g in zip(rows, links, group, strict=True)}
    assert sum(links) > 100
    assert set(map(tuple, queries.near_duplicate_vectors(spark, str(tmp_path)).collect())) == want


def test_judged_and_archived_pages(spark, tmp_path):
    urls = [
        "https://example.com/en/a?x#y", "http://WWW.Example.com/en/", "http://a.www.example.com/en/b", "http://example.com/de/",
        "http://notexample.com/en/", "http://x.net/es/1", "http://net/fr/", "http://x.net/en/", "ftp://y.org", "http://a.com", "http://a.com?b/",
        "no scheme", "", None, "x://y://z.net/es/", "http://example.com/enx/", "://com/", "http://com./", "http://\nexample.com/en/",
    ]
    long = "é" * 80
    html = [long, "x" * 99, "x" * 99, None, "", long, "<p>\r\n\r\nWARC/1.0\r\n" * 9, "z" * 300000, long, "z" * 300000]
    pages = [(50 - i, u, html[i % len(html)]) for i, u in enumerate(urls)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")

    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    want = {}
    for page, url, _ in pages:
        rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        want[page] = (page, host, path, best[1], best[2])
    assert {r["page_id"]: tuple(r) for r in queries.judged_pages(spark, str(tmp_path)).collect()} == want

    first: dict[bytes, int] = {}
    for page, _, text in pages:
        data = (text or "").encode()
        first[data] = min(first.get(data, LONG), page)
    archived = set()
    for page, _, text in pages:
        data = (text or "").encode()
        again = len(data) >= 100 and first[data] != page
        archived.add((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[data] if again else None))
    assert set(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect())) == archived


def test_empty_tables(spark, tmp_path):
    schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
        "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    every = [
        queries.mixed_sources, queries.near_duplicate_vectors, queries.document_languages, queries.sharded_documents,
        queries.near_duplicate_documents, queries.judged_pages, queries.archived_pages, queries.documents_without_repeats,
    ]
    if os.environ.get("TOKENIZER_DIR"):
        every.append(queries.packed_documents)
    for query in every:
        assert query(spark, str(tmp_path)).collect() == []
