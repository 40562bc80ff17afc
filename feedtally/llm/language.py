"""The language of whole texts, by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtally.llm.tables import slices

# Lengths of the n-grams, and the number of hash buckets that they share.
GRAMS = (1, 2, 3)
BUCKETS = 1 << 14
UNKNOWN = "und"
# N-grams that are hashed at a time, however long a text is.
STRETCH = 1 << 20
# Texts that are counted at a time.
TOGETHER = 64
LETTER = r"\p{L}"


def gram_counts(texts: list[str], owner: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each bucket's n-grams occur in the lower-cased ``texts`` of each owner, where they do.

    Returns owners (numbers below ``owners``), buckets and counts, ordered by owner.
    """
    lowered = [t.lower() for t in texts]
    sizes = np.array([len(t) for t in lowered])
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    ends = np.repeat(np.cumsum(sizes), sizes)
    cells = np.repeat(owner * BUCKETS, sizes)
    counts = np.zeros(owners * BUCKETS, np.int64)
    for at in range(0, len(codes), STRETCH):
        part = codes[at : at + STRETCH + max(GRAMS) - 1]
        hashed, hits = np.zeros(len(part), np.uint32), []
        for n in range(1, max(GRAMS) + 1):
            hashed = hashed[: len(part) - n + 1] * np.uint32(0x9E3779B1) + part[n - 1 :] + np.uint32(n)
            if n in GRAMS:
                mixed = hashed[:STRETCH]
                mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(18)
                # Grams that would reach into the next text don't count.
                whole = np.arange(at + n, at + n + len(mixed)) <= ends[at : at + len(mixed)]
                hits.append((cells[at : at + len(mixed)] + mixed)[whole])
        counts += np.bincount(np.concatenate(hits), minlength=len(counts))
    found = np.flatnonzero(counts)
    return found // BUCKETS, found % BUCKETS, counts[found]


def groups(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few texts each, so that their dense counts fit in a few megabytes."""
    for part in slices(batches, text, STRETCH):
        for at in range(0, len(part), TOGETHER):
            yield part.slice(at, TOGETHER)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and for each the log probability of itself and of every bucket."""

    languages: list[str]
    prior: np.ndarray
    grams: np.ndarray


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """A model of the languages in ``lang``, from every row where neither column is null.

    Tasks add up the buckets' counts for each language, so what reaches the
    driver is one row of sums for each language. No rows give an empty model.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in groups(batches, "t"):
            names = part.column("k").dictionary_encode()
            owner = names.indices.to_numpy()
            of, bucket, n = gram_counts(part.column("t").to_pylist(), owner, len(names.dictionary))
            for i, k in enumerate(names.dictionary.to_pylist()):
                if k not in sums:
                    sums[k] = np.zeros(BUCKETS + 1, np.int64)
                sums[k][bucket[of == i]] += n[of == i]
                sums[k][-1] += (owner == i).sum()
        columns = [(k, i, int(v[i])) for k, v in sums.items() for i in np.flatnonzero(v)]
        if columns:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*columns, strict=True)], names=["k", "i", "n"])

    rows = docs.select(F.col(text).alias("t"), F.col(lang).alias("k")).dropna()
    summed = rows.mapInArrow(count, "k string, i long, n long").groupBy("k", "i").agg(F.sum("n").alias("n"))
    by_lang = summed.groupBy("k").agg(F.collect_list(F.struct("i", "n")).alias("c")).orderBy("k").collect()
    counts = np.zeros((len(by_lang), BUCKETS + 1))
    for row, found in zip(counts, by_lang, strict=True):
        at, n = zip(*found["c"], strict=True)
        row[list(at)] = n
    grams = counts[:, :-1] + smoothing
    prior = np.log(counts[:, -1] / max(1, counts[:, -1].sum()))
    return LanguageModel([r["k"] for r in by_lang], prior, np.log(grams / grams.sum(axis=1, keepdims=True)).T)


def identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``.

    Texts that are null or hold no letter are ``und``, with score 0, as are
    all under an empty model. Columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for part in groups(iter([batch]), "_text"):
                texts = part.column("_text")
                known = texts.is_valid().to_numpy(zero_copy_only=False) & bool(model.languages)
                if not known.any():
                    names += [UNKNOWN] * len(part)
                    scores += [0.0] * len(part)
                    continue
                of, bucket, n = gram_counts(texts.filter(pa.array(known)).to_pylist(), np.arange(known.sum()), known.sum())
                # One row for each text and bucket that occurs in it, summed over the text's rows.
                fit = model.prior + np.add.reduceat(model.grams[bucket] * n[:, None], np.flatnonzero(np.diff(of, prepend=-1)))
                best = fit.argmax(axis=1)
                sure = 1 / np.exp(fit - fit.max(axis=1, keepdims=True)).sum(axis=1)
                place = np.cumsum(known) - 1
                names += [model.languages[best[i]] if k else UNKNOWN for i, k in zip(place, known, strict=True)]
                scores += np.where(known, sure[place], 0.0).tolist()
            kept = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*kept.schema.names, "lang_pred", "score"],
            )

    kept = docs.drop("lang_pred", "score")
    read = kept.withColumn("_text", F.when(F.col(text).rlike(LETTER), F.col(text)))
    added = StructType.fromDDL("lang_pred string, score double")
    return read.mapInArrow(predict, StructType([*kept.schema.fields, *added.fields]))


def fold(key: Column, folds: int = 3) -> Column:
    """The fold of a row, from the CRC-32 of its key as text; null when the key is."""
    return F.crc32(key.cast("string")) % folds
