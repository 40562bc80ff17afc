"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` applies the stages in turn to the table ``documents`` of
a folder. Each stage is a function of ``(spark, docs, folder)``; its result is
written as Parquet below the checkpoint directory and read back for the next.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm import language, mixing, packing, queries, repeats, simhash
from feedtally.llm.tables import stored
from feedtally.sources.feeds import read_table


def renamed(docs: DataFrame) -> DataFrame:
    """``docs`` with a prefix before every column, which no operator's own columns have."""
    return docs.withColumnsRenamed({c: f"doc_{c}" for c in docs.columns})


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` out of what an operator made of :func:`renamed` ones."""
    return found.select(*[F.col(f"doc_{c}").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any letter and those that fit no one language better than all others together."""
    found = language.identified(renamed(docs), language.fit(docs), "doc_text")
    return restored(found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 0.5)), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one row of those that repeat."""
    rows = stored(renamed(docs), "numbered-documents", row="row")
    found = simhash.near_duplicates(rows, "row", "doc_text")
    return restored(rows.join(found.where("row = component_id").select("row"), "row", "left_semi"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts 50 words or 400 bytes in a row that occur elsewhere out of the texts, but for characters that they hold a part of."""
    found = repeats.without_repeats(renamed(docs), "doc_doc_id", "doc_text", characters=True, words=50)
    cut = F.size("removed") > 0
    found = found.withColumn("doc_text", F.when(cut, F.col("kept").cast("string")).otherwise(F.col("doc_text")))
    return restored(found.withColumn("doc_n_chars", F.length("doc_text").cast("long")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as the mix of sources needs it: from not at all to three times.

    Documents without a word add nothing to a mix and go.
    """
    sizes = queries.document_sizes(docs, read_table(spark, folder, "labels"))
    taken = mixing.mixed(sizes, ["doc_id", "text_hash"], F.col("quality")).where("taken > 0")
    # Ids may be missing, and a join needs a value.
    key = {"_id": F.coalesce("doc_id", F.lit(-1)), "_none": F.col("doc_id").isNull()}
    times = taken.withColumns(key).groupBy("_id", "_none", F.col("text_hash").alias("_hash")).agg(
        F.max(F.col("taken") / F.col("size")).cast("int").alias("_times")
    )
    keyed = docs.withColumns({**key, "_hash": F.xxhash64("text")})
    return keyed.join(times, [*key, "_hash"]).withColumn("_nth", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents' tokens in sequences of 1024."""
    return queries.packed(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
