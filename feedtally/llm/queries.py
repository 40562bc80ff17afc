"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder)`` and reads whole Parquet tables named
``documents``, ``pages``, ``embeddings`` or ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm import filters, language, merges, mixing, packing, repeats, sharding, simhash, urls, vectors, warc
from feedtally.llm.tables import stored
from feedtally.sources.feeds import read_table

SHARDS = 8

# Hosts and path beginnings that crawled pages are judged by.
PAGE_RULES = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def packed(docs: DataFrame) -> DataFrame:
    """The documents' pieces and their places in sequences of 1024 tokens, with the ids' CRC-32."""
    pieces = packing.token_pieces(docs, packing.read_vocabulary())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(pieces)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places for all documents in as few sequences of 1024 tokens as can be found."""
    return packed(read_table(spark, folder, "documents"))


def document_sizes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's id, source, number of words, text hash and quality weight.

    The weight is 2 for documents labelled good, a half for those labelled
    bad, and 1 for the rest.
    """
    good = labels.groupBy("doc_id").agg(F.max("quality").alias("good"))
    weight = F.when(F.col("good") == 1, 2.0).when(F.col("good") == 0, 0.5).otherwise(1.0)
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    return sizes.join(good, "doc_id", "left").withColumn("quality", weight).drop("good")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document; good documents come first."""
    sizes = document_sizes(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    mix = mixing.mixed(sizes, ["doc_id", "text_hash"], F.col("quality"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with cosine 0.93 or more: links, components and which to keep."""
    return vectors.near_duplicates(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that two thirds of the labelled documents teach."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(language.fold(F.col("doc_id")) == 1, F.lit(False))
    model = language.fit(docs.where(language.fold(F.col("doc_id")) != 1))
    found = language.identified(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards with nearly equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), F.xxhash64(text).alias("_text"),
    )
    dealt = sharding.sharded(docs, F.col("_text"), F.col("size"), SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose fingerprints link, directly or in chains, with the smallest id of each group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that fits each page's URL best, and whether the page may be used."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.judged(pages, spark.sql(PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record after a round trip through web archives; repeated payloads are revisits."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    records = warc.with_sizes(stored(warc.round_trip(pages, "page_id", "url", "html"), "records"))
    return records.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once strings of 400 bytes that occur elsewhere are cut out."""
    found = repeats.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes of every document's token ids under the vocabulary with word ends, and of the text that they give."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = merges.encoded(docs, merges.read_vocabulary(), read_back=True)
    return found.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language's documents, alone and behind one another."""
    docs = filters.text_failures(read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    ))
    # Only the text's hash is needed to find its copies.
    docs = docs.withColumn("text", F.sha2(F.col("text").cast("binary"), 256))
    marks = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = docs.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    return filters.interactions(filters.outcome_counts(marked, "part", "text", "doc_id"), "part")
