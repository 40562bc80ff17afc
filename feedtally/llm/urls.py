"""Page URLs judged by a list of host and path rules.

A rule names a host and the beginning of a path; it fits the host, its
subdomains and every path that begins so. Most URLs fit none, and the list may
be long: a blocked Bloom filter of the listed URLs lets through what may be on
it, and an exact hash join removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.tables import stored

# Words of 64 bits in the filter: at least 2**6, at most 2**20 (8 MB), however long the list is.
LEAST_WORDS, MOST_WORDS = 1 << 6, 1 << 20
# Bits set in a listed URL's word, each named by 6 bits of its hash.
BITS = 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty when there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hash(canonical: Column) -> Column:
    return F.xxhash64(canonical)


def _mask(hashed: Column) -> Column:
    """The bits of a listed URL in its word of the filter."""
    one = F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        bit = F.shiftright(hashed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit))
    return mask


def _word(hashed: Column, words: int) -> Column:
    """Which word of the filter holds a listed URL; these bits of the hash choose no bit in it."""
    return F.shiftrightunsigned(hashed, 6 * BITS).bitwiseAND(F.lit(words - 1)).cast("int")


def bloom_filter(listed: DataFrame, canonical: str) -> tuple[Column, int]:
    """The blocked Bloom filter of ``listed``, as an array column of its words, and their number."""
    n = listed.count()
    words = min(MOST_WORDS, max(LEAST_WORDS, 1 << (n // 4).bit_length()))
    h = _hash(F.col(canonical))
    by_word = listed.groupBy(_word(h, words).alias("w")).agg(F.bit_or(_mask(h)).alias("m"))
    every = listed.sparkSession.range(words).join(by_word, F.col("id") == F.col("w"), "left")
    filled = every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("m", F.lit(0)).alias("m")))).alias("words"))
    return filled.select("words.m").scalar(), words


def judged(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` holds ``host``, ``path`` (which begins and ends with ``/``) and
    ``verdict``; a repeated rule's smallest verdict counts. Of the rules that
    fit, the longest as text wins, then the one with the longer host. A URL
    that no rule fits has a null ``rule`` and the ``default`` verdict. A null
    URL or one without ``://`` has an empty host and path. Columns of the four
    names are replaced.
    """
    rules = rules.groupBy(F.concat("host", "path").alias("_rule")).agg(
        F.min("verdict").alias("_verdict"), F.max(F.length("host")).alias("_host"),
        F.max(F.size(F.split("host", r"\."))).alias("_labels"), F.max(F.size(F.split("path", "/"))).alias("_depth"),
    )
    deepest = rules.agg(F.struct(F.max("_labels"), F.max("_depth"))).first()[0]
    labels, depth = deepest[0] or 0, (deepest[1] or 1) - 1
    bloom, words = bloom_filter(rules, "_rule")

    # Each host suffix with each path beginning that a listed rule is long enough to be.
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(labels))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    starts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(F.split("path", "/")) - 1, F.lit(depth))),
        lambda n: F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/")),
    )
    suffixes = F.when(F.col("host") != "", suffixes) if labels else F.array().cast("array<string>")
    starts = F.when(F.col("path").contains("/"), starts) if depth else F.array().cast("array<string>")
    every = F.flatten(F.transform(suffixes, lambda h: F.transform(starts, lambda p: F.concat(h, p))))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    own = stored(pages.select(*kept, host(F.col(url)).alias("host"), path(F.col(url)).alias("path")), "urls", row="_page")
    mask, word = _mask(_hash(F.col("_rule"))), _word(_hash(F.col("_rule")), words)
    possible = own.select("_page", F.explode(every).alias("_rule")).where(F.get(bloom, word).bitwiseAND(mask) == mask)
    best = F.max(F.struct(F.length("_rule"), "_host", "_rule", "_verdict")).alias("_best")
    hits = possible.join(rules, "_rule").groupBy("_page").agg(best)
    return own.join(hits, "_page", "left").select(
        *kept, "host", "path", F.col("_best._rule").alias("rule"),
        F.coalesce("_best._verdict", F.lit(default)).alias("verdict"),
    )
