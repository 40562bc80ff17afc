"""Fingerprints of texts that feel edits and moves: order min-hash.

A text is a row of words, and its k-mers are runs of ``k`` words. A repeated
k-mer counts as a new one each time, by its occurrence number. The smallest
few k-mers by hash keep the order in which the text has them, and that tuple is
hashed; texts that share many k-mers in the same order share many tuples.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words in a k-mer, k-mers in a tuple, and the bits that number a text's tuples.
WORDS, TUPLE, TUPLE_BITS = 2, 2, 6
SPACE = " \t\n\x0b\f\r"
# Words of more characters than this are cut into pieces, as scripts without spaces need it.
LONGEST_WORD = 16
# A piece ends behind one of these characters: punctuation, marks, some letters and digits, some ranges of Han and Hangul.
ENDS = r"\p{P}\p{M}AEIOaeio048АЕИОаеиоاويのはをにがとでアイスルン" + "".join(rf"\x{{{i:X}E00}}-\x{{{i + 1:X}1FF}}" for i in range(3, 13))
# Where none comes for long, it ends after 64 characters.
PIECE = rf"[^{ENDS}]{{1,64}}+[{ENDS}]?|[{ENDS}]"
# The low bits of a packed number, which hold a k-mer's place in the text; no text has more places.
PLACE_BITS = 31
PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once for the row."""
    return F.transform(F.array(value), use)[0]


def _kmer(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _tuple(packed: Column) -> Column:
    """The tuple that ranks a k-mer among its first, from the top bits of its hash."""
    return F.shiftrightunsigned(packed, 64 - TUPLE_BITS)


def _places(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.sequence(F.lit(0), F.size(values) - 1)).otherwise(F.array().cast("array<int>"))


def _starts(values: Column, part) -> Column:
    """Where ``part`` of the ordered ``values`` differs from that of the one before."""
    return F.filter(_places(values), lambda i: (i == 0) | (part(F.get(values, i)) != part(F.get(values, i - 1))))


def _words(text: Column) -> Column:
    """The words of ``text``, long ones in pieces; an edit changes only the pieces around it."""
    trimmed = F.btrim(text, F.lit(SPACE))
    long = lambda word: F.length(word) > LONGEST_WORD
    pieces = lambda word: F.when(long(word), F.regexp_extract_all(word, F.lit(PIECE), F.lit(0))).otherwise(F.array(word))
    split = _let(
        F.split(trimmed, r"[\x20\x09-\x0D]+"),
        lambda words: F.when(F.exists(words, long), F.flatten(F.transform(words, pieces))).otherwise(words),
    )
    return F.when(trimmed != "", split).otherwise(F.array().cast("array<string>"))


def _kmers(parts: Column, words: int) -> Column:
    """The hash of each run of ``words`` parts, with its place in the low bits."""
    shifted = [F.slice(parts, i + 1, F.greatest(F.size(parts) - (words - 1), F.lit(1))) for i in range(words)]
    if words == 2:
        hashed = F.zip_with(*shifted, lambda a, b: F.xxhash64(a, b))
    else:
        hashed = F.transform(F.arrays_zip(*shifted), lambda k: F.xxhash64(k))
    return F.transform(hashed, lambda h, at: h.bitwiseAND(~PLACE).bitwiseOR(at.bitwiseAND(PLACE).cast("long")))


def _repeats(again: Column) -> Column:
    """K-mers after the first of their kind, in order, each hashed anew with its occurrence number."""

    def run(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda s, i: F.transform(
                F.slice(again, s + 1, F.coalesce(F.get(starts, i + 1), F.size(again)) - s),
                lambda k, nth: F.xxhash64(_kmer(k), nth).bitwiseAND(~PLACE).bitwiseOR(k.bitwiseAND(PLACE)),
            ),
        )

    return F.flatten(_let(_starts(again, _kmer), run))


def _smallest(ranked: Column, size: int) -> Column:
    """The first ``size`` k-mers of each tuple."""
    return F.filter(ranked, lambda k, i: (i < size) | (_tuple(F.get(ranked, i - size)) != _tuple(k)))


def _ranked_for(number: Column, ranked: Column, size: int) -> Column:
    """The first ``size`` k-mers for tuple ``number``: its own by hash, then those of the other tuples in an order of its own.

    An odd factor makes that order a permutation of all tuples. ``ranked`` has
    the first ``size`` of each, and no others can be among the first here.
    """
    most = size << TUPLE_BITS
    turn = lambda k: ((_tuple(k) - number) * (2 * number + 1)).bitwiseAND(F.lit((1 << TUPLE_BITS) - 1).cast("long"))
    first = F.slice(F.sort_array(F.transform(ranked, lambda k, i: turn(k) * most + i)), 1, size)
    return F.transform(first, lambda at: F.get(ranked, F.pmod(at, F.lit(most)).cast("int")))


def fingerprint(text: Column, words: int = WORDS, size: int = TUPLE) -> Column:
    """The fingerprint of a whole text: 64 tuples, each two hex digits for its number and eight for its hash.

    Each tuple ranks all occurrence-numbered k-mers in a fixed order of its
    own, which begins with those whose hash names the tuple. A text without
    words (null or empty, too) has an empty fingerprint, and one shorter than
    ``words`` is one k-mer.
    """

    def chosen(found: Column) -> Column:
        # Equal k-mers lie side by side, in text order.
        new = lambda k, i: (i == 0) | (_kmer(F.get(found, i - 1)) != _kmer(k))
        firsts = _let(F.filter(found, new), lambda f: _smallest(f, size))
        repeats = _let(F.filter(found, lambda k, i: ~new(k, i)), _repeats)
        repeats = _let(F.sort_array(repeats), lambda r: _smallest(r, size))
        return _let(F.sort_array(F.concat(firsts, repeats)), lambda both: _smallest(both, size))

    def tuples(ranked: Column) -> Column:
        def one(number: Column, own: Column) -> Column:
            in_order = F.sort_array(F.transform(own, lambda k: F.struct(k.bitwiseAND(PLACE).alias("at"), _kmer(k).alias("k"))))
            hashed = F.xxhash64(F.transform(in_order, lambda x: x["k"]))
            return F.concat(F.lpad(F.hex(number), 2, "0"), F.substring(F.lpad(F.hex(hashed), 16, "0"), 1, 8))

        def both(full: Column) -> Column:
            numbers = F.array(*[F.lit(t).cast("long") for t in range(1 << TUPLE_BITS)])
            short = F.array_except(numbers, F.transform(full, lambda i: _tuple(F.get(ranked, i))))
            return F.concat(
                F.transform(full, lambda i: one(_tuple(F.get(ranked, i)), F.slice(ranked, i + 1, size))),
                F.transform(short, lambda t: one(t, _ranked_for(t, ranked, size))),
            )

        full = F.filter(_places(ranked), lambda i: _tuple(F.get(ranked, i)) == _tuple(F.get(ranked, i + (size - 1))))
        return F.when(F.size(ranked) > 0, F.sort_array(_let(full, both))).otherwise(F.array().cast("array<string>"))

    found = F.sort_array(_let(_words(F.coalesce(text, F.lit(""))), lambda parts: _kmers(parts, words)))
    return F.lower(F.array_join(_let(_let(found, chosen), tuples), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal tuples among those that either fingerprint has, from 0 to 1; 1 when both are empty."""
    split = lambda f: F.regexp_extract_all(f, F.lit(".{10}"), F.lit(0))
    numbers = lambda f: F.transform(split(f), lambda t: F.substring(t, 1, 2))
    either = F.size(F.array_union(numbers(a), numbers(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(split(a), split(b))) / either)
