"""Strict JSON reading with Spark's VARIANT type.

Topic values are JSON documents.  ``try_parse_json`` is strict about quotes,
``NaN``/``Infinity`` literals, leading zeros and unescaped control characters,
and it keeps decimal numbers of up to 38 digits exact.  Whether it accepts
repeated member names is a setting; see :func:`accept_repeated_names`.  It does ignore
text after the first complete value, so :func:`parse_object` parses the text as
the first element of an array whose second is the text's own hash: anything
else after the object moves the hash from its place.

Each document should be parsed once per row.  Callers keep the parsed variant
in its own projection and read members from it with ``variant_get``; see
:func:`feedtally.operators.records.keep_valid` for filtering without making
Catalyst repeat the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON object text ends with "}" followed only by JSON whitespace.
OBJECT_END = r"\}[ \t\n\r]*\z"

# A string that holds a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent; nothing else.
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Strings that would read as non-finite numbers.
NON_FINITE_TEXT = r"\A[+-]?(NaN|Infinity)\z"


# A number in JSON text, with what comes before it.
JSON_NUMBER = r"([:,\[][ \t\n\r]*)(-?[0-9][0-9.eE+-]*)(?=[ \t\n\r]*[,\]}])"


def accept_repeated_names(df: DataFrame) -> DataFrame:
    """Lets objects that repeat a member name parse, in the session of ``df``; the last member counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def number_text(text: Column, path: str) -> Column:
    """The number at ``path`` of a JSON text exactly as written, or NULL.

    All numbers are put in quotes first, which keeps their digits. NULL if that
    damages a string that holds something like a number between commas.
    """
    return as_text(member(F.try_parse_json(F.regexp_replace(text, F.lit(JSON_NUMBER), F.lit('$1"$2"'))), path))


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is one strict JSON object, else NULL."""
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))

    def alone(found: Column) -> Column:
        marked = F.try_variant_get(found, "$[1]", "bigint") == mark
        return F.when(marked, F.variant_get(found, "$[0]", "variant"))

    # Inside a lambda the parsed value has a name, so it is parsed once.
    return F.when(text.rlike(OBJECT_END), F.transform(F.array(both), alone)[0])


def member(doc: Column, path: str) -> Column:
    """The VARIANT at JSON path ``path`` (``$.a.b``); SQL NULL when absent."""
    return F.variant_get(doc, path, "variant")


def as_text(value: Column) -> Column:
    """Text of a VARIANT: string content, or the JSON text of anything else."""
    return F.variant_get(value, "$", "string")


def json_type(value: Column) -> Column:
    """Spark type name of a VARIANT value, e.g. ``STRING``, ``BIGINT``, ``VOID``."""
    return F.schema_of_variant(value)


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT: string, number, boolean, null, object, array."""
    t = json_type(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def is_number_type(t: Column) -> Column:
    """True for the VARIANT type names that JSON numbers parse into."""
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")


def numeric_text(value: Column, lenient: bool = False, exact: Column | None = None) -> Column:
    """Decimal text of a numeric member, or NULL when it is not numeric.

    Strict: a JSON number, or a string holding a decimal number.  Lenient, for
    producers that fill unknown fields with junk: a JSON null, a boolean or a non-numeric string
    also reads, as ``0``, or ``1`` for ``true``.  ``NaN``/``Infinity`` strings,
    objects and arrays never read.  ``exact`` is the value's
    :func:`number_text`, used for numbers that are too long to be parsed exactly.
    """
    t = json_type(value)
    text = as_text(value)
    number = F.when(t == "DOUBLE", text if exact is None else F.coalesce(exact, text)).when(is_number_type(t), text)
    strict = number.when((t == "STRING") & text.rlike(DECIMAL_TEXT), text)
    if not lenient:
        return strict
    return (
        strict.when((t == "STRING") & ~text.rlike(NON_FINITE_TEXT), F.lit("0"))
        .when(t == "VOID", F.lit("0"))
        .when(t == "BOOLEAN", F.when(text == "true", F.lit("1")).otherwise(F.lit("0")))
    )
