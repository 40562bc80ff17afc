"""Parsing topic records into typed rows, with malformed records set aside.

Each ``parse_*`` function turns a feed frame (capture columns) into one row per
input row with the parsed fields and ``reject_reason``: NULL for a valid
record, otherwise a short label of the first problem found.  Nothing is
dropped, so valid plus rejected rows always equal the input.

The JSON parse is the costly step.  The parse functions keep each parsed
document in its own projection, and :func:`keep_valid` / :func:`keep_rejected`
filter through a generator rather than a ``Filter``, because Catalyst pushes a
``Filter`` beneath the projection and would repeat the parse for every
predicate.  The generator keeps one parse per row inside one code-generated
stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.json import accept_repeated_names, as_text, json_type, kind, member, number_text, numeric_text, parse_object
from feedtally.functions.numbers import times_rate, to_amount, truncate_to_long
from feedtally.functions.text import POSITIVE_WORDS, contains_any, contains_word
from feedtally.functions.time import hour_label, in_event_range

REASON = "reject_reason"
BASE = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "msg_value"]

# The fixed EUR to USD rate of the EU sales feed.
EUR_TO_USD = "1.5"

# A tweet payload starts with 13 characters of epoch milliseconds.
TWEET_PREFIX_LENGTH = 13
TWEET_PREFIX = r"\A[+-]?[0-9]+\z"


def keep_valid(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``reject_reason`` is NULL, with ``cols`` (default: all but the reason)."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c != REASON]
    return df.select(F.inline(F.when(F.col(REASON).isNull(), F.array(F.struct(*cols)))))


def keep_rejected(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``reject_reason`` is set, with ``cols`` (default: all columns)."""
    cols = list(cols) if cols is not None else list(df.columns)
    return df.select(F.inline(F.when(F.col(REASON).isNotNull(), F.array(F.struct(*cols)))))


def _document(df: DataFrame) -> DataFrame:
    """Capture columns plus the parsed envelope ``_doc`` and its ``_payload``."""
    d = accept_repeated_names(df).select(*BASE, parse_object(F.col("msg_value")).alias("_doc"))
    return d.select(*BASE, "_doc", member(F.col("_doc"), "$.payload").alias("_payload"))


def _envelope_reason() -> Column:
    return (
        F.when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(F.col("_doc").isNull(), F.lit("not_json_object"))
        .when(F.col("_payload").isNull(), F.lit("no_payload"))
    )


def parse_sales(df: DataFrame, amount_field: str = "ORDER_VALUE", lenient: bool = False) -> DataFrame:
    """Sales records: ``event_ms`` from SALES_DATE and ``amount`` from ``amount_field``.

    The payload must be an object holding both members.  Each is a JSON
    number or a string holding a decimal number (in lenient mode also null,
    boolean or other text, read as 0, or 1 for ``true``).  The date is
    truncated toward zero to whole milliseconds and must be a valid event
    time; the amount is rounded half away from zero to four places and must
    fit DECIMAL(18,4).  ``store_code`` is the STORE_CODE member when it is a
    JSON string, else NULL; it does not decide validity.
    """
    d = _document(df)
    d = d.select(
        *BASE, "_doc", "_payload",
        member(F.col("_doc"), "$.payload.SALES_DATE").alias("_date"),
        member(F.col("_doc"), f"$.payload.{amount_field}").alias("_amount"),
        member(F.col("_doc"), "$.payload.STORE_CODE").alias("_store"),
    )
    d = d.select(
        *BASE, "_doc", "_payload", "_date", "_amount",
        F.when(json_type(F.col("_store")) == "STRING", as_text(F.col("_store"))).alias("store_code"),
        numeric_text(F.col("_date"), lenient, number_text(F.col("msg_value"), "$.payload.SALES_DATE")).alias("_date_text"),
        numeric_text(F.col("_amount"), lenient, number_text(F.col("msg_value"), f"$.payload.{amount_field}")).alias("_amount_text"),
    )
    d = d.select(
        *BASE, "_doc", "_payload", "_date", "_amount", "store_code", "_date_text", "_amount_text",
        truncate_to_long(F.col("_date_text")).alias("event_ms"),
        to_amount(F.col("_amount_text")).alias("amount"),
    )
    missing = (
        F.when(kind(F.col("_payload")) != "object", F.lit("payload_not_object"))
        .when(F.col("_date").isNull(), F.lit("missing_SALES_DATE"))
        .otherwise(F.lit(f"missing_{amount_field}"))
    )
    reason = (
        _envelope_reason()
        .when(F.col("_date").isNull() | F.col("_amount").isNull(), missing)
        .when(F.col("_date_text").isNull(), F.lit("bad_SALES_DATE"))
        .when(F.col("event_ms").isNull() | ~in_event_range(F.col("event_ms")), F.lit("SALES_DATE_out_of_range"))
        .when(F.col("_amount_text").isNull(), F.lit(f"bad_{amount_field}"))
        .when(F.col("amount").isNull(), F.lit(f"{amount_field}_out_of_range"))
    )
    return d.select(*BASE, "event_ms", "amount", "store_code", reason.alias(REASON))


def parse_us_sales(df: DataFrame, lenient: bool = False) -> DataFrame:
    """US sales feed: amounts in USD from ORDER_VALUE."""
    p = parse_sales(df, "ORDER_VALUE", lenient)
    return p.select(*BASE, "event_ms", "amount", p["amount"].cast("decimal(28,10)").alias("amount_usd"), "store_code", REASON)


def parse_eu_sales(df: DataFrame, rate: str = EUR_TO_USD, lenient: bool = False) -> DataFrame:
    """EU sales feed: amounts in EUR from ORDER_AMOUNT, converted to USD at ``rate``."""
    p = parse_sales(df, "ORDER_AMOUNT", lenient)
    return p.select(*BASE, "event_ms", "amount", times_rate(p["amount"], rate).alias("amount_usd"), "store_code", REASON)


def parse_clicks(df: DataFrame, lenient: bool = False) -> DataFrame:
    """Click records: ``event_ms`` from ``timestamp`` and ``category`` from ``eventCategory``.

    The payload is a string holding a strict JSON object, or that object
    itself.  ``timestamp`` is a number or numeric string, truncated toward
    zero; ``eventCategory`` is a JSON string kept exactly (in lenient mode a
    JSON null reads as the text ``null``).
    """
    d = _document(df)
    # Parsing reads the text several times, so it is decoded in a projection of its own.
    d = d.select(*BASE, "_doc", "_payload", as_text(F.col("_payload")).alias("_text"))
    d = d.select(*BASE, "_doc", "_payload", "_text", parse_object(F.col("_text")).alias("_inner"))
    d = d.select(
        *BASE, "_doc", "_payload", "_text", "_inner",
        member(F.col("_inner"), "$.timestamp").alias("_ts"),
        member(F.col("_inner"), "$.eventCategory").alias("_cat"),
    )
    written = F.when(kind(F.col("_payload")) == "string", number_text(F.col("_text"), "$.timestamp")).otherwise(
        number_text(F.col("msg_value"), "$.payload.timestamp")
    )
    d = d.select(
        *BASE, "_doc", "_payload", "_inner", "_ts", "_cat",
        numeric_text(F.col("_ts"), exact=written).alias("_ts_text"),
        json_type(F.col("_cat")).alias("_cat_type"),
    )
    category = F.when(F.col("_cat_type") == "STRING", as_text(F.col("_cat")))
    if lenient:
        category = category.when(F.col("_cat_type") == "VOID", F.lit("null"))
    d = d.select(
        *BASE, "_doc", "_payload", "_inner", "_ts", "_cat", "_ts_text",
        truncate_to_long(F.col("_ts_text")).alias("event_ms"),
        category.alias("category"),
    )
    not_inner = F.when(kind(F.col("_payload")).isin("string", "object"), F.lit("bad_inner_json")).otherwise(
        F.lit("payload_not_string_or_object")
    )
    reason = (
        _envelope_reason()
        .when(F.col("_inner").isNull(), not_inner)
        .when(F.col("_ts").isNull(), F.lit("missing_timestamp"))
        .when(F.col("_cat").isNull(), F.lit("missing_eventCategory"))
        .when(F.col("_ts_text").isNull(), F.lit("bad_timestamp"))
        .when(F.col("event_ms").isNull() | ~in_event_range(F.col("event_ms")), F.lit("timestamp_out_of_range"))
        .when(F.col("category").isNull(), F.lit("bad_eventCategory"))
    )
    return d.select(*BASE, "event_ms", "category", reason.alias(REASON))


def parse_tweets(df: DataFrame, words: Sequence[str] = POSITIVE_WORDS) -> DataFrame:
    """Tweet records: the payload string is a time prefix, one separator, then text.

    The first 13 characters (code points) are an optional sign and ASCII
    digits giving epoch milliseconds; the 14th is dropped whatever it is; the
    rest is the text, kept exactly.  ``is_positive`` tells whether the text
    holds any of ``words`` as a case-sensitive substring.
    """
    d = _document(df)
    d = d.select(
        *BASE, "_doc", "_payload",
        json_type(F.col("_payload")).alias("_ptype"),
        as_text(F.col("_payload")).alias("_p"),
    )
    prefix = F.substring(F.col("_p"), 1, TWEET_PREFIX_LENGTH)
    d = d.select(
        *BASE, "_doc", "_payload", "_ptype",
        prefix.alias("_prefix"),
        F.when(prefix.rlike(TWEET_PREFIX), prefix.try_cast("bigint")).alias("event_ms"),
        F.substr(F.col("_p"), F.lit(TWEET_PREFIX_LENGTH + 2)).alias("text"),
    )
    reason = (
        _envelope_reason()
        .when(F.col("_ptype") != "STRING", F.lit("payload_not_string"))
        .when(F.col("event_ms").isNull(), F.lit("bad_time_prefix"))
        .when(~in_event_range(F.col("event_ms")), F.lit("time_prefix_out_of_range"))
    )
    return d.select(
        *BASE, "event_ms", "text",
        F.when(reason.isNull(), contains_any(F.col("text"), words)).alias("is_positive"),
        reason.alias(REASON),
    )


def with_report_date(df: DataFrame, tz: str = "UTC", ms_col: str = "event_ms") -> DataFrame:
    """Adds ``report_date``, the wall-clock event hour in zone ``tz``."""
    return df.withColumn("report_date", hour_label(F.col(ms_col), tz))


def sales_records(parsed: DataFrame) -> DataFrame:
    """Valid sales rows: position, event time, amount, USD amount and hour."""
    v = keep_valid(parsed, ["kafka_partition", "kafka_offset", "event_ms", "amount", "amount_usd"])
    return with_report_date(v)


def click_records(parsed: DataFrame) -> DataFrame:
    """Valid clicks: position, event time, exact category and hour."""
    v = keep_valid(parsed, ["kafka_partition", "kafka_offset", "event_ms", "category"])
    return with_report_date(v)


def landing_page_clicks(parsed: DataFrame, category: str = "firstPage") -> DataFrame:
    """Valid clicks whose category is exactly ``category`` (case-sensitive, untrimmed)."""
    v = keep_valid(parsed, ["kafka_partition", "kafka_offset", "event_ms", "category"])
    return with_report_date(v.where(F.col("category") == category)).drop("category")


def tweet_records(parsed: DataFrame) -> DataFrame:
    """Valid tweets: position, event time, text, sentiment and hour."""
    v = keep_valid(parsed, ["kafka_partition", "kafka_offset", "event_ms", "text", "is_positive"])
    return with_report_date(v)


def tag_keywords(tweets: DataFrame, words: Sequence[str] = POSITIVE_WORDS) -> DataFrame:
    """Adds ``has_<word>`` per keyword and ``is_positive`` (any of them) from ``text``."""
    out = tweets
    for w in words:
        out = out.withColumn(f"has_{w}", contains_word(F.col("text"), w))
    return out.withColumn("is_positive", contains_any(F.col("text"), words))


def envelope_payloads(df: DataFrame) -> DataFrame:
    """The ``payload`` member of every JSON envelope, as text, with its JSON kind.

    Strings give their decoded content; objects, numbers, booleans and arrays
    their JSON text; a JSON null gives NULL.  Null, non-JSON and payload-less
    values give no row.
    """
    d = _document(df)
    d = d.select("topic", "kafka_partition", "kafka_offset", "_payload", kind(F.col("_payload")).alias("_kind"))
    payload_kind = (
        F.when(F.col("_kind").isin("string", "object", "null"), F.col("_kind")).otherwise(F.lit("other"))
    )
    payload = F.when(F.col("_kind") != "null", as_text(F.col("_payload")))
    return d.select(
        F.inline(
            F.when(
                F.col("_payload").isNotNull(),
                F.array(
                    F.struct(
                        F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset"),
                        payload_kind.alias("payload_kind"), payload.alias("payload"),
                    )
                ),
            )
        )
    )
