"""The history of the stores' master data, from the change records of their topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.json import accept_repeated_names, as_text, json_type, member, parse_object

STORE_KEY = r"\A[0-9]+\z"
# Changes of a store within this time are compared with one another first.
BLOCK_MS = 3_600_000


def _text_member(doc: Column, path: str) -> Column:
    value = member(doc, path)
    return F.when(json_type(value) == "STRING", as_text(value))


def store_changes(feed: DataFrame) -> DataFrame:
    """What each record says about a store: ``store_id``, its position and ``state``.

    A record sets a store if its payload is an object with a whole number
    ``STORE_ID``; the state holds ``store_name`` and ``address``, null unless
    they are strings. A record without a value deletes the store that its key
    names: the state is ``deleted``. Other records give no row.
    """
    doc = accept_repeated_names(feed).withColumn("_doc", parse_object(F.col("msg_value")))
    number = member(F.col("_doc"), "$.payload.STORE_ID")
    deleted = F.when(F.col("msg_value").isNull() & F.col("msg_key").rlike(STORE_KEY), F.col("msg_key").try_cast("long"))
    read = doc.select(
        "kafka_ts", "kafka_partition", "kafka_offset",
        F.when(json_type(number) == "BIGINT", F.try_variant_get(number, "$", "long")).otherwise(deleted).alias("store_id"),
        F.struct(
            F.col("msg_value").isNull().alias("deleted"), _text_member(F.col("_doc"), "$.payload.STORE_NAME").alias("store_name"),
            _text_member(F.col("_doc"), "$.payload.ADDRESS").alias("address"),
        ).alias("state"),
    )
    # A generator keeps the rows, as a filter would parse the records once more.
    return read.select(F.inline(F.when(F.col("store_id").isNotNull(), F.array(F.struct(*read.columns)))))


def _where_changed(states: DataFrame, *keys: str) -> DataFrame:
    """Each key's first row, and those whose state differs from the one before."""
    in_order = Window.partitionBy("store_id", *keys).orderBy("kafka_ts")
    before = F.lag(F.struct("state")).over(in_order)
    return states.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct("state"))).drop("_before")


def change_history(changes: DataFrame) -> DataFrame:
    """The versions of each store and the time in which each was valid (``valid_to`` is null for the current one).

    Of a store's changes at one time, the last by partition and offset counts. A
    version begins when a store appears, comes back or changes, and ends with
    the next one or with a deletion. Repeated and unchanged records are
    dropped hour by hour before a store's whole history is put in order, so a
    store that is written over and over doesn't fill one task.
    """
    last = changes.groupBy("store_id", "kafka_ts").agg(F.max_by("state", F.struct("kafka_partition", "kafka_offset")).alias("state"))
    hourly = last.withColumn("_block", F.floor(F.unix_millis("kafka_ts") / BLOCK_MS))
    versions = _where_changed(_where_changed(hourly, "_block"))
    ends = F.lead("kafka_ts").over(Window.partitionBy("store_id").orderBy("kafka_ts"))
    return versions.withColumn("valid_to", ends).where(~F.col("state.deleted")).select(
        "store_id", "state.store_name", "state.address", F.col("kafka_ts").alias("valid_from"), "valid_to"
    )
