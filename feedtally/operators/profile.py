"""Which members the payloads of a topic carry, of which type and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.json import accept_repeated_names, as_text, kind, member, parse_object


def payload_fields(feed: DataFrame) -> DataFrame:
    """Per topic, member name and JSON type: records, first and last arrival.

    The payload is an object, or a string that holds one; other records add
    nothing. Members need not be known before: the object becomes a map, and
    all its entries are counted where they are read, in one pass.
    """
    doc = accept_repeated_names(feed).select("topic", "kafka_ts", member(parse_object(F.col("msg_value")), "$.payload").alias("_payload"))
    payload = F.when(kind(F.col("_payload")) == "object", F.col("_payload")).when(
        kind(F.col("_payload")) == "string", parse_object(as_text(F.col("_payload")))
    )
    members = doc.select("topic", "kafka_ts", payload.alias("_object")).select(
        "topic", "kafka_ts", F.explode(F.try_variant_get("_object", "$", "map<string, variant>")).alias("field", "_value")
    )
    # A JSON null arrives as a missing value.
    return members.groupBy("topic", "field", F.coalesce(kind(F.col("_value")), F.lit("null")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("kafka_ts").alias("first_arrival"), F.max("kafka_ts").alias("last_arrival")
    )
