"""Reading rejected records whose producer wrote member names in another letter case."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.json import accept_repeated_names, as_text, kind, member, parse_object
from feedtally.operators.records import BASE, REASON
from feedtally.sources.feeds import EU_SALES, TWEETS, US_SALES, WEB_CLICKS

# The payload members that each job's parser looks for.
MEMBERS = {
    US_SALES.job: ("SALES_DATE", "ORDER_VALUE"),
    EU_SALES.job: ("SALES_DATE", "ORDER_AMOUNT"),
    WEB_CLICKS.job: ("timestamp", "eventCategory"),
    TWEETS.job: (),
}


def _any_case(name: str) -> str:
    """A pattern of ``name`` as a member name in JSON text: letters of either case, plain or as ``\\u`` escapes."""
    def letter(c: str) -> str:
        codes = "|".join(f"{ord(x):04x}" for x in sorted({c.lower(), c.upper()}))
        return rf"(?:{c}|\\u(?:{codes}))"

    return '(?i)"' + "".join(letter(c) for c in name) + r'"(?=[ \t\n\r]*:)'


def exact_names(text: Column, names: Sequence[str]) -> Column:
    """JSON ``text`` with each member that is called like one of ``names`` in any ASCII letter case renamed to it.

    A quoted text before a colon is always a member name, as quotes inside strings are escaped.
    """
    for name in names:
        text = F.regexp_replace(text, F.lit(_any_case(name)), F.lit(f'"{name}"'))
    return text


def _members(text: Column) -> Column:
    """The members of a JSON object text as a map that, other than a VARIANT, keeps repeated names."""
    return F.from_json(text, "map<string, string>")


def _each_once(members: Column, names: Sequence[str]) -> Column:
    """Whether none of ``names`` comes twice."""
    once = F.lit(True)
    for name in names:
        once = once & (F.size(F.filter(F.map_keys(members), lambda k: k == name)) < 2)
    return F.coalesce(once, F.lit(False))


def read_again(rejected: DataFrame, job: str, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rejected`` records of ``job`` parsed by ``parse``, with the member names it looks for in any letter case.

    Returns what ``parse`` does, with the untouched row as ``record``. A
    record stays rejected if an object has several members that match one
    name, as nobody can tell which is meant. Values keep their letter case.
    """
    names = ("payload", *MEMBERS[job])
    d = accept_repeated_names(rejected).select(*BASE, F.struct(*rejected.columns).alias("record"))
    d = d.withColumn("msg_value", exact_names(F.col("msg_value"), names))
    d = d.withColumn("_payload", member(parse_object(F.col("msg_value")), "$.payload"))
    # A payload that is itself JSON text has its names corrected once it is unescaped, and is then put back.
    inner = F.when(kind(F.col("_payload")) == "string", exact_names(as_text(F.col("_payload")), MEMBERS[job]))
    d = d.withColumn("_inner", inner if MEMBERS[job] else F.lit(None).cast("string"))
    members = _members(F.col("msg_value"))
    clear = _each_once(members, ["payload"])
    if MEMBERS[job]:
        first = F.get(F.filter(F.map_entries(members), lambda e: e["key"] == "payload"), F.lit(0))
        payload = F.coalesce(F.col("_inner"), first["value"])
        clear = clear & _each_once(_members(payload), MEMBERS[job])
    text = F.when(F.col("_inner").isNotNull(), F.to_json(F.struct(F.col("_inner").alias("payload")))).otherwise(F.col("msg_value"))
    # The parser hands the key on untouched, so it can carry the whole record and what was found out about it.
    carried = F.struct("record", clear.alias("clear"))
    parsed = parse(d.withColumns({"msg_key": carried, "msg_value": text}))
    reason = F.when(~F.col("msg_key.clear"), F.coalesce(F.col(REASON), F.lit("ambiguous_names"))).otherwise(F.col(REASON))
    return parsed.withColumn(REASON, reason).withColumn("record", F.col("msg_key.record")).drop("msg_key")
