"""Recovering rejected records with misspelt member names, against a plain version."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

import brute
import pytest
from brute import model
from compare import assert_same

from feedtally.operators.recovery import MEMBERS
from feedtally.plans import parsed, stream_queries
from feedtally.operators.records import keep_rejected
from feedtally.sources import feeds
from feedtally.sources.feeds import FEED_SCHEMA
from feedtally.sources.summary import SUMMARY_SCHEMA, read_summary
from feedtally.sources.summary_table import SummaryTable
from feedtally.streaming.review import recover_rejected, still_rejected
from feedtally.streaming.summary_jobs import PARSERS, QUARANTINED, BatchFolderSink, read_quarantine

MS = 1_709_254_800_000
HOUR = "2024-03-01 01:00:00"


class Ambiguous(ValueError):
    pass


def renamed(text: str | None, names) -> str | None:
    """The object with its own members renamed; None if it is no object, and an error if two match one name."""
    def pairs(found):
        return found

    try:
        top = json.loads(text, object_pairs_hook=lambda p: ("object", p), parse_float=Decimal, parse_int=Decimal)
    except (ValueError, TypeError):
        return None
    if not (isinstance(top, tuple) and top[0] == "object"):
        return None
    lower = {n.lower(): n for n in names}
    ascii_lower = lambda k: "".join(c.lower() if c.isascii() else c for c in k)
    out = {}
    for key, value in top[1]:
        name = lower.get(ascii_lower(key), key)
        if name in names and name in out:
            raise Ambiguous
        out[name] = value
    return out


def plain(value):
    if isinstance(value, tuple):
        return {k: plain(v) for k, v in value[1]}
    return [plain(v) for v in value] if isinstance(value, list) else value


def as_json(value) -> str:
    """JSON text; numbers keep their digits."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{as_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(as_json, value)) + "]"
    return str(value) if isinstance(value, Decimal) else json.dumps(value)


def recovered(job: str, text: str | None):
    """The contribution of a rejected record read with member names in any letter case, and whether it is valid."""
    try:
        doc = renamed(text, ["payload"])
        if doc is None or "payload" not in doc or model.load_object(text) is None:
            return None, False
        payload = doc["payload"]
        if isinstance(payload, tuple):
            payload = {k: plain(v) for k, v in renamed(as_json(plain(payload)) if len({k for k, _ in payload[1]}) == len(payload[1]) else text_of(payload), MEMBERS[job]).items()}
        elif isinstance(payload, str) and job == feeds.WEB_CLICKS.job:
            inner = renamed(payload, MEMBERS[job]) if model.load_object(payload) is not None else None
            payload = {k: plain(v) for k, v in inner.items()} if inner is not None else payload
    except Ambiguous:
        return None, False
    exact = as_json({"payload": payload})
    valid = {
        feeds.US_SALES.job: lambda: model.sale(exact, "ORDER_VALUE"), feeds.EU_SALES.job: lambda: model.sale(exact, "ORDER_AMOUNT"),
        feeds.WEB_CLICKS.job: lambda: model.click(exact), feeds.TWEETS.job: lambda: model.tweet(exact),
    }[job]() is not None
    return brute.contribution(job, exact), valid


def text_of(payload) -> str:
    """JSON text of an object that repeats names."""
    return "{" + ",".join(f"{json.dumps(k)}:{as_json(plain(v))}" for k, v in payload[1]) + "}"


def test_malformed_record_recovery(spark, any_dir):
    expected = defaultdict(lambda: (0, 0, 0, 0), {r[0]: tuple(r[1:]) for r in read_summary(spark, any_dir).collect()})
    recovered_rows = 0
    for job, feed in parsed.all_parsed(spark, any_dir).items():
        for r in keep_rejected(feed, ["msg_value"]).collect():
            found, valid = recovered(job, r.msg_value)
            recovered_rows += valid
            if found:
                brute.add(expected, model.hour_label(found[0]), found[1])
    assert recovered_rows
    found = stream_queries.malformed_record_recovery(spark, any_dir)
    assert found.schema == SUMMARY_SCHEMA
    assert_same(found.collect(), brute.as_rows(expected))


# Made-up records: what each adds to its measure, or None if it stays in quarantine.
SALES = {
    '{"Payload":{"sales_date":%d,"order_value":"2.5"}}' % MS: Decimal("2.5"),
    '{"payload":{"SALES_DATE":%d,"Order_Value" : 1e1}}' % MS: 10,
    '{"\\u0050AYLOAD":{"SALES_DATE":%d,"\\u006frder_value":4,"x":1,"x":2}}' % MS: 4,
    '{"payload":{"SALES_DATE":%d,"order_value":1,"Order_Value":1}}' % MS: None,
    '{"payload":{"SALES_DATE":%d,"order_value":1,"order_value":1}}' % MS: None,
    '{"PAYLOAD":{"SALES_DATE":%d,"ORDER_VALUE":1},"payLoad":7}' % MS: None,
    '{"payload":{"ſALES_DATE":%d,"ORDER_VALUE":1}}' % MS: None,
    '{"payload":{"SALES_DATE":%d,"order_amount":1}}' % MS: None,
    '{"payload":{"sales_date":"soon","order_value":1}}': None,
    '{"note":"\\"order_value\\":1","payload":{"SALES_DATE":%d}}' % MS: None,
    "{'payload':1}": None,
}
CLICKS = {
    json.dumps({"payload": json.dumps({"TimeStamp": MS, "eventcategory": "firstPage"})}): 1,
    json.dumps({"PAYLOAD": {"timestamp": MS, "EVENTCATEGORY": "firstPage"}}): 1,
    json.dumps({"payload": json.dumps({"TimeStamp": MS, "eventCategory": "FirstPage"})}): 0,
    json.dumps({"payload": json.dumps({"Timestamp": MS, "TimeStamp": MS, "eventCategory": "firstPage"})}): None,
    json.dumps({"payload": '{"Timestamp":1,"eventCategory":"firstPage"},"x":{}'}): None,
}


@pytest.fixture
def quarantine(spark, tmp_path):
    """Writes made-up texts as a batch of rejected records of a job, and reads all batches back."""
    def write(job: str, texts, batch_id: int):
        rows = [(i, 0, None, "t", None, text) for i, text in enumerate(texts)]
        rejected = keep_rejected(PARSERS[job](spark.createDataFrame(rows, FEED_SCHEMA)), QUARANTINED)
        assert rejected.count() == len(rows)
        BatchFolderSink(f"{tmp_path}/quarantine", job)(rejected, batch_id)
        return read_quarantine(spark, f"{tmp_path}/quarantine")

    return write


def total(table, measure):
    return {r.report_date: r[measure] for r in table.read().collect() if r[measure]}


def test_each_record_is_recovered_once_and_the_others_stay(spark, tmp_path, quarantine):
    table = SummaryTable(spark, f"{tmp_path}/summary")
    stay = lambda records: {text for text, adds in records.items() if adds is None}
    rejected = quarantine(feeds.US_SALES.job, SALES, 0)
    for _ in range(2):
        recover_rejected(table, rejected)
        assert total(table, "sales") == {HOUR: Decimal("16.5")}
        left = still_rejected(table, rejected)
        assert {r.msg_value for r in left.collect()} == stay(SALES) and left.count() == len(stay(SALES))
    before = {r.msg_value: r for r in rejected.collect()}
    assert all(before[r.msg_value] == r for r in left.select(*rejected.columns).collect())

    # A later batch, with the first one delivered again.
    quarantine(feeds.US_SALES.job, SALES, 0)
    rejected = quarantine(feeds.WEB_CLICKS.job, CLICKS, 3)
    assert still_rejected(table, rejected).count() == len(stay(SALES)) + len(CLICKS)
    recover_rejected(table, rejected)
    assert total(table, "sales") == {HOUR: Decimal("16.5")} and total(table, "web_hits") == {HOUR: 2}
    assert {r.msg_value for r in still_rejected(table, rejected).collect()} == stay(SALES) | stay(CLICKS)


def test_a_failed_review_changes_neither_summary_nor_quarantine(spark, tmp_path, quarantine, monkeypatch):
    table = SummaryTable(spark, f"{tmp_path}/summary")
    rejected = quarantine(feeds.US_SALES.job, SALES, 0)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr("feedtally.sources.storage.move_to_new", fail)
        with pytest.raises(OSError):
            recover_rejected(table, rejected)
    assert table.read().collect() == [] and still_rejected(table, rejected).count() == len(SALES)
    recover_rejected(table, rejected)
    assert total(table, "sales") == {HOUR: Decimal("16.5")}
