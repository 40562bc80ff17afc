"""The Spark record parsers against the plain-Python model of the record rules."""

from __future__ import annotations

import datetime
import re
from decimal import Decimal

import pytest
import record_model as model
from compare import assert_same

from feedtally.operators import records
from feedtally.plans import record_queries, stream_queries
from feedtally.sources import feeds
from feedtally.sources.feeds import FEED_SCHEMA, read_feed


def _values(spark, root, feed):
    return read_feed(spark, root, feed).select("kafka_partition", "kafka_offset", "msg_value").collect()


def _expected_sales(rows, field, rate=Decimal(1)):
    out = []
    for r in rows:
        s = model.sale(r.msg_value, field)
        if s is not None:
            out.append((r.kafka_partition, r.kafka_offset, s[0], s[1], s[1] * rate, model.hour_label(s[0])))
    return out


def test_us_sales_records(spark, any_dir):
    rows = _values(spark, any_dir, feeds.US_SALES)
    expected = [(p, o, ms, a, h) for p, o, ms, a, _, h in _expected_sales(rows, "ORDER_VALUE")]
    assert_same(record_queries.us_sales_records(spark, any_dir).collect(), expected)


def test_eu_sales_records(spark, any_dir):
    rows = _values(spark, any_dir, feeds.EU_SALES)
    expected = _expected_sales(rows, "ORDER_AMOUNT", Decimal("1.5"))
    assert_same(record_queries.eu_sales_records(spark, any_dir).collect(), expected)


def test_click_records(spark, any_dir):
    expected = []
    for r in _values(spark, any_dir, feeds.WEB_CLICKS):
        c = model.click(r.msg_value)
        if c is not None:
            expected.append((r.kafka_partition, r.kafka_offset, c[0], c[1], model.hour_label(c[0])))
    assert_same(record_queries.click_records(spark, any_dir).collect(), expected)


def test_tweet_records(spark, any_dir):
    expected = []
    for r in _values(spark, any_dir, feeds.TWEETS):
        t = model.tweet(r.msg_value)
        if t is not None:
            positive = "cool" in t[1] or "great" in t[1]
            expected.append((r.kafka_partition, r.kafka_offset, t[0], t[1], positive, model.hour_label(t[0])))
    assert_same(record_queries.tweet_records(spark, any_dir).collect(), expected)


def test_lenient_sales(spark, any_dir):
    expected = []
    for feed, field, rate in ((feeds.US_SALES, "ORDER_VALUE", Decimal(1)), (feeds.EU_SALES, "ORDER_AMOUNT", Decimal("1.5"))):
        for r in _values(spark, any_dir, feed):
            s = model.sale(r.msg_value, field, lenient=True)
            if s is not None:
                expected.append((feed.topic, r.kafka_partition, r.kafka_offset, s[0], s[1] * rate, model.hour_label(s[0])))
    assert_same(record_queries.sales_records_lenient(spark, any_dir).collect(), expected)


def test_valid_and_rejected_cover_every_row(spark, any_dir):
    """Each parser keeps every input row: valid plus rejected equals received."""
    counts = {r.topic: r for r in record_queries.reject_counts_by_feed(spark, any_dir).collect()}
    for feed in feeds.SUMMARY_FEEDS:
        total = read_feed(spark, any_dir, feed).count()
        c = counts[feed.topic]
        assert c.total_rows == total
        assert c.valid_rows + c.rejected_rows == total


def test_quarantine_holds_exactly_the_rejected_rows(spark, any_dir):
    q = stream_queries.malformed_record_quarantine(spark, any_dir)
    assert q.where("reason IS NULL").count() == 0
    counts = record_queries.reject_counts_by_feed(spark, any_dir).collect()
    assert q.count() == sum(c.rejected_rows for c in counts)


# Made-up records covering the edge cases the rules name; none is real data.
SALE_VALUES = [
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":12.5}}',
    '{"payload":{"SALES_DATE":1709251200000.9,"ORDER_VALUE":1}}',
    '{"payload":{"SALES_DATE":1.7092512E12,"ORDER_VALUE":"3.25"}}',
    '{"payload":{"SALES_DATE":"1709251200000","ORDER_VALUE":2}}',
    '{"payload":{"SALES_DATE":-5,"ORDER_VALUE":2}}',
    '{"payload":{"SALES_DATE":9223372036854775807,"ORDER_VALUE":2}}',
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":1.00005}}',
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":-1.00004}}',
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":99999999999999.9999}}',
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":100000000000000}}',
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":"NaN"}}',
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":true}}',
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":null}}',
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_AMOUNT":4}}',
    '{"payload":{"sales_date":1709251200000,"order_value":4}}',
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":"abc"}}',
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":1e3}}',
    '{"payload":null}',
    '{"schema":{}}',
    "{'payload':{'SALES_DATE':1709251200000,'ORDER_VALUE':1}}",
    '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":1',
    '[1,2]',
    "",
    None,
    '  {"payload" : {"ORDER_VALUE" : 7 , "SALES_DATE" : 1709254799999 , "X" : [1,{"a":2}]}}  ',
]

CLICK_VALUES = [
    '{"payload":"{\\"timestamp\\":1709251200000,\\"eventCategory\\":\\"firstPage\\"}"}',
    '{"payload":{"timestamp":1709251200000,"eventCategory":"firstPage"}}',
    '{"payload":"{\\"timestamp\\":1709251200000,\\"eventCategory\\":\\" firstPage\\"}"}',
    '{"payload":"{\\"timestamp\\":1709251200000,\\"eventCategory\\":null}"}',
    '{"payload":"{\\"eventCategory\\":\\"firstPage\\"}"}',
    '{"payload":"not json"}',
    '{"payload":"{\\"page\\":\\"/a\\",\\"eventCategory\\":\\"nextPage\\",\\"timestamp\\":1709251200001}"}',
    '{"payload":5}',
    None,
]

TWEET_VALUES = [
    '{"payload":"1709251200000 so cool"}',
    '{"payload":"1709251200000|great"}',
    '{"payload":"1709251200000"}',
    '{"payload":"1709251200000x"}',
    '{"payload":"170925120000 short prefix"}',
    '{"payload":"-170925120000 negative"}',
    '{"payload":"12345"}',
    '{"payload":"no prefix at all"}',
    '{"payload":{"text":"object"}}',
    '{"payload":"1709251200000\\nCool and uncool"}',
    '{"payload":"1709251200000 \\u00e9t\\u00e9 \\ud83d\\ude00 great  "}',
    None,
]


def _frame(spark, topic, values):
    t0 = datetime.datetime(2024, 3, 1)
    data = [(i, 0, t0 + datetime.timedelta(seconds=i), topic, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, FEED_SCHEMA)


@pytest.mark.parametrize("lenient", [False, True])
def test_sales_edge_cases(spark, lenient):
    parsed = records.parse_us_sales(_frame(spark, feeds.US_SALES.topic, SALE_VALUES), lenient=lenient)
    got = records.keep_valid(parsed, ["kafka_offset", "event_ms", "amount"]).collect()
    expected = []
    for i, v in enumerate(SALE_VALUES):
        s = model.sale(v, "ORDER_VALUE", lenient=lenient)
        if s is not None:
            expected.append((i, s[0], s[1]))
    assert_same(got, expected)
    assert parsed.count() == len(SALE_VALUES)


@pytest.mark.parametrize("lenient", [False, True])
def test_click_edge_cases(spark, lenient):
    parsed = records.parse_clicks(_frame(spark, feeds.WEB_CLICKS.topic, CLICK_VALUES), lenient=lenient)
    got = records.keep_valid(parsed, ["kafka_offset", "event_ms", "category"]).collect()
    expected = []
    for i, v in enumerate(CLICK_VALUES):
        c = model.click(v, lenient=lenient)
        if c is not None:
            expected.append((i, c[0], c[1]))
    assert_same(got, expected)


def test_texts_in_click_payloads_are_decoded_once(spark, small_dir):
    plan = records.parse_clicks(read_feed(spark, small_dir, feeds.WEB_CLICKS))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"variant_get\(_payload#\d+, \$, StringType", plan)) == 1
    # Made-up clicks: repeated, and payloads that are null, empty, blank or more than one object.
    good = CLICK_VALUES[0]
    values = [good, good, '{"payload":null}', '{"payload":""}', '{"payload":" "}', '{"payload":"{}{}"}', '{"payload":{}}', "{}", "", None]
    parsed = records.parse_clicks(_frame(spark, feeds.WEB_CLICKS.topic, values)).orderBy("kafka_offset").collect()
    assert [r.msg_value for r in parsed] == values
    assert [r.reject_reason for r in parsed] == [
        None, None, "payload_not_string_or_object", "bad_inner_json", "bad_inner_json", "bad_inner_json",
        "missing_timestamp", "no_payload", "not_json_object", "null_value",
    ]


def test_tweet_edge_cases(spark):
    parsed = records.parse_tweets(_frame(spark, feeds.TWEETS.topic, TWEET_VALUES))
    got = records.keep_valid(parsed, ["kafka_offset", "event_ms", "text", "is_positive"]).collect()
    expected = []
    for i, v in enumerate(TWEET_VALUES):
        t = model.tweet(v)
        if t is not None:
            expected.append((i, t[0], t[1], "cool" in t[1] or "great" in t[1]))
    assert_same(got, expected)


def test_quarantine_rows_are_the_rejected_records(spark, any_dir):
    """Exactly the records the rules reject are set aside, unchanged, each with a reason."""
    expected = []
    checks = {
        feeds.US_SALES: lambda v: model.sale(v, "ORDER_VALUE"),
        feeds.EU_SALES: lambda v: model.sale(v, "ORDER_AMOUNT"),
        feeds.WEB_CLICKS: model.click,
        feeds.TWEETS: model.tweet,
    }
    for feed, parse in checks.items():
        for r in read_feed(spark, any_dir, feed).collect():
            if parse(r.msg_value) is None:
                expected.append((r.topic, r.kafka_partition, r.kafka_offset, r.kafka_ts, r.msg_value))
    q = stream_queries.malformed_record_quarantine(spark, any_dir)
    assert q.where("reason IS NULL OR reason = ''").count() == 0
    got = q.select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_value").collect()
    assert_same(got, expected)
