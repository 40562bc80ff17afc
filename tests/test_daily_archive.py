"""The daily archive: merged files, erased people, late and repeated batches, failures."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest
from compare import assert_same

from feedtally.operators.records import BASE
from feedtally.plans import stream_queries
from feedtally.sources import feeds
from feedtally.sources.feeds import FEED_SCHEMA, read_feed
from feedtally.streaming.daily_archive import DailyArchive


def after_erasure(rows) -> list[tuple]:
    until = {}
    for r in rows:
        if r.msg_key is not None and r.msg_value is None:
            key = r.topic, r.msg_key
            until[key] = max(until.get(key, r.kafka_ts), r.kafka_ts)
    return [tuple(r) for r in rows if r.msg_key is None or (r.topic, r.msg_key) not in until or r.kafka_ts > until[r.topic, r.msg_key]]


def test_archive_compaction(spark, any_dir):
    days = Counter(r.kafka_ts.date() for r in read_feed(spark, any_dir, feeds.STORES).collect())
    found = stream_queries.archive_compaction(spark, any_dir).select("arrival_date", "records", "files")
    assert_same(found.collect(), [(day, n, 1) for day, n in days.items()])


def test_personal_record_erasure(spark, any_dir):
    rows = [r for f in (feeds.WEB_CLICKS, feeds.TWEETS) for r in read_feed(spark, any_dir, f).select(*BASE).collect()]
    expected = after_erasure(rows)
    assert len(expected) < len(rows)
    found = stream_queries.personal_record_erasure(spark, any_dir)
    assert found.columns == BASE
    assert_same(found.collect(), expected)


def records(spark, *rows):
    """Made-up records of (topic, day, hour, key, value)."""
    return spark.createDataFrame(
        [(i, 0, datetime.datetime(2024, 3, day, hour), topic, key, value) for i, (topic, day, hour, key, value) in enumerate(rows)], FEED_SCHEMA
    ).select(*BASE)


def all_text(folder) -> bytes:
    return b"".join(open(os.path.join(at, f), "rb").read() for at, _, files in os.walk(folder) for f in files)


def test_merging_keeps_every_record_once_and_later_batches(spark, tmp_path):
    archive = DailyArchive(spark, f"{tmp_path}/archive")
    assert archive.read().collect() == [] and archive.days().collect() == [] and archive.compact() == 0
    first = records(spark, ("t", 1, 0, "a", "x"), ("t", 1, 23, None, None), ("t", 2, 5, "", " y\r\n"), ("t", 2, 5, "", " y\r\n"))
    second = records(spark, ("t", 2, 6, "b", ""), ("t", 3, 0, "b", "z"))
    archive.save(first.repartition(4), 0)
    archive.save(second, 1)
    before = archive.read()
    rows = first.collect() + second.collect()
    assert_same(before.collect(), rows)
    assert archive.compact() == 1 and archive.compact() == 1
    # Old files stay until they are removed, for those who still read them.
    assert_same(before.collect(), rows)
    assert_same(archive.read().collect(), rows)
    assert archive.remove_replaced() == [] and archive.replaced() == []
    archive.save(second, 1)
    assert_same(archive.read().collect(), rows)
    assert {(r.arrival_date.day, r.records, r.files) for r in archive.days().collect()} == {(1, 2, 1), (2, 3, 1), (3, 1, 1)}

    # A new process goes on with the archive, and leaves the files of the old one to its owner.
    again = DailyArchive(spark, f"{tmp_path}/archive")
    again.save(second, 2)
    assert_same(again.read().collect(), rows + second.collect())
    again.compact()
    assert len(again.remove_replaced()) == 2
    assert_same(again.read().collect(), rows + second.collect())
    assert {r.files for r in again.days().collect()} == {1}


def test_erased_people_stay_erased(spark, tmp_path):
    archive = DailyArchive(spark, f"{tmp_path}/archive")
    first = records(
        spark, ("t", 1, 0, "ann", "secret-one"), ("t", 2, 0, "ann", None), ("t", 3, 0, "ann", "back"), ("u", 1, 0, "ann", "elsewhere"),
        ("t", 1, 0, None, None), ("t", 1, 0, "", "secret-two"), ("t", 2, 1, "", None), ("t", 1, 0, "Ann", "other"),
    )
    archive.save(first, 0)
    archive.compact()
    late = records(spark, ("t", 1, 5, "ann", "secret-late"), ("t", 4, 0, "bob", "stays"))
    archive.save(late, 1)
    version = archive.erase_deleted_people()
    expected = after_erasure(first.collect() + late.collect())
    assert len(expected) == 5
    assert archive.remove_replaced() == []
    for batch_id, batch in enumerate((first, late)):
        archive.save(batch, batch_id)
    assert archive.erase_deleted_people() == version
    assert_same(archive.read().collect(), expected)
    assert b"secret" not in all_text(tmp_path) and b"stays" in all_text(tmp_path)


def test_a_failed_merge_leaves_the_archive_as_it_was(spark, tmp_path, monkeypatch):
    archive = DailyArchive(spark, f"{tmp_path}/archive")
    batch = records(spark, ("t", 1, 0, "a", "x"), ("t", 2, 0, "a", None))
    archive.save(batch, 0)

    def fail(*_):
        raise OSError("made up for the test")

    for change in (archive.compact, archive.erase_deleted_people):
        with monkeypatch.context() as m:
            m.setattr("feedtally.sources.storage.move_to_new", fail)
            with pytest.raises(OSError):
                change()
        assert_same(archive.read().collect(), batch.collect())
        assert archive.replaced() == []
    archive.erase_deleted_people()
    assert archive.read().collect() == []
