"""Stopped jobs restarted from their progress log, also when a restart is interrupted."""

from __future__ import annotations

from collections import defaultdict

import pytest
from compare import rows

from feedtally.plans import log_queries
from feedtally.sources import feeds
from feedtally.sources.feeds import read_feed
from feedtally.sources.summary import read_summary
from feedtally.sources.summary_table import SummaryTable
from feedtally.streaming import restart as restarts
from feedtally.streaming.restart import LOG_COLUMNS, Restart

JOBS = [feeds.US_SALES, feeds.WEB_CLICKS, feeds.STORES]


def check_log(spark, root: str, old: list, new: list, jobs) -> None:
    """``new`` rows take every partition from its last commit to its end, in order and without gaps."""
    assert len({r.commit_id for r in old + new}) == len({r.commit_id for r in old}) + len(new)
    ends, last_batch = {}, defaultdict(lambda: -1)
    for r in old:
        ends[r.query_name, r.kafka_partition] = max(r.end_offset, ends.get((r.query_name, r.kafka_partition), 0))
        last_batch[r.query_name] = max(last_batch[r.query_name], r.batch_id)
    by_partition = defaultdict(list)
    for r in new:
        assert r.batch_id > last_batch[r.query_name] and r.committed_at is not None
        by_partition[r.query_name, r.kafka_partition].append(r)
    for feed in jobs:
        offsets = defaultdict(list)
        for r in read_feed(spark, root, feed).select("kafka_partition", "kafka_offset").collect():
            offsets[r.kafka_partition].append(r.kafka_offset)
        for partition, found in offsets.items():
            at = ends.get((feed.job, partition), min(found))
            for r in sorted(by_partition.pop((feed.job, partition), []), key=lambda r: r.batch_id):
                assert r.topic == feed.topic and r.start_offset == at < r.end_offset
                at = r.end_offset
            assert at == max(max(found) + 1, ends.get((feed.job, partition), 0))
    assert not by_partition


def test_log_of_all_jobs(spark, any_dir):
    log = log_queries.restart_progress_log(spark, any_dir)
    assert log.columns == LOG_COLUMNS
    found = log.collect()
    old = log_queries.read_commits(spark, any_dir).select(*LOG_COLUMNS).collect()
    known = {r.commit_id for r in old}
    assert rows(r for r in found if r.commit_id in known) == rows(old)
    check_log(spark, any_dir, old, [r for r in found if r.commit_id not in known], feeds.ALL_FEEDS)


def started(spark, root: str, folder: str) -> Restart:
    table = SummaryTable(spark, f"{folder}/summary")
    if not table.version():
        table.replace(lambda _: read_summary(spark, root))
    return Restart(spark, folder, log_queries.read_commits(spark, root), lambda feed: read_feed(spark, root, feed), table)


@pytest.mark.parametrize("stage", ["archive", "log"])
def test_interrupted_restart_counts_nothing_twice(spark, small_dir, tmp_path, monkeypatch, stage):
    straight = started(spark, small_dir, f"{tmp_path}/straight")
    straight.catch_up(JOBS)

    broken = started(spark, small_dir, f"{tmp_path}/broken")
    # The restart ends before it can write the archive, or the log.
    name = {"archive": "_batch_rows", "log": "F"}[stage]
    real = getattr(restarts, name)

    def stores_fail(read, feed, plan):
        if feed is feeds.STORES:
            raise RuntimeError("interrupted")
        return real(read, feed, plan)

    class NoClock:
        def __getattr__(self, item):
            if item == "current_timestamp":
                raise RuntimeError("interrupted")
            return getattr(real, item)

    monkeypatch.setattr(restarts, name, stores_fail if stage == "archive" else NoClock())
    with pytest.raises(RuntimeError, match="interrupted"):
        broken.catch_up(JOBS, most=50)
    monkeypatch.undo()
    assert rows(broken.full_log().collect()) == rows(broken.log.select(*LOG_COLUMNS).collect())
    broken = started(spark, small_dir, f"{tmp_path}/broken")
    broken.catch_up(JOBS, most=7)

    assert rows(broken.table.read().collect()) == rows(straight.table.read().collect())
    assert rows(broken.archived().collect()) == rows(straight.archived().collect())
    old, full = broken.log.collect(), broken.full_log().collect()
    new = [r for r in full if r.commit_id not in {o.commit_id for o in old}]
    check_log(spark, small_dir, old, new, JOBS)
    # The plan was made before the interruption, so its batches keep their size.
    assert max(r.end_offset - r.start_offset for r in new) > 7

    broken.catch_up(JOBS)
    assert rows(broken.full_log().collect()) == rows(full)
    assert rows(broken.table.read().collect()) == rows(straight.table.read().collect())
