"""Sessions kept from a stream equal those of the whole table, whatever the order, the batches and the stops."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException

from tablekit.sources.catalog import folder_names, fresh_path, parquet_stream
from tablekit.streaming import event_sessions as E
from tablekit.streaming.batch_log import WrittenFolders

START = dt.datetime(2024, 3, 31)
SCHEMA = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, value DOUBLE"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def plain_sessions(events):
    """The rules over all events at once."""
    out = {}
    for _, ts, user, _ in sorted({e for e in events if e[1] is not None and e[2] is not None}, key=lambda e: e[1]):
        mine = out.setdefault(user, [])
        if mine and ts - mine[-1][1] <= dt.timedelta(minutes=30):
            mine[-1][1:] = [ts, mine[-1][2] + 1]
        else:
            mine.append([ts, ts, 1])
    return sorted((user, *s) for user, mine in out.items() for s in mine)


def rows(df):
    return sorted(map(tuple, df.collect()))


def add_files(spark, folder, batches):
    """One file for each batch, written in order, as a stream takes the oldest first."""
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, folder, root, **options):
    stream = parquet_stream(spark, folder, max_files_per_trigger=1)
    E.start_sessions(spark, stream, root, **options).awaitTermination()


def made_up_events(seed, count=300):
    """Invented events: one user has a third of them; some are repeated, share an id or a time, or lack a user or a time."""
    rng = random.Random(seed)
    events = [(i, at(rng.randrange(6000)), rng.choice([1, 1, 2, 3, 4]), 1.0) for i in range(count)]
    events += rng.sample(events, 40)
    events += [(i, ts, user, 2.0) for i, ts, user, _ in rng.sample(events, 20)]
    events += [(900, None, 1, 1.0), (901, at(5), None, 1.0), (902, None, None, None), (903, at(7), 2, None), (903, at(7), 2, None)]
    rng.shuffle(events)
    return events


def test_late_events_extend_join_and_begin_sessions(spark):
    folder, root = fresh_path(spark, "events"), fresh_path(spark, "sessions")
    add_files(spark, folder, [[(1, at(100), 1, 0.0), (2, at(160), 1, 0.0)]])
    run(spark, folder, root)
    assert rows(E.current_sessions(spark, root)) == [(1, at(100), at(100), 1), (1, at(160), at(160), 1)]
    add_files(spark, folder, [[(3, at(130), 1, 0.0)]])  # exactly the gap from both
    run(spark, folder, root)
    assert rows(E.current_sessions(spark, root)) == [(1, at(100), at(160), 3)]
    add_files(spark, folder, [[(4, at(80), 1, 0.0), (5, at(49), 1, 0.0), (1, at(100), 1, 0.0), (1, at(100), 1, 0.5)]])
    run(spark, folder, root)
    assert rows(E.current_sessions(spark, root)) == [(1, at(49), at(49), 1), (1, at(80), at(160), 5)]


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_batches_do_not_matter(spark, seed):
    events = made_up_events(seed)
    folder, root, written = fresh_path(spark, "events"), fresh_path(spark, "sessions"), WrittenFolders()
    add_files(spark, folder, [events[k::5] for k in range(5)])
    run(spark, folder, root, snapshot_every=2, written=written)
    assert rows(E.current_sessions(spark, root)) == plain_sessions(events)
    assert sorted(n for n in folder_names(spark, f"{root}/sessions") if n.startswith("batch=")) == ["batch=4"]


@pytest.mark.parametrize("stored", [False, True])
def test_restart_neither_loses_nor_repeats(spark, monkeypatch, stored):
    events = made_up_events(3)
    folder, root = fresh_path(spark, "events"), fresh_path(spark, "sessions")
    add_files(spark, folder, [events[k::4] for k in range(4)])
    process = E.process_batch

    def stopped(spark, batch, batch_id, *rest):
        """Made up for the test: the stream fails before or after the batch is stored."""
        if batch_id != 1 or stored:
            process(spark, batch, batch_id, *rest)
        if batch_id == 1:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(E, "process_batch", stopped)
    with pytest.raises(StreamingQueryException):
        run(spark, folder, root, snapshot_every=2)
    monkeypatch.setattr(E, "process_batch", process)
    run(spark, folder, root, snapshot_every=2)
    assert rows(E.current_sessions(spark, root)) == plain_sessions(events)


def test_no_events(spark):
    folder, root = fresh_path(spark, "events"), fresh_path(spark, "sessions")
    assert rows(E.current_sessions(spark, root)) == []
    add_files(spark, folder, [[]])
    run(spark, folder, root)
    found = E.current_sessions(spark, root)
    assert rows(found) == []
    assert found.schema.simpleString() == spark.createDataFrame([], E.SESSION_SCHEMA).schema.simpleString()


def test_session_setting_comes_back(spark):
    before = spark.conf.get(E.STATE_STORE, None)
    with E._state_on_disk(spark):
        assert spark.conf.get(E.STATE_STORE) == E.ROCKSDB
    assert spark.conf.get(E.STATE_STORE, None) == before
