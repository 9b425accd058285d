"""Batch refresh: state versions, replay, resume, fatal batches, publish and archive."""

import os
import tempfile

import pytest

from tests import rows
from wardstat.operators import indicators
from wardstat.plans import refresh
from wardstat.sources import files
from wardstat.sources.sinks import ServingTable, read_archive
from wardstat.sources.state import StateStore

RUN_DATE = "2018-07-01"


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="refresh-")


def _lines(spark):
    return (
        rows.lines_df(spark, rows.visit_lines()),
        rows.lines_df(spark, rows.payment_lines()),
    )


def _setup(spark, work):
    store = StateStore(spark, f"{work}/state")
    store.bootstrap(rows.history_df(spark))
    return store, ServingTable(path=f"{work}/serving"), f"{work}/archive"


def test_refresh_upserts_publishes_and_archives(spark, work):
    store, serving, archive = _setup(spark, work)
    v, p = _lines(spark)
    state = rows.by_key(refresh.batch_refresh(store, v, p, serving, archive, "b1", RUN_DATE))
    assert set(state) == {"A", "B", "D", "Z"}
    assert state["A"] == rows.MERGED["A"] and state["D"] == rows.MERGED["D"]
    assert state["B"] == rows.by_key(rows.history_df(spark))["B"]
    assert rows.by_key(serving.read(spark)) == rows.INDICATORS
    archived = read_archive(spark, archive, RUN_DATE)
    assert archived.count() == len(rows.VISITS) + len(rows.PAYMENTS)
    assert {r["batch_id"] for r in archived.collect()} == {"b1"}


def test_replay_changes_nothing(spark, work):
    store, serving, archive = _setup(spark, work)
    v, p = _lines(spark)
    first = rows.by_key(refresh.batch_refresh(store, v, p, serving, archive, "b1", RUN_DATE))
    versions = store.versions()
    serving_files = sorted(os.listdir(f"{work}/serving"))
    again = rows.by_key(refresh.batch_refresh(store, v, p, serving, archive, "b1", RUN_DATE))
    assert again == first
    assert store.versions() == versions
    assert sorted(os.listdir(f"{work}/serving")) == serving_files


def test_resume_after_state_commit_matches_one_run(spark, work):
    store, serving, archive = _setup(spark, work)
    v, p = _lines(spark)
    refresh.batch_refresh(store, v, p, serving, archive, "b1", RUN_DATE, steps=("state",))
    assert not files.exists(spark, f"{work}/serving")
    resumed = rows.by_key(refresh.batch_refresh(store, v, p, serving, archive, "b1", RUN_DATE))
    assert resumed["A"] == rows.MERGED["A"]
    assert len(store.versions()) == 2
    assert rows.by_key(serving.read(spark)) == rows.INDICATORS


def test_fatal_batch_writes_nothing(spark, work):
    store, serving, archive = _setup(spark, work)
    v, _ = _lines(spark)
    # A payment line with a non-numeric amount, made up for the test.
    p = rows.lines_df(spark, rows.payment_lines() + [("r01\t2018-01-10\tabc",)])
    with pytest.raises(refresh.FatalBatchError):
        refresh.batch_refresh(store, v, p, serving, archive, "b1", RUN_DATE)
    assert len(store.versions()) == 1
    assert not files.exists(spark, f"{work}/serving")
    assert not files.exists(spark, archive)


def test_two_batches_accumulate_and_old_replay_does_not_republish(spark, work):
    store, serving, archive = _setup(spark, work)
    v, p = _lines(spark)
    refresh.batch_refresh(store, v, p, serving, archive, "b1", RUN_DATE)
    state = rows.by_key(refresh.batch_refresh(store, v, p, serving, archive, "b2", "2018-07-08"))
    a1 = rows.MERGED["A"]
    today_a = rows.SINGLE_PASS["A"]
    assert state["A"] == tuple(x + y for x, y in zip(a1, today_a))
    published = rows.by_key(serving.read(spark))
    refresh.batch_refresh(store, v, p, serving, archive, "b1", RUN_DATE)
    assert rows.by_key(serving.read(spark)) == published
    assert {r["batch_id"] for r in read_archive(spark, archive).collect()} == {"b1", "b2"}


def test_uncommitted_version_is_ignored(spark, work):
    store, _, _ = _setup(spark, work)
    half = f"{work}/state/v0000000002-broken"
    rows.history_df(spark).limit(1).write.parquet(f"{half}")
    os.remove(f"{half}/_SUCCESS")
    assert store.latest().batch_id == "initial"
    assert store.load().count() == len(rows.HISTORY)
    version = store.commit(store.read_version(store.latest()), "next")
    assert version.number == 3 and store.latest().batch_id == "next"


def test_first_run_reads_empty_typed_state(spark, work):
    store = StateStore(spark, f"{work}/empty")
    df = store.load()
    assert df.count() == 0 and df.columns[0] == "hospitalid" and len(df.columns) == 11


def test_publish_replaces_the_whole_serving_table(spark, work):
    store, serving, _ = _setup(spark, work)
    serving.write(indicators.indicators(rows.history_df(spark, rows.HISTORY[:1] + [("OLD",) + rows.HISTORY[0][1:]])))
    out = rows.by_key(refresh.publish_state(store, serving))
    assert set(out) == {"A", "B", "Z"}


def test_initial_table_is_read_in_place(spark, work):
    store = StateStore(spark, f"{work}/state", initial=rows.history_df(spark))
    assert store.versions() == [] and rows.by_key(store.load()) == rows.by_key(rows.history_df(spark))
    v, p = _lines(spark)
    serving = ServingTable(path=f"{work}/serving")
    state = rows.by_key(refresh.batch_refresh(store, v, p, serving, f"{work}/archive", "b1", RUN_DATE))
    assert [x.batch_id for x in store.versions()] == ["b1"]
    assert state["A"] == rows.MERGED["A"] and set(state) == {"A", "B", "D", "Z"}
    assert rows.by_key(serving.read(spark)) == rows.INDICATORS
