"""The dated log store: loads in any portion give the same store, each record once."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from logloom.functions.storage import path_exists
from logloom.sinks.log_store import LogStore

LOGS = "record_id long, ts timestamp, observed_ts timestamp, body string, attributes map<string,string>"
DAY1, DAY2 = dt.datetime(2026, 3, 2, 23, 59), dt.datetime(2026, 3, 3, 0, 1)


@pytest.fixture
def logs(spark):
    rows = [
        (5, DAY1, DAY1, "a", {"x": "1", "y": "2"}),
        (2, DAY1, DAY1, "a", {"y": "2", "x": "1"}),  # delivered again
        (3, DAY1, DAY1, "a ", {"x": "1", "y": "2"}),
        (4, DAY1, DAY2, "late", None),
        (6, None, DAY2, "no time", {}),
        (7, None, DAY2, "no time", None),  # null is not the empty map
        (8, DAY2, DAY2 + dt.timedelta(microseconds=1), "b", None),
        (9, DAY2, DAY2, "b", None),
    ]
    return spark.createDataFrame(rows, LOGS)


WANTED = {
    2: (DAY1.date(), DAY1.date()), 3: (DAY1.date(), DAY1.date()), 4: (DAY1.date(), DAY2.date()), 6: (DAY2.date(), DAY2.date()),
    7: (DAY2.date(), DAY2.date()), 8: (DAY2.date(), DAY2.date()), 9: (DAY2.date(), DAY2.date()),
}


def _stored(store, logs):
    rows = store.read(logs.schema).collect()
    assert len(rows) == len({r.record_id for r in rows})
    return {r.record_id: (r.date, r.loaded_on) for r in rows}


def test_each_record_is_stored_once_under_its_dates(spark, logs, tmp_path):
    store = LogStore(spark, str(tmp_path))
    assert store.last_day() is None and _stored(store, logs) == {}
    store.load_new_days(logs)
    assert _stored(store, logs) == WANTED
    assert store.last_day() == DAY2.date()
    assert {r.record_id: r.attributes for r in store.read(logs.schema).collect()}[2] == {"x": "1", "y": "2"}


def test_loading_in_parts_and_again_changes_nothing(spark, logs, tmp_path):
    store = LogStore(spark, str(tmp_path))
    store.load_new_days(logs.where("record_id = 5"))
    store.load_new_days(logs.where("record_id in (2, 3)"))  # the smaller id replaces the stored copy
    store.load_new_days(logs.where("record_id in (4, 6)"))
    first = str(tmp_path / "records" / "date=2026-03-02" / "loaded_on=2026-03-02")
    before = os.listdir(first)
    store.load_new_days(logs)
    assert os.listdir(first) == before  # days before the last one loaded are not touched
    store.load_day(logs, DAY1.date())
    store.load_day(logs.where("record_id = 9"), DAY2.date())
    assert _stored(store, logs) == WANTED


def test_a_load_that_broke_off_is_made_up_for(spark, logs, tmp_path, monkeypatch):
    store = LogStore(spark, str(tmp_path))
    store.load_day(logs, DAY1.date())
    monkeypatch.setattr(store, "_loads", str(tmp_path / "elsewhere"))
    store.load_day(logs.where("record_id = 9"), DAY2.date())  # its end is never recorded
    monkeypatch.undo()
    assert store.last_day() == DAY1.date() and path_exists(spark, str(tmp_path / "elsewhere"))
    store.load_new_days(logs)
    assert _stored(store, logs) == WANTED
