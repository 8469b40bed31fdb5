"""The continuous report stream against the batch model of its timing.

The scenario is made up for the test: one campaign, one arrival minute per
micro-batch, views ending a few seconds into 2024-01-01.
"""

import datetime as dt
import json

import pytest

from adpulse.plans import lateness, streams
from adpulse.sinks.parquet import read_report
from adpulse.plans import oracle_sql as osql
from tables import duck, write_tables

DAY = dt.datetime(2024, 1, 1)

# Micro-batches of (view id, end second): duplicates, late rows and stragglers.
BATCHES = [
    [("a", 5), ("b", 30), ("a", 5)],
    [("c", 75)],
    [("d", 50)],
    [("e", 20), ("f", 62), ("b", 80)],
    [("g", 200)],
    [("h", 400)],
    [("c", 401)],
]


def _payload(view_id, end_s):
    end = DAY + dt.timedelta(seconds=end_s)
    start = end - dt.timedelta(seconds=1)
    return json.dumps(
        {
            "view_id": view_id,
            "start_timestamp": start.isoformat(),
            "end_timestamp": end.isoformat(),
            "banner_id": 1,
            "campaign_id": 10,
        }
    )


@pytest.fixture(scope="module")
def replay_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("replay"))
    records = []
    offset = 0
    for b, batch in enumerate(BATCHES):
        for j, (view_id, end_s) in enumerate(batch):
            arrival = DAY + dt.timedelta(minutes=10 + b, seconds=j)
            records.append((0, offset, arrival, _payload(view_id, end_s)))
            offset += 1
    return write_tables(spark, folder, records, [(1, 10, "ten")])


EXPECTED = [
    (10, 1, "2024-01-01_00-00-00", 1.0, 3),
    (10, 1, "2024-01-01_00-01-00", 1.0, 2),
    (10, 1, "2024-01-01_00-03-00", 1.0, 1),
]


def test_stream_emits_closed_windows_once(spark, replay_folder):
    out = streams.replay_report(spark, replay_folder)
    assert sorted(tuple(r) for r in read_report(spark, out).select("campaign_id", "network_id", "minute_timestamp", "avg_duration", "total_count").collect()) == EXPECTED


def test_restart_matches_one_run(spark, replay_folder):
    out = streams.replay_report(spark, replay_folder, stop_before=DAY + dt.timedelta(minutes=13))
    rows = read_report(spark, out).select("campaign_id", "network_id", "minute_timestamp", "avg_duration", "total_count")
    assert sorted(tuple(r) for r in rows.collect()) == EXPECTED


def test_state_of_a_long_run_is_kept_on_disk(spark, replay_folder, monkeypatch):
    monkeypatch.setattr(streams, "STATE_RECORDS", 2)
    settings = []
    run = streams.replay_settings
    monkeypatch.setattr(streams, "replay_settings", lambda *args: settings.append(run(*args)) or settings[-1])
    out = streams.replay_report(spark, replay_folder, stop_before=DAY + dt.timedelta(minutes=13))
    rows = read_report(spark, out).select("campaign_id", "network_id", "minute_timestamp", "avg_duration", "total_count")
    assert sorted(tuple(r) for r in rows.collect()) == EXPECTED
    for used in settings:
        assert used["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
        assert used["spark.sql.shuffle.partitions"] == spark.sparkContext.defaultParallelism


def test_model_matches_stream(spark, replay_folder):
    rows = lateness.modeled_stream_report(spark, replay_folder).collect()
    assert sorted(tuple(r) for r in rows) == EXPECTED


def test_duckdb_statement_of_the_stream(replay_folder):
    rows = duck(replay_folder).execute(osql.STREAMED_MINUTE_REPORT).fetchall()
    assert sorted(rows) == EXPECTED


def test_late_loss_counts(spark, replay_folder):
    rows = {r["delay_s"]: r.asDict() for r in lateness.late_loss_by_delay(spark, replay_folder, delays=(10,)).collect()}
    assert rows[10]["kept_rows"] == 8
    assert rows[10]["late_rows"] == 1
    assert rows[10]["emitted_rows"] == 6
    assert rows[10]["open_rows"] == 1


def test_watermark_progress(spark, replay_folder):
    rows = lateness.modeled_progress(spark, replay_folder).orderBy("batch_start").collect()
    assert [r["rows_in"] for r in rows] == [3, 1, 1, 3, 1, 1, 1]
    assert [r["rows_kept"] for r in rows] == [2, 1, 1, 2, 1, 1, 0]
    assert [r["rows_late"] for r in rows] == [0, 0, 0, 1, 0, 0, 0]
    assert rows[0]["watermark"] is None
    assert rows[2]["watermark"] == DAY + dt.timedelta(seconds=65)
    assert [r["windows_closed"] for r in rows] == [0, 0, 1, 0, 0, 1, 1]


def test_dedup_key_growth(spark, replay_folder):
    rows = lateness.dedup_key_growth(spark, replay_folder).orderBy("batch_start").collect()
    assert [r["new_keys"] for r in rows] == [2, 1, 1, 2, 1, 1, 0]
    assert [r["repeats"] for r in rows] == [1, 0, 0, 1, 0, 0, 1]
    assert rows[-1]["keys_held"] == 8


def test_minimal_delay_is_smallest_passing(spark, small):
    best = lateness.minimal_watermark_delay(spark, small).first()
    d = best["delay_s"]
    assert d is not None and d >= 1
    loss = {r["delay_s"]: r for r in lateness.late_loss_by_delay(spark, small, delays=(d - 1, d)).collect()}
    assert loss[d]["late_rows"] == best["late_rows"]
    assert loss[d]["late_rows"] <= 0.01 * best["kept_rows"]
    assert loss[d - 1]["late_rows"] > 0.01 * best["kept_rows"]


def test_stream_dedup_keeps_earliest_copy_within_a_batch(spark, tmp_path):
    from adpulse.plans import report

    minute = DAY + dt.timedelta(minutes=10)
    # Made-up conflicting copies: the same id in one arrival minute with
    # different campaigns; the copy with the earlier broker time must win.
    late_copy = json.dumps({"view_id": "x", "end_timestamp": "2024-01-01T00:00:30", "campaign_id": 10})
    early_copy = json.dumps({"view_id": "x", "end_timestamp": "2024-01-01T00:00:31", "campaign_id": 20})
    records = [
        (1, 9, minute + dt.timedelta(seconds=5), late_copy),
        (0, 3, minute + dt.timedelta(seconds=1), early_copy),
        (2, 0, minute + dt.timedelta(seconds=1), json.dumps({"view_id": None, "campaign_id": 30})),
        (2, 1, minute + dt.timedelta(seconds=2), json.dumps({"view_id": None, "campaign_id": 40})),
        (0, 4, minute + dt.timedelta(minutes=1), early_copy),
    ]
    folder = write_tables(spark, str(tmp_path), records, [(1, 10, "ten")])
    streamed = streams.stream_deduplicate(spark, folder)
    batch = report.deduplicate_views(spark, folder)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    got = {r["view_id"]: r["campaign_id"] for r in streamed.collect()}
    assert got == {"x": 20, None: 30}


def test_window_metrics_stream(spark, replay_folder):
    rows = sorted(
        (r["campaign_id"], r["window_start"], r["window_end"], r["avg_duration"], r["total_count"])
        for r in streams.stream_window_metrics_append(spark, replay_folder).collect()
    )
    minute = dt.timedelta(minutes=1)
    assert rows == [
        (10, DAY, DAY + minute, 1.0, 3),
        (10, DAY + minute, DAY + 2 * minute, 1.0, 2),
        (10, DAY + 3 * minute, DAY + 4 * minute, 1.0, 1),
    ]


def test_a_restart_forgets_no_id_and_adds_none(spark, replay_folder):
    from adpulse.plans.state import restart_state_audit

    stop = DAY + dt.timedelta(minutes=13)
    got = {r["view_id"]: (r["at_stop"], r["at_end"]) for r in restart_state_audit(spark, replay_folder, stop).collect()}
    want = {}
    for minute, batch in enumerate(BATCHES):
        for view_id, _ in batch:
            want.setdefault(view_id, (minute < 3, True))
    assert got == want
    early = restart_state_audit(spark, replay_folder, DAY)  # stopped before the first record
    assert {r["at_stop"] for r in early.collect()} == {False}


def test_the_running_stream_logs_what_the_model_expects(spark, replay_folder):
    for stop in (None, DAY + dt.timedelta(minutes=13)):
        out = streams.replay_report(spark, replay_folder, stop_before=stop, monitored=True)
        logged = streams.read_progress(spark, streams.progress_table(out)).orderBy("batch_start").collect()
        expected = lateness.modeled_progress(spark, replay_folder).orderBy("batch_start").collect()
        assert [r.asDict() for r in logged] == [r.asDict() for r in expected]
