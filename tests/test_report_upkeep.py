"""Backfill and late corrections of a streamed report, on made-up rows."""

import datetime as dt
import json
import time

import pytest

from adpulse.plans import oracle_sql as osql
from adpulse.plans import outputs
from adpulse.schemas import CAMPAIGN_SCHEMA, REPORT_SCHEMA
from adpulse.sinks import parquet
from adpulse.sinks.parquet import read_report, restate_networks, write_partitioned
from tables import duck, write_tables


def _row(minute, avg, views):
    return 70, 7, f"2026-03-02_{minute}-00", avg, views


STREAMED = [_row("08-59", 1.0, 9), _row("09-00", 1.0, 9), _row("09-30", 1.0, 9), _row("10-00", 1.0, 9)]
BATCH = [_row("08-59", 20.0, 1), _row("09-00", 20.0, 1), _row("10-00", 20.0, 1)]


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    """A topic with one view in each minute of BATCH, and a streamed report that says otherwise."""
    records = []
    for n, (hour, minute) in enumerate([(8, 59), (9, 0), (10, 0)]):
        start, end = (f"2026-03-02T{hour:02d}:{minute:02d}:{s}" for s in (10, 30))
        view = {"view_id": str(n), "start_timestamp": start, "end_timestamp": end, "banner_id": 1, "campaign_id": 70}
        records.append((0, n, dt.datetime(2026, 3, 2, hour, minute, 40), json.dumps(view)))
    streamed = str(tmp_path / "streamed")
    write_partitioned(spark.createDataFrame(STREAMED, REPORT_SCHEMA), streamed)
    monkeypatch.setattr(outputs, "continuous_report_folder", lambda spark, folder: streamed)
    yield write_tables(spark, str(tmp_path), records, [(7, 70, "x")])
    assert _rows(read_report(spark, streamed).select(*REPORT_SCHEMA.names)) == STREAMED


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_replaces_one_hour(spark, tables):
    assert _rows(outputs.report_backfill_overwrite(spark, tables)) == [STREAMED[0], BATCH[1], STREAMED[3]]


def test_corrections_give_the_batch_report(spark, tables):
    assert _rows(outputs.report_late_correction_merge(spark, tables)) == BATCH


def test_offset_slice_is_the_hour_in_utc(spark, tables, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        rows = outputs.topic_offset_range_read(spark, tables).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [r["kafka_offset"] for r in rows] == [2]


def test_restated_history_has_the_current_networks(spark, tmp_path):
    """Made-up report: campaign 10 moved from network 1 to 2, 20 is listed twice, 30 is listed no more."""
    minute, later = "2024-01-01_00-00-00", "2024-01-01_00-01-00"
    rows = [(10, 1, minute, 1.5, 3), (10, 2, later, 2.5, 4), (20, 5, minute, None, 1), (20, 6, minute, None, 1), (30, 1, minute, 1.0, 1)]
    write_partitioned(spark.createDataFrame(rows, REPORT_SCHEMA), str(tmp_path / "old"))
    dim = spark.createDataFrame([(2, 10, "a"), (5, 20, "b"), (5, 20, "b"), (None, 20, "c"), (9, None, "d")], CAMPAIGN_SCHEMA)
    want = sorted([(10, 2, minute, 1.5, 3), (10, 2, later, 2.5, 4), (20, 5, minute, None, 1), (20, 5, minute, None, 1), (20, None, minute, None, 1)], key=str)
    for before, after in (("old", "new"), ("new", "newer")):
        restate_networks(read_report(spark, str(tmp_path / before)), dim, str(tmp_path / after))
        got = read_report(spark, str(tmp_path / after)).select(*REPORT_SCHEMA.names)
        assert sorted((tuple(r) for r in got.collect()), key=str) == want
    assert not (tmp_path / "new" / "network_id=1").exists()


def test_the_read_of_an_hour_selects_only_its_folders(spark, small):
    got = sorted(r["folder"] for r in outputs.report_partition_read_plan(spark, small).collect())
    assert got and got == sorted(folder for (folder,) in duck(small).sql(osql.NETWORK_HOUR_FOLDERS).fetchall())


def test_reports_on_a_local_disk_have_no_checksum_files(spark, tmp_path):
    write_partitioned(spark.createDataFrame(BATCH, REPORT_SCHEMA), str(tmp_path / "report"))
    assert not list((tmp_path / "report").rglob(".part-*.crc"))


def test_a_merge_writes_each_folder_once(spark, tmp_path, monkeypatch):
    writes = []

    def write(df, path, *args, **kwargs):
        writes.append(_rows(df.select(*REPORT_SCHEMA.names)))
        write_partitioned(df, path, *args, **kwargs)

    write_partitioned(spark.createDataFrame(STREAMED, REPORT_SCHEMA), str(tmp_path / "report"))
    monkeypatch.setattr(parquet, "write_partitioned", write)
    monkeypatch.setattr(parquet, "copy_report", lambda *args: writes.append(args))
    wanted = [STREAMED[0], *BATCH[1:]]
    merged = parquet.merge_report(spark, str(tmp_path / "report"), spark.createDataFrame(wanted, REPORT_SCHEMA))
    assert writes == [wanted]
    assert _rows(read_report(spark, merged).select(*REPORT_SCHEMA.names)) == wanted
