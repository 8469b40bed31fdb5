"""Landed JSON-lines files: audit, file-stream ingest and the file-fed report.

The files below are made up for the test: blank and junk lines, a
byte-order mark, CRLF endings, a cut last line and a file listed twice.
"""

import datetime as dt
import json

import pytest
from adpulse.plans import streams
from tables import write_lines, write_tables

T = dt.datetime(2024, 1, 1, 0, 10)


def view(view_id, end_s, campaign=10):
    end = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=end_s)
    return json.dumps(
        {
            "view_id": view_id,
            "start_timestamp": (end - dt.timedelta(seconds=2)).isoformat(),
            "end_timestamp": end.isoformat(),
            "banner_id": 1,
            "campaign_id": campaign,
        }
    )


FILE_A = "landing/views/dt=2024-01-01/hour=00/edge-a-00001.jsonl"
FILE_B = "landing/views/dt=2024-01-01/hour=00/edge-b-00001.jsonl"
FILE_C = "landing/views/dt=2024-01-01/hour=00/edge-a-00002.jsonl"

LINES = [
    (FILE_A, 1, "﻿" + view("bom", 5), T),
    (FILE_A, 2, view("a", 10) + "\r", T),
    (FILE_A, 3, "   ", T),
    (FILE_A, 4, view("b", 20) + "  ", T),
    (FILE_A, 5, view("c", 30)[:25], T),
    (FILE_B, 1, view("a", 11, campaign=20), T + dt.timedelta(minutes=1)),
    (FILE_B, 2, "not json", T + dt.timedelta(minutes=1)),
    (FILE_B, 3, view("d", 95), T + dt.timedelta(minutes=1)),
    (FILE_C, 1, view("e", 200), T + dt.timedelta(minutes=2)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landed"))
    # FILE_B is listed twice with the same rows.
    rows = LINES + [r for r in LINES if r[0] == FILE_B]
    write_lines(spark, path, rows)
    return write_tables(spark, path, campaigns=[(1, 10, "ten"), (2, 20, "twenty")])


def test_file_ingest(spark, folder):
    rows = {(r["file_path"], r["line_number"]): r["view_id"] for r in streams.payload_file_ingest(spark, folder).collect()}
    assert rows == {(FILE_A, 2): "a", (FILE_A, 4): "b", (FILE_B, 1): "a", (FILE_B, 3): "d", (FILE_C, 1): "e"}


def test_file_fed_report(spark, folder):
    rows = sorted(tuple(r) for r in streams.file_stream_campaign_report(spark, folder).collect())
    # a (first copy, campaign 10) and b end in minute 0; d ends in minute 1,
    # which closes by the end (max end 200 s - 10 s); e's window stays open.
    assert rows == [(10, 1, "2024-01-01_00-00-00", 2.0, 2), (10, 1, "2024-01-01_00-01-00", 2.0, 1)]
