"""Rolling up a stored report, and the fate of every record.  All rows are made up for the test."""

import datetime as dt
import json
from collections import Counter

from adpulse.plans import streams
from adpulse.plans.history import rolled_up
from adpulse.plans.ledger import record_fates, view_loss_ledger
from adpulse.plans.views import campaigns, decoded_records
from adpulse.schemas import REPORT_SCHEMA
from adpulse.sinks.parquet import read_report
from tables import write_tables

DAY = dt.datetime(2024, 1, 1)


def test_old_minutes_become_hours(spark):
    old, older, new = "2024-01-01_09-59-00", "2024-01-01_09-00-00", "2024-01-01_10-00-00"
    rows = [(1, 7, old, 2.0, 3), (1, 7, old, 2.0, 3), (1, 7, older, 4.0, 1), (1, 7, older, None, 2), (1, None, old, None, 5)]
    rows += [(2, 7, old, 1.0, 0), (1, 7, new, 9.0, 1), (1, 7, new, 9.0, 1)]
    want = [("hour", 1, 7, older, 2.5, 6), ("hour", 1, None, older, None, 5), ("hour", 2, 7, older, None, 0)]
    want += [("minute", 1, 7, new, 9.0, 1)] * 2
    once = rolled_up(spark.createDataFrame(rows, REPORT_SCHEMA), new)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, rolled_up(once, new).collect()), key=str) == sorted(want, key=str)


def test_every_record_has_one_fate(spark, tmp_path):
    def view(view_id, end_s, campaign=10):
        end = None if end_s is None else (DAY + dt.timedelta(seconds=end_s)).isoformat()
        return json.dumps({"view_id": view_id, "end_timestamp": end, "campaign_id": campaign})

    batches = [
        [(view("a", 5), "reported"), (view("a", 6), "repeat"), ("junk", "no_id"), (None, "no_id"), (view("u", 8, 99), "unlisted")],
        [(view("b", 130), "reported"), (view("n", None), "no_end"), (view("m", 7, None), "no_campaign")],
        [(view("c", 30), "reported")],  # the watermark of two batches ago had not reached its minute's end
        [(view("d", 40), "late"), (view("a", 300), "repeat"), (view("e", 400), "open")],
    ]
    records, want = [], {}
    for minute, batch in enumerate(batches):
        for second, (payload, fate) in enumerate(batch):
            want[len(records)] = fate
            records.append((0, len(records), DAY + dt.timedelta(minutes=10 + minute, seconds=second), payload))
    folder = write_tables(spark, str(tmp_path), records, [(1, 10, "ten"), (2, 10, "ten again"), (3, None, "none")])
    counted = {r["fate"]: r["records"] for r in view_loss_ledger(spark, folder).collect()}
    assert counted == Counter(want.values())
    output = streams.monitored_report_folder(spark, folder)
    progress = streams.read_progress(spark, streams.progress_table(output))
    fates = record_fates(decoded_records(spark, folder), progress, campaigns(spark, folder))
    assert {r["kafka_offset"]: r["fate"] for r in fates.collect()} == want
    windows = read_report(spark, output).select("campaign_id", "minute_timestamp", "total_count").distinct().collect()
    assert sum(r["total_count"] for r in windows) == counted["reported"]
