"""The batch campaign report and its steps.

The view rows below are made up for the test: they cover duplicates,
window boundaries, null fields, negative durations and unknown campaigns.
"""

import datetime as dt
import json

import pytest

from adpulse.plans import oracle_sql as osql
from adpulse.plans import combined, lateness, outputs, report, streams, traffic
from tables import assert_same_rows, duck, write_tables

DAY = dt.datetime(2024, 1, 1)


def payload(view_id, start, end, campaign, banner=1):
    return json.dumps(
        {"view_id": view_id, "start_timestamp": start, "end_timestamp": end, "banner_id": banner, "campaign_id": campaign}
    )


EDGE_VIEWS = [
    ("a", "2024-01-01T00:00:00", "2024-01-01T00:00:10", 10),
    ("a", "2024-01-01T00:00:00", "2024-01-01T00:00:10", 10),
    ("b", "2024-01-01T00:00:54", "2024-01-01T00:00:59", 10),
    ("c", "2024-01-01T00:00:30", "2024-01-01T00:01:00", 10),
    ("d", None, "2024-01-01T00:00:20", 10),
    ("e", "2024-01-01T00:00:05", None, 10),
    (None, "2024-01-01T00:00:00", "2024-01-01T00:00:30", 10),
    ("f", "2024-01-01T00:00:40", "2024-01-01T00:00:35", 20),
    ("g", "2024-01-01T00:00:00.9", "2024-01-01T00:00:01.1", 20),
    ("h", "2024-01-01T00:00:00", "2024-01-01T00:00:10", 150),
    ("i", "2024-01-01T00:00:00", "2024-01-01T00:00:10", None),
]


@pytest.fixture(scope="module")
def edge_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    records = [
        (0, i, DAY + dt.timedelta(minutes=5, seconds=i), payload(*row)) for i, row in enumerate(EDGE_VIEWS)
    ]
    return write_tables(spark, folder, records, [(1, 10, "ten"), (2, 20, "twenty")])


def test_edge_cases(spark, edge_folder):
    rows = sorted(tuple(r) for r in report.campaign_report_batch(spark, edge_folder).collect())
    assert rows == [
        (10, 1, "2024-01-01_00-00-00", 15.0, 3),
        (10, 1, "2024-01-01_00-01-00", 30.0, 1),
        (20, 2, "2024-01-01_00-00-00", -2.0, 2),
    ]


def test_repeated_dimension_rows_multiply_report_rows(spark, tmp_path):
    folder = write_tables(
        spark,
        str(tmp_path),
        [(0, 0, DAY, payload("x", "2024-01-01T00:00:00", "2024-01-01T00:00:03", 10))],
        [(1, 10, "ten"), (1, 10, "ten"), (3, 10, "relisted")],
    )
    rows = sorted(tuple(r) for r in report.campaign_report_batch(spark, folder).collect())
    assert rows == [(10, 1, "2024-01-01_00-00-00", 3.0, 1)] * 2 + [(10, 3, "2024-01-01_00-00-00", 3.0, 1)]


def test_rounding_is_half_away_from_zero(spark, tmp_path):
    # 23 seconds over 40 views is 0.575 exactly; its binary form is slightly below.
    views = [(f"v{i}", "2024-01-01T00:00:00", "2024-01-01T00:00:01" if i < 23 else "2024-01-01T00:00:00", 10) for i in range(40)]
    views += [(f"n{i}", "2024-01-01T00:00:01" if i < 23 else "2024-01-01T00:00:00", "2024-01-01T00:00:00", 20) for i in range(40)]
    records = [(0, i, DAY, payload(*v)) for i, v in enumerate(views)]
    folder = write_tables(spark, str(tmp_path), records, [(1, 10, "a"), (1, 20, "b")])
    got = {r["campaign_id"]: r["avg_duration"] for r in report.campaign_report_batch(spark, folder).collect()}
    assert got == {10: 0.58, 20: -0.58}


ORACLES = [
    (report.campaign_report_batch, osql.CAMPAIGN_MINUTE_REPORT),
    (report.campaign_hourly_report, osql.CAMPAIGN_HOUR_REPORT),
    (report.deduplicate_views, osql.UNIQUE_VIEW_ROWS),
    (report.view_duration, osql.RECORD_DURATIONS),
    (report.tumbling_window_assign, osql.RECORD_MINUTES),
    (report.window_metrics_job, osql.CAMPAIGN_MINUTE_METRICS),
    (report.broadcast_enrich, osql.ENRICHED_VIEWS),
    (report.network_minute_rollup, osql.NETWORK_MINUTES),
    (traffic.distinct_banners_per_campaign, osql.CAMPAIGN_BANNERS),
    (traffic.banner_hourly_counts, osql.BANNER_HOURS),
    (traffic.campaign_cumulative_views, osql.CUMULATIVE_VIEWS),
    (traffic.view_duration_histogram, osql.DURATION_BUCKETS),
    (traffic.top_campaigns_per_network_hour, osql.TOP_CAMPAIGNS),
    (traffic.offset_gap_audit, osql.OFFSET_GAPS),
    (traffic.topic_throughput_per_minute, osql.PARTITION_MINUTE_LOAD),
    (traffic.future_end_views, osql.FUTURE_ENDS),
    (outputs.partitioned_report_sink, osql.CAMPAIGN_MINUTE_REPORT),
    (lateness.modeled_stream_report, osql.STREAMED_MINUTE_REPORT),
    (report.json_decode_views, osql.DECODED_RECORDS),
    (lateness.late_loss_by_delay, osql.LATE_LOSS),
    (lateness.dedup_key_growth, osql.KEY_GROWTH),
    (traffic.arrival_delay_profile, osql.ARRIVAL_DELAYS),
    (lateness.late_views_quarantine, osql.LATE_ROWS),
    (outputs.report_partition_read, osql.NETWORK_HOUR_SLICE),
    (combined.combined_source_report, osql.COMBINED_MINUTE_REPORT),
    (streams.payload_file_ingest, osql.FILE_VIEWS),
    (streams.file_stream_campaign_report, osql.FILE_STREAMED_REPORT),
    (report.campaign_report_sliding, osql.SLIDING_REPORT),
    (report.network_campaign_rollup, osql.HOURLY_ROLLUP),
    (lateness.modeled_progress, osql.BATCH_PROGRESS),
    (traffic.traffic_spike_minutes, osql.SPIKE_MINUTES),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_duckdb(spark, small, job, sql):
    actual = job(spark, small).toPandas()
    expected = duck(small).execute(sql).df()
    assert_same_rows(actual, expected)


def test_edge_cases_match_duckdb(spark, edge_folder):
    actual = report.campaign_report_batch(spark, edge_folder).toPandas()
    assert_same_rows(actual, duck(edge_folder).execute(osql.CAMPAIGN_MINUTE_REPORT).df())


def test_result_does_not_depend_on_partitioning(spark, small):
    from adpulse.session import session_conf

    base = report.campaign_report_batch(spark, small).collect()
    with session_conf(spark, {"spark.sql.shuffle.partitions": 13, "spark.sql.adaptive.enabled": "false"}):
        other = report.campaign_report_batch(spark, small).collect()
    assert sorted(base) == sorted(other)
