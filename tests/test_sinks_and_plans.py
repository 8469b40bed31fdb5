"""Partitioned report folders and the physical plans of the report."""

import glob
import os

from pyspark.sql import functions as F

from adpulse.plans import outputs, report
from adpulse.schemas import CAMPAIGN_SCHEMA
from adpulse.session import new_work_dir
from adpulse.sinks.parquet import compact_report, merge_report, read_report, write_partitioned
from adpulse.sources.campaigns import write_campaign_csv
from tables import write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_and_broadcasts_dimension(spark, small):
    df = report.campaign_report_batch(spark, small)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_used_columns(spark, small):
    df = report.campaign_report_batch(spark, small)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "msg_key" not in text
    assert "timestamp_type" not in text


def test_sink_round_trip_one_file_per_folder(spark, small):
    back = outputs.partitioned_report_sink(spark, small)
    want = report.campaign_report_batch(spark, small)
    cols = ["campaign_id", "network_id", "minute_timestamp", "avg_duration", "total_count"]
    assert back.select(*cols).exceptAll(want).count() == 0 and want.exceptAll(back.select(*cols)).count() == 0
    folder = outputs.batch_report_folder(spark, small)
    local = folder.replace("file:", "")
    for leaf in glob.glob(os.path.join(local, "network_id=*", "minute_timestamp=*")):
        files = [f for f in os.listdir(leaf) if f.endswith(".parquet")]
        assert len(files) == 1 and files[0].endswith(".gz.parquet")


def test_partition_read_prunes_folders(spark, small):
    df = outputs.report_partition_read(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "network_id" in text
    rows = df.collect()
    assert rows and all("2026-03-02_09-00-00" <= r["minute_timestamp"] <= "2026-03-02_09-59-00" for r in rows)


def test_compaction_and_merge(spark, small):
    want = report.campaign_report_batch(spark, small)
    src = new_work_dir(spark, "t-src")
    # Many small files per folder, as a stream leaves them.
    want.repartition(8).write.partitionBy("network_id", "minute_timestamp").parquet(src)
    dst = new_work_dir(spark, "t-dst")
    compacted = compact_report(spark, src, dst)
    assert compacted.exceptAll(read_report(spark, src)).count() == 0
    old = new_work_dir(spark, "t-merge")
    partial = want.where(F.col("minute_timestamp") < "2026-03-02_09-30-00").withColumn("total_count", F.col("total_count") + 1)
    write_partitioned(partial, old)
    merged = merge_report(spark, old, want.checkpoint())
    assert read_report(spark, old).count() == partial.count()
    result = read_report(spark, merged).select(*want.columns)
    assert result.exceptAll(want).count() == 0 and want.exceptAll(result).count() == 0


def test_campaign_csv_keeps_names(spark, tmp_path):
    rows = [(1, 10, " pad "), (1, 11, "a,b"), (2, 12, 'q"q'), (2, 13, "t\tt"), (3, None, "é"), (None, 15, None), (3, 16, "")]
    folder = write_tables(spark, str(tmp_path), campaigns=rows)
    loaded = {tuple(r) for r in outputs.campaign_dimension_load(spark, folder).collect()}
    assert loaded == {(network, campaign, name or None) for network, campaign, name in rows}
    out = str(tmp_path / "csv")
    write_campaign_csv(spark.createDataFrame(rows[:1], CAMPAIGN_SCHEMA), out)
    with open(glob.glob(f"{out}/*.csv")[0], encoding="utf-8") as f:
        assert f.read() == '"network_id","campaign_id","campaign_name"\n"1","10"," pad "\n'
