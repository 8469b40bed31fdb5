from adpulse.schemas import REPORT_SCHEMA
from adpulse.sinks.folders import FolderFiles, StreamWriter, folder_name
from adpulse.sinks.parquet import read_report, write_partitioned

ROWS = [
    (10, 1, "2026-03-02_08-00-00", 1.5, 3),
    (20, None, "2026-03-02_08-00-00", None, 1),
    (20, 1, "2026-03-02_08-00-00", 2.0, 2),
    (10, 1, "2026-03-02_08-01-00", 1.5, 3),
    (10, 1, "2026-03-02_08-01-00", 1.5, 3),
]


def test_report_folders_are_written_without_a_shell_command_each(spark, tmp_path):
    out = tmp_path / "report"
    write_partitioned(spark.createDataFrame(ROWS, REPORT_SCHEMA), str(out))
    assert sorted(map(tuple, read_report(spark, str(out)).select(*REPORT_SCHEMA.names).collect()), key=str) == sorted(ROWS, key=str)
    assert len(list(out.rglob("*.parquet"))) == 3
    # Hadoop's writer leaves this marker; its files cost a shell command or more each.
    assert not (out / "_SUCCESS").exists() and not list(out.rglob(".staged-*"))


def test_folder_names_are_those_of_sparks_writer(spark, tmp_path):
    values = ["a b", "a/b=c", "50%", "x:y[1]", "é", "", None]
    spark.createDataFrame([(v, 1) for v in values], "k string, n int").write.partitionBy("k").parquet(str(tmp_path / "t"))
    written = {p.name for p in (tmp_path / "t").iterdir() if p.is_dir()}
    assert written == {folder_name("k", v) for v in values}


def test_micro_batch_committed_twice_is_stored_once(spark, tmp_path):
    options = {"path": str(tmp_path / "out"), "by": "network_id,minute_timestamp", "compression": "gzip"}
    batch = spark.createDataFrame(ROWS[:1], REPORT_SCHEMA).toArrow().to_batches()
    for _ in range(2):
        writer = StreamWriter(options)
        writer.commit([writer.write(iter(batch))], 7)
    unfinished = FolderFiles(options).write(iter(batch))
    assert unfinished.folders and read_report(spark, options["path"]).count() == 1
