"""Helpers of the tests: DuckDB over a table folder, comparing rows, and writing made-up input tables."""

import os

import duckdb
import pandas as pd

TABLES = ("view_messages", "payload_lines", "campaigns", "producer_runs")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            col = df[c]
            col = col.dt.tz_convert("UTC") if getattr(col.dt, "tz", None) is not None else col.dt.tz_localize("UTC")
            df[c] = col.dt.tz_localize(None)
        df[c] = df[c].astype(object).where(df[c].notna(), None)
        df[c] = df[c].map(
            lambda x: int(x) if isinstance(x, float) and x.is_integer() else (round(x, 9) if isinstance(x, float) else x)
        )
    return df.astype(str).sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    a = normalized(actual)
    b = normalized(expected[list(actual.columns)])
    assert len(a) == len(b)
    pd.testing.assert_frame_equal(a, b)


RECORD_DDL = (
    "topic string, kafka_partition int, kafka_offset bigint, kafka_time timestamp, "
    "timestamp_type int, msg_key binary, msg_value binary"
)


def write_tables(spark, folder: str, records=None, campaigns=None) -> str:
    """Write made-up broker records and campaign rows as the tables of ``folder``.

    ``records`` holds (partition, offset, kafka_time, payload text or None).
    """
    if records is not None:
        rows = [
            ("view_log", p, o, t, 0, None, None if v is None else bytearray(v.encode("utf-8")))
            for p, o, t, v in records
        ]
        spark.createDataFrame(rows, RECORD_DDL).write.mode("overwrite").parquet(f"{folder}/view_messages.parquet")
    if campaigns is not None:
        spark.createDataFrame(campaigns, "network_id int, campaign_id int, campaign_name string").write.mode(
            "overwrite"
        ).parquet(f"{folder}/campaigns.parquet")
    return folder


def write_lines(spark, folder: str, lines) -> str:
    """Write made-up landed file lines: (file_path, line_number, line, file_time)."""
    spark.createDataFrame(lines, "file_path string, line_number bigint, line string, file_time timestamp").write.mode(
        "overwrite"
    ).parquet(f"{folder}/payload_lines.parquet")
    return folder
