"""The campaign dimension: CSV with a header, or a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.schemas import CAMPAIGN_SCHEMA
from adpulse.sources.tables import read_table

CAMPAIGN_COLUMNS = [f.name for f in CAMPAIGN_SCHEMA.fields]


def read_campaign_table(spark: SparkSession, folder: str, name: str = "campaigns") -> DataFrame:
    return read_table(spark, folder, name).select(*CAMPAIGN_COLUMNS)


def read_campaign_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the campaign CSV using its header.

    Without ``schema`` the column types are inferred from the file (one extra
    pass over a small file); pass ``CAMPAIGN_SCHEMA`` to skip inference.
    Fields are kept byte for byte: no trimming of padding.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_campaign_csv(campaigns: DataFrame, path: str) -> None:
    """Write the dimension as one CSV file with a header, in a new folder.

    Every field is quoted, so names keep commas, quotes, tabs, line breaks and
    edge spaces.  Nulls and empty names become empty fields, read back as null.
    """
    (
        campaigns.select(*CAMPAIGN_COLUMNS)
        .coalesce(1)
        .write.option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )
