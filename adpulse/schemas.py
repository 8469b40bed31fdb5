"""Schemas shared by sources, operators and jobs."""

from pyspark.sql import types as T

# The five fields of one view event, as the producer sends them.
VIEW_FIELDS = ("view_id", "start_timestamp", "end_timestamp", "banner_id", "campaign_id")

VIEW_SCHEMA = T.StructType(
    [
        T.StructField("view_id", T.StringType(), True),
        T.StructField("start_timestamp", T.TimestampType(), True),
        T.StructField("end_timestamp", T.TimestampType(), True),
        T.StructField("banner_id", T.IntegerType(), True),
        T.StructField("campaign_id", T.IntegerType(), True),
    ]
)

CAMPAIGN_SCHEMA = T.StructType(
    [
        T.StructField("network_id", T.IntegerType(), True),
        T.StructField("campaign_id", T.IntegerType(), True),
        T.StructField("campaign_name", T.StringType(), True),
    ]
)

# Broker records as a Kafka source delivers them, renamed to the landed-table names.
BROKER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_time", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.IntegerType(), True),
        T.StructField("network_id", T.IntegerType(), True),
        T.StructField("minute_timestamp", T.StringType(), True),
        T.StructField("avg_duration", T.DoubleType(), True),
        T.StructField("total_count", T.LongType(), True),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

# Order key of broker records: the earliest delivery of a view wins.
ARRIVAL_ORDER = ("kafka_time", "kafka_partition", "kafka_offset")
